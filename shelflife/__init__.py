"""shelflife: sales, margin, stock and expiry analytics for pharmacy chains on Spark.

Every report is a function from DataFrames to a lazy DataFrame; nothing is
collected to the driver. ``shelflife.sources.load_tables`` reads the six raw
tables and ``shelflife.plans.jobs`` holds ready-to-run jobs that take a
``SparkSession`` and a data folder.
"""

from shelflife.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
