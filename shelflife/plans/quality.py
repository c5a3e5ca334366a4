"""Jobs that write data-quality results: the check table, and clean and quarantined lines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.measures import local_time
from shelflife.operators import checks
from shelflife.session import table_database
from shelflife.sources.tables import Tables


def write_quality_checks(spark: SparkSession, t: Tables, database: str | None = None) -> DataFrame:
    """Append the five standing counts, stamped with the run time, to ``data_quality_checks``.

    Returns this run's counts (check_name, cnt) as read back from the table.
    """
    db = database or table_database(spark)
    table = f"{db}.data_quality_checks"
    run_at = local_time(spark.range(1).select(F.localtimestamp().cast("string")).first()[0])
    counts = checks.data_quality_counts(t).withColumn("run_at", run_at)
    counts.write.mode("append").saveAsTable(table)
    return (spark.table(table).where(F.col("run_at") == run_at)
            .select("check_name", "cnt"))


def split_sale_items(spark: SparkSession, t: Tables, database: str | None = None) -> DataFrame:
    """Write clean sale lines (exact repeats once) and quarantined lines with their reasons.

    The flagged lines are written once to a staging table so the joins behind
    the rules run a single time; both outputs and the returned per-rule counts
    are read from it. Tables are replaced on each run.
    """
    db = database or table_database(spark)
    flagged = checks.flag_sale_items(t)
    flagged.write.mode("overwrite").saveAsTable(f"{db}.sale_item_flags")
    staged = spark.table(f"{db}.sale_item_flags")
    columns = t.pharmacy_sale_item.columns
    outputs = [
        (staged.where(F.size("reasons") == 0).select(*columns).distinct(), "sale_item_clean"),
        (staged.where(F.size("reasons") > 0), "sale_item_quarantine"),
    ]

    def write(item):
        df, name = item
        df.write.mode("overwrite").saveAsTable(f"{db}.{name}")

    # Both outputs read only the staged table; they run as two concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(write, outputs))
    return (spark.table(f"{db}.sale_item_quarantine")
            .select("sale_item_id", F.explode("reasons").alias("reason"))
            .groupBy("sale_item_id", "reason").agg(F.count(F.lit(1)).alias("row_count")))


def write_fact_table(spark: SparkSession, fact: DataFrame, name: str,
                     database: str | None = None) -> DataFrame:
    """Replace managed table ``name`` with ``fact`` and return it as read back."""
    db = database or table_database(spark)
    fact.write.mode("overwrite").saveAsTable(f"{db}.{name}")
    return spark.table(f"{db}.{name}")
