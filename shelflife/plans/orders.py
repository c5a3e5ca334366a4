"""Order lists, one per supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_LIST_SCHEMA = ("medicine_id bigint, order_quantity bigint, unit_price decimal(12,2), order_value double, "
                     "supplier_id bigint")


def write_order_lists(spark: SparkSession, lines: DataFrame, out: str, as_of) -> DataFrame:
    """Write ``lines`` as one CSV file per supplier and return them as read back.

    The lists of a date lie in ``out/as_of=<date>/supplier_id=<id>/``; lines without a supplier
    form a list of their own. A rerun replaces all lists of its date, those of suppliers that no
    longer get an order too, and no other date's.
    """
    folder = f"{out.rstrip('/')}/as_of={as_of}"
    (lines.select("medicine_id", "order_quantity", "unit_price", "order_value", "supplier_id")
     .repartition("supplier_id").sortWithinPartitions("supplier_id", "medicine_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").option("header", True)
     .partitionBy("supplier_id").csv(folder))
    return (spark.read.schema(ORDER_LIST_SCHEMA).option("header", True).csv(folder)
            .select("medicine_id", F.col("supplier_id"), "order_quantity", "unit_price", "order_value"))
