"""Landing the raw feeds in tables, each record once, across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflife.sources.schemas import STOCK_MOVE


def ensure_landing_table(spark, table: str) -> None:
    """Create the empty landing table for stock moves if it does not exist yet."""
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], STOCK_MOVE).write.saveAsTable(table)


def _start_landing(feed: DataFrame, table: str, checkpoint: str, key: str, arrival: str,
                   available_now: bool) -> StreamingQuery:
    """Append each ``key`` once, keeping its earliest ``arrival``, to ``table``.

    Each micro-batch keeps the earliest copy of every id it holds and drops ids already landed;
    replaying a batch after a failure therefore adds nothing twice, and no id is held in state.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        # A partition is one id's copies within one micro-batch: a few rows.
        first = Window.partitionBy(key).orderBy(arrival)
        earliest = (batch.withColumn("_r", F.row_number().over(first))
                    .where(F.col("_r") == 1).drop("_r")).persist()
        try:
            low, high = earliest.agg(F.min(key), F.max(key)).first()
            if low is None:
                return
            spark = batch.sparkSession
            if spark.catalog.tableExists(table):
                # Ids rise with time and copies arrive within weeks, so only landed rows in the
                # batch's id range can clash; the range filter lets Parquet skip older row groups.
                landed = spark.table(table).select(key).where(F.col(key).between(low, high))
                fresh = earliest.join(landed, key, "left_anti").select(*batch.columns)
            else:
                fresh = earliest.select(*batch.columns)
            fresh.write.mode("append").saveAsTable(table)
        finally:
            earliest.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_sale_item_landing(lines: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append each sale line id once to the table ``table``; lines loaded again are exact copies."""
    return _start_landing(lines, table, checkpoint, "sale_item_id", "loaded_at", available_now)


def start_stock_move_landing(moves: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append each move id once, keeping its earliest arrival, to the table ``table``."""
    return _start_landing(moves, table, checkpoint, "move_id", "received_at", available_now)


# Plain SQL for cross-checking in DuckDB: what the landed tables hold after the whole feed.
SALE_ITEM_LANDING_SQL = "SELECT DISTINCT * FROM pharmacy_sale_item"

STOCK_MOVE_LANDING_SQL = """
SELECT move_id, medicine_id, batch_no, kind, quantity, moved_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY received_at) AS r FROM stock_move)
WHERE r = 1
"""
