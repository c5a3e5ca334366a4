"""Streaming stock totals per batch from the stock movement feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflife.streaming.sinks import append_changes, read_current

STOCK_STATE_SCHEMA = ("batch_no string, medicine_id bigint, purchased_units bigint, "
                      "sold_units bigint, adjusted_units bigint, on_hand_units bigint, "
                      "on_hand_as_of bigint, low_stock boolean")


def batch_stock_updates(moves: DataFrame, as_of, threshold: int = 10) -> DataFrame:
    """Per-batch purchased, sold and adjusted units from a stream of landed moves.

    The input holds each move id once (as ``start_stock_move_landing`` writes
    it), so the only state is one row per batch key. Moves without a batch
    number are ignored.
    """
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    cut = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    kind, qty = F.col("kind"), F.col("quantity")
    signed = (F.when(kind == "purchase", qty).when(kind == "sale", -qty)
              .when(kind == "adjustment", qty))
    agg = (moves.where(F.col("batch_no").isNotNull())
           .groupBy("batch_no", "medicine_id")
           .agg(F.sum(F.when(kind == "purchase", qty)).alias("p"),
                F.sum(F.when(kind == "sale", qty)).alias("s"),
                F.sum(F.when(kind == "adjustment", qty)).alias("a"),
                F.sum(F.when(F.col("moved_at") < cut, signed)).alias("asof")))
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("p", "s", "a", "asof")]
    on_hand = z[0] - z[1] + z[2]
    return agg.select("batch_no", "medicine_id", z[0].alias("purchased_units"),
                      z[1].alias("sold_units"), z[2].alias("adjusted_units"),
                      on_hand.alias("on_hand_units"), z[3].alias("on_hand_as_of"),
                      (on_hand < threshold).alias("low_stock"))


def start_stock_alerts(moves: DataFrame, as_of, table: str, checkpoint: str,
                       threshold: int = 10, available_now: bool = True) -> StreamingQuery:
    """Run the per-batch stock stream over landed moves, logging changed batches to ``table``.

    Read the table with ``read_stock_alerts``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, table)

    writer = (batch_stock_updates(moves, as_of, threshold).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stock_alerts(spark, table: str) -> DataFrame:
    """Current batch rows of a table kept by ``start_stock_alerts``."""
    return read_current(spark, table, ["batch_no", "medicine_id"], STOCK_STATE_SCHEMA)


def read_expiry_alerts(spark, table: str, purchases: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Batches that still hold stock and expire from ``as_of`` to ``days`` later.

    Stock comes from a table kept by ``start_stock_alerts``, so a new day needs neither a new
    stream nor the feed. A batch received more than once expires on its earliest date; batches
    without any are left out.
    """
    first = F.lit(as_of).cast("date")
    expiring = (purchases.groupBy("batch_no", "medicine_id").agg(F.min("expiry_date").alias("expiry_date"))
                .where(F.col("expiry_date").between(first, F.date_add(first, days))))
    return (read_stock_alerts(spark, table).where("on_hand_units > 0").join(expiring, ["batch_no", "medicine_id"])
            .select("batch_no", "medicine_id", "expiry_date", F.datediff("expiry_date", first).alias("days_to_expiry"), "on_hand_units"))


# Plain SQL for cross-checking in DuckDB: the per-batch totals after the whole feed.
STOCK_ALERTS_SQL = """
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY received_at) AS r
                 FROM stock_move) WHERE r = 1 AND batch_no IS NOT NULL),
t AS (
  SELECT batch_no, medicine_id,
         coalesce(sum(quantity) FILTER (WHERE kind = 'purchase'), 0)::bigint AS p,
         coalesce(sum(quantity) FILTER (WHERE kind = 'sale'), 0)::bigint AS s,
         coalesce(sum(quantity) FILTER (WHERE kind = 'adjustment'), 0)::bigint AS a,
         coalesce(sum(CASE WHEN kind = 'purchase' THEN quantity WHEN kind = 'sale' THEN -quantity
                           WHEN kind = 'adjustment' THEN quantity END)
                  FILTER (WHERE moved_at < DATE '{as_of}' + INTERVAL 1 DAY), 0)::bigint AS h
  FROM once GROUP BY 1, 2)
SELECT batch_no, medicine_id, p AS purchased_units, s AS sold_units, a AS adjusted_units,
       p - s + a AS on_hand_units, h AS on_hand_as_of, p - s + a < {threshold} AS low_stock
FROM t
"""


def run_stock_pipeline(raw_moves: DataFrame, as_of, landing_table: str, alerts_table: str,
                       checkpoint: str, threshold: int = 10,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Land the raw movement feed (each move id once, earliest arrival) and keep the
    per-batch totals from the landed table, as two chained checkpointed streams.

    With ``available_now`` the landing stream drains first and the totals stream
    then reads everything landed; otherwise both run continuously.
    """
    from shelflife.streaming.ingest import ensure_landing_table, start_stock_move_landing

    spark = raw_moves.sparkSession
    ensure_landing_table(spark, landing_table)
    landing = start_stock_move_landing(raw_moves, landing_table, f"{checkpoint}/landing",
                                       available_now)
    if available_now:
        landing.awaitTermination()
    alerts = start_stock_alerts(spark.readStream.table(landing_table), as_of, alerts_table,
                                f"{checkpoint}/alerts", threshold, available_now)
    return [landing, alerts]
