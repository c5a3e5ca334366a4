"""Reminders for medicines whose stock stays low without a delivery, from the stock movement feed."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelflife.streaming.sinks import append_changes, read_current

WAIT_SCHEMA = "medicine_id bigint, low_since timestamp_ntz, due_at timestamp_ntz, on_hand_units bigint, status string"
STATE_SCHEMA = "stock bigint, low_since bigint, is_due boolean"


def low_stock_waits(moves: DataFrame, threshold: int = 10, days: int = 7) -> DataFrame:
    """How each medicine's waits for a delivery stand, from a stream of landed moves.

    A wait begins when a medicine's stock falls below ``threshold`` or a delivery leaves it
    there, and ends with the next delivery or when stock is up again. It is ``due`` once it has
    lasted ``days`` days; before that it is ``waiting`` or, if it ended in time, ``ended``. The
    time of arrival is the clock. The state of a medicine is its stock and its open wait.
    """
    span = pd.Timedelta(days=days).value

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stock, since, is_due = state.get if state.exists else (0, None, False)
        was_low = stock < threshold if state.exists else False
        waits = {}
        instants = pd.concat(batches).groupby("received_at").agg(change=("change", "sum"), delivered=("delivered", "any"))
        for now, change, delivered in zip(instants.index.astype("datetime64[ns]").astype("int64"), instants["change"], instants["delivered"]):
            if since is not None and not is_due and now > since + span:
                waits[since], is_due = (stock, "due"), True
            stock += int(change)
            if since is not None and (delivered or stock >= threshold):
                if not is_due:
                    waits[since] = stock, "ended"
                since = None
            if stock < threshold and (delivered or not was_low):
                since, is_due = int(now), False
            was_low = stock < threshold
        if since is not None and not is_due:
            waits[since] = stock, "waiting"
        state.update((stock, since, is_due))
        begun = pd.to_datetime(pd.Series(list(waits), dtype="int64"))
        yield pd.DataFrame({"medicine_id": key[0], "low_since": begun, "due_at": begun + pd.Timedelta(days=days),
                            "on_hand_units": [units for units, _ in waits.values()], "status": [status for _, status in waits.values()]})

    kind, units = F.col("kind"), F.col("quantity")
    return (moves.where(kind.isin("purchase", "sale", "adjustment"))
            .select("medicine_id", "received_at", F.when(kind == "sale", -units).otherwise(units).alias("change"),
                    ((kind == "purchase") & (units > 0)).alias("delivered"))
            .groupBy("medicine_id").applyInPandasWithState(follow, WAIT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout))


def start_reorder_reminders(moves: DataFrame, table: str, checkpoint: str, threshold: int = 10, days: int = 7,
                            available_now: bool = True) -> StreamingQuery:
    """Follow landed moves, logging changed waits to ``table``; read it with ``read_reorder_reminders``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, table)

    writer = (low_stock_waits(moves, threshold, days).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_reorder_reminders(spark: SparkSession, table: str, clock: Column) -> DataFrame:
    """One row per wait that lasted its whole time, as of ``clock``, the latest arrival in the feed.

    A wait that no later move of its medicine has touched is due as soon as the feed's clock has
    passed ``due_at``.
    """
    waits = read_current(spark, table, ["medicine_id", "low_since"], WAIT_SCHEMA)
    is_due = (F.col("status") == "due") | ((F.col("status") == "waiting") & (F.col("due_at") < clock))
    return waits.where(is_due).select("medicine_id", "low_since", "due_at", "on_hand_units")
