"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def at_most(rows: DataFrame, key: str, most: int, group: str | None = None) -> DataFrame:
    """About ``most`` rows, or as many per value of ``group``, chosen by a hash of ``key``; all, if there are fewer.

    The choice is the same in every run and no larger than ``most`` plus chance.
    """
    share = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    if group is None:
        return rows.where(share < min(1.0, most / max(1, rows.count())))
    sizes = rows.groupBy(group).agg((F.lit(most) / F.count(F.lit(1))).alias("sample_share"))
    # One small row per group goes to the rows, which stay where they are. Whoever samples by group keeps a model of each.
    return rows.join(F.broadcast(sizes), group).where(share < F.col("sample_share")).drop("sample_share")
