"""Row numbers within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARES = 512


def numbered(df: DataFrame, group: str, unique: list[str], name: str, details: DataFrame | None = None) -> DataFrame:
    """Add ``name``: a number from 0, without gaps, for every row of each ``group``.

    Rows are dealt into 512 shares of their group by a hash of the ``unique`` columns. A
    share's rows are sorted on their own and start where the earlier shares end, so one group
    may hold most of the table. The numbering is the same in every run. Rows that agree in all
    ``unique`` columns get neighbouring numbers in no fixed order. ``group`` must not be null.
    Columns of ``details``, one row per group, come along without another shuffle of the rows.
    """
    share = f"{name}_share"
    start = f"{name}_start"
    dealt = df.withColumn(share, F.pmod(F.xxhash64(*unique), F.lit(SHARES)))
    counts = dealt.groupBy(group, share).agg(F.count(F.lit(1)).alias(name))
    before = Window.partitionBy(group).orderBy(share).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, share, F.coalesce(F.sum(name).over(before), F.lit(0)).alias(start))
    if details is not None:
        starts = starts.join(details, group)
    within = Window.partitionBy(group, share).orderBy(*unique)
    return (dealt.withColumn(name, F.row_number().over(within) - 1)
            .join(starts, [group, share])
            .withColumn(name, F.col(name) + F.col(start))
            .drop(share, start))
