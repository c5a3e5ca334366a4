"""Mixing of sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.ranks import numbered

MOST_COPIES = 3
OFFSETS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to (source_key, source_size): each source's share of all sizes.

    Sources weigh 1, 2, 3, 1, ... in order of their keys. A source gets at most three times
    its size; what it can't take goes to the others by weight. So every source gets the
    smaller of that limit and ``level * weight``, with one level for all: with the sources in
    order of limit / weight, the first ones reach their limits and the level shares out the
    rest. There is one row per source, few enough for one window.
    """
    weighted = sizes.withColumn("weight", (F.row_number().over(Window.orderBy("source_key")) - 1) % 3 + 1)
    weighted = weighted.withColumn("most", F.col("source_size") * MOST_COPIES)
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    first = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(Window.partitionBy())
    return (weighted.withColumn("level", level)
            .withColumn("target", F.least(F.col("most").cast("double"), first * F.col("weight")))
            .drop("weight", "most", "level"))


def _passed(place: Column) -> Column:
    """Whole numbers passed by the first ``place`` documents of a source."""
    return F.shiftright(F.col("mix_expected") * place + F.col("mix_offset"), 20)


def mixed_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Add size, source_size, target, copies and taken to every row of ``docs`` (doc_id, text, source).

    ``copies`` says how often the mix holds the document and ``taken`` how many words that is.
    Within a source every document expects target / source_size copies. In order of size, the
    running sum of these expectations plus one random offset per source passes whole numbers;
    a document is taken once for each that it passes. Neighbours differ little in size, so the
    taken words come near the target; of 64 random offsets, a source takes the one that brings
    them nearest. The offsets depend on ``seed`` and the source alone, so reruns agree.

    A null source is a source of its own, the last; a null text has size 0. Repeated rows are
    sampled one by one. Columns of ``docs`` with the names of added ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    # Keys sort by code point with null last; 'v' marks a value.
    key = F.coalesce(F.concat(F.lit("v"), F.col("source")), F.lit("w"))
    docs = docs.withColumn("size", word_count(F.col("text"))).withColumn("mix_group", F.struct(key.alias("source_key"), "size"))
    groups = docs.groupBy("mix_group").agg(F.count(F.lit(1)).alias("docs")).select("mix_group", "mix_group.*", "docs")
    smaller = Window.partitionBy("source_key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("mix_before", F.coalesce(F.sum("docs").over(smaller), F.lit(0)))
    targets = source_targets(groups.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")))
    # Expectation and offset are whole numbers of 2**-20, so the running sums are exact.
    expected = F.coalesce(F.round(F.try_divide("target", "source_size") * (1 << 20)).cast("long"), F.lit(0))
    groups = groups.join(targets, "source_key").withColumn("mix_expected", expected)
    tries = groups.withColumn("try", F.explode(F.sequence(F.lit(1), F.lit(OFFSETS)))).withColumn(
        "mix_offset", F.pmod(F.xxhash64(F.lit(seed), "source_key", "try"), F.lit(1 << 20)))
    taken = F.col("size") * (_passed(F.col("mix_before") + F.col("docs")) - _passed(F.col("mix_before")))
    tries = tries.groupBy("source_key", "mix_offset").agg(F.abs(F.sum(taken) - F.first("target")).alias("miss"))
    offsets = tries.groupBy("source_key").agg(F.min_by("mix_offset", F.struct("miss", "mix_offset")).alias("mix_offset"))
    groups = groups.join(offsets, "source_key").select("mix_group", "mix_before", "source_size", "target", "mix_expected", "mix_offset")
    place = F.col("mix_before") + F.col("mix_number")
    return (numbered(docs, "mix_group", ["doc_id"], "mix_number", groups)
            .withColumn("copies", _passed(place + 1) - _passed(place))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("mix_group", "mix_before", "mix_expected", "mix_offset", "mix_number"))
