"""Exact duplicates: texts that are equal byte for byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.storage import staged

# At most this many groups can each hold more than one row in this many.
LARGE_GROUPS = 10_000


def exact_copies(docs: DataFrame, largest: bool = False, digest: Callable[[str], Column] = F.md5) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs`` (doc_id, text).

    Rows with equal texts form a group, found by a 128-bit hash and confirmed by comparing the
    texts themselves. The row with the smallest doc_id stays, with ``largest`` the one with the
    largest. A null text counts as empty. Rows that repeat a doc_id with the same text stay or
    go together. Other columns of ``docs`` are not read.

    ``digest`` maps the text column to its hash, a string; any hash gives the same groups.
    """
    best = F.max if largest else F.min
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", digest("text"))
    # Grouping by the text too makes Spark compare the bytes behind equal hashes. Copies meet
    # before the shuffle, so it carries each text about once.
    texts = rows.groupBy("content", "text").agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = staged(texts.groupBy("content").agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                                                 F.count(F.lit(1)).alias("texts")), "text_groups")
    collisions = groups.where("texts > 1").select("content")
    if not collisions.isEmpty():
        rows = _told_apart(rows, collisions)
        groups = staged(rows.groupBy("content").agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text_groups")
    rows = rows.select("doc_id", "content", F.sha2("text", 256).alias("text_sha256"))
    return (_with_group(rows, groups.select("content", "keep_id", "group_size"))
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def _told_apart(rows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Add a number to the hash wherever different texts share it."""
    order = Window.partitionBy("content").orderBy("text")
    texts = rows.join(collisions, "content").select("content", "text").distinct().withColumn("text_number", F.row_number().over(order))
    return (rows.join(texts, ["content", "text"], "left")
            .withColumn("content", F.concat_ws(":", "content", "text_number")).drop("text_number"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows with the group of their content, whatever share of the rows one group holds.

    Large groups are few and go to every task. Their rows then carry their own id as join key
    and spread out, while the other groups are joined by content.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    is_large = F.col("group_size") > total / LARGE_GROUPS
    large = groups.where(is_large & (F.col("group_size") > 1)).select("content", F.col("keep_id").alias("large_keep"), F.col("group_size").alias("large_size"))
    others = groups.where(~is_large & (F.col("group_size") > 1)).withColumnRenamed("content", "join_key")
    return (rows.join(F.broadcast(large), "content", "left")
            .withColumn("join_key", F.when(F.col("large_keep").isNull(), F.col("content")).otherwise(F.col("doc_id").cast("string")))
            .join(others, "join_key", "left")
            .withColumn("keep_id", F.coalesce("large_keep", "keep_id", "doc_id"))
            .withColumn("group_size", F.coalesce("large_size", "group_size", F.lit(1).cast("long"))))
