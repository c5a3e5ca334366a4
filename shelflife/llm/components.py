"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.storage import checkpointed


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links between ``a`` and ``b``: one link from every node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def thinned(links: DataFrame) -> DataFrame:
    """Replace each batch of links (a, b) by links that connect the same nodes, at most one per node."""
    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            a, b = spanning_links(rows["a"].to_numpy(), rows["b"].to_numpy())
            yield pd.DataFrame({"a": a, "b": b})

    return links.select("a", "b").mapInPandas(thin, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every node of the links (a, b); component_id is the smallest id reachable.

    Alternates two steps until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller neighbours do. Each step is a minimum per node and a
    join with it, so a node with most of the links never gathers them in one task. Nodes
    without links are absent; repeated links and links of a node with itself are harmless.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, seen = checkpointed(ordered.distinct()), None
    while True:
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        raised = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        moved = raised.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = checkpointed(moved.union(lowest.select("a", "low")).distinct())
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .union(now.select("b", "b").distinct()))
