"""Vectors packed into blocks, and pairs of blocks dealt out as tasks of bounded size."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BYTES = 32 << 20


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows in double precision; components that a shorter vector lacks are 0."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def block_pairs(left: DataFrame, right: DataFrame, meet: Column, blocks: tuple[int, int], block_bytes: int) -> DataFrame:
    """Join the blocks of two tables for which ``meet`` holds; ``blocks`` says how many each table has.

    Both tables are dealt into parts, and a task pairs one part of each. The parts are written
    once and read by every task that needs them, so the disk this takes grows with the vectors,
    not with the pairs. The size of a part bounds a task's memory.
    """
    enough = math.ceil(math.sqrt(4 * left.sparkSession.sparkContext.defaultParallelism))
    parts = [max(1, min(n, max(enough, n * block_bytes // PART_BYTES + 1))) for n in blocks]
    return left.repartition(parts[0]).hint("shuffle_replicate_nl").join(right.repartition(parts[1]), meet)
