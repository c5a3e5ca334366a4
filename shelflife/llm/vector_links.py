"""Near-duplicate vectors: all pairs by cosine, tile by tile, along the principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.blocks import block_pairs, finite, matrix
from shelflife.llm.components import connected_components, spanning_links
from shelflife.llm.storage import staged

BLOCK_ROWS = 4096
SAMPLE_VALUES = 1_000_000
SLACK = 1e-5


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, those that carry most of the sample's length first."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of the unit vectors ``a`` and ``b`` with cosine of at least ``threshold``, strip by strip.

    Along the axes, the leading quarter of the products comes first. What the other dimensions
    can add is at most the product of the lengths left there, so most pairs stop here; the
    rest go on to half of the dimensions, then to the exact cosine in double precision.
    """
    ra, rb = (a @ axes).astype(np.float32), (b @ axes).astype(np.float32)
    steps = sorted({max(1, a.shape[1] // 4), max(1, a.shape[1] // 2)})
    rest = [[np.sqrt(np.maximum(0, 1 - (r[:, :k].astype(float) ** 2).sum(1))).astype(np.float32) for k in steps] for r in (ra, rb)]
    least = np.float32(threshold - SLACK)
    for first in range(0, len(a), 256):
        strip = slice(first, first + 256)
        cosine = ra[strip, : steps[0]] @ rb[:, : steps[0]].T
        x, y = np.nonzero(cosine + rest[0][0][strip, None] * rest[1][0] >= least)
        if len(x) > 50_000:
            x, y = np.nonzero(a[strip] @ b.T >= threshold)
            yield x + first, y
            continue
        done = steps[0]
        cosine, x = cosine[x, y], x + first
        for level, k in enumerate(steps[1:], 1):
            cosine = cosine + np.einsum("ij,ij->i", ra[x, done:k], rb[y, done:k])
            able = cosine + rest[0][level][x] * rest[1][level][y] >= least
            x, y, cosine, done = x[able], y[able], cosine[able], k
        exact = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
        yield x[exact], y[exact]


def vector_links(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``threshold``. n_links counts the other
    rows linked directly, component_id is the smallest vec_id reachable over links and kept
    marks the row that has it. Vectors that are null, empty, zero, or hold a null or non-finite
    component link with nothing. Components that a shorter vector lacks count as 0. Equal
    vectors are compared once, whatever their number. Other columns are ignored.

    The vectors are sorted along their first principal axis and packed into blocks. Blocks
    further apart on it than any linked pair can be are never paired. The axes come from a
    sample of at most a million values; they decide the speed, not the links.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    unique = staged(usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "unique_vectors")
    count, width = unique.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    size = max(100, SAMPLE_VALUES // width)
    sample = unique.sample(min(1.0, size / max(count, 1)), seed=1).select("vector").limit(size).toPandas()["vector"]

    def units(found: list[np.ndarray]) -> np.ndarray:
        out = matrix(found, width)
        out /= np.abs(out).max(axis=1, keepdims=True)
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    sampled = units(list(sample)) if len(sample) else np.eye(1, width)
    axes = principal_axes(sampled)
    blocks = count // BLOCK_ROWS + 1
    bounds = np.quantile(sampled @ axes[:, 0], np.arange(1, blocks) / blocks)
    shared = spark.sparkContext.broadcast((axes, bounds))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        axes, bounds = shared.value
        for part in batches:
            part["lead"] = units(list(part["vector"])) @ axes[:, 0]
            yield part.assign(block=np.searchsorted(bounds, part["lead"]))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("lead")
        parts = [block.iloc[i: i + 2 * BLOCK_ROWS] for i in range(0, len(block), 2 * BLOCK_ROWS)]
        return pd.DataFrame({"low": [p["lead"].min() for p in parts], "high": [p["lead"].max() for p in parts],
                             "ids": [p["first_id"].to_numpy("<i8").tobytes() for p in parts],
                             "copies": [p["copies"].to_numpy("<i8").tobytes() for p in parts],
                             "units": [units(list(p["vector"])).tobytes() for p in parts]})

    packed = staged(unique.mapInPandas(place, "vector array<double>, first_id long, copies long, lead double, block long")
                    .groupBy("block").applyInPandas(pack, "low double, high double, ids binary, copies binary, units binary"), "vector_blocks")
    # Unit vectors with this cosine lie at most this far apart, and so do their places on an axis.
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    spans = packed.select("low", "high", F.xxhash64("ids").alias("key")).toPandas().sort_values(["low", "high", "key"])
    last = np.searchsorted(spans["low"], spans["high"] + reach, side="right") - 1
    places = spark.createDataFrame(pd.DataFrame({"key": spans["key"], "place": np.arange(len(spans)), "last": last}).astype("int64"), "key long, place long, last long")
    numbered = packed.select(F.xxhash64("ids").alias("key"), "ids", "copies", "units").join(places, "key")
    left = numbered.select(F.col("place").alias("i"), "last", *[F.col(c).alias(f"{c}_i") for c in ("ids", "copies", "units")])
    right = numbered.select(F.col("place").alias("j"), "ids", "copies", "units")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        axes = shared.value[0]
        for tiles in batches:
            trees, ids, linked = [np.empty((2, 0), np.int64)], [], []
            for tile in tiles.itertuples(index=False):
                ids_a, ids_b, copies_a, copies_b = (np.frombuffer(x, "<i8") for x in (tile.ids_i, tile.ids, tile.copies_i, tile.copies))
                a, b = (np.frombuffer(x).reshape(-1, width) for x in (tile.units_i, tile.units))
                linked_a, linked_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                for x, y in close_pairs(a, b, axes, threshold):
                    if tile.i == tile.j:
                        x, y = x[x < y], y[x < y]
                    np.add.at(linked_a, x, copies_b[y])
                    np.add.at(linked_b, y, copies_a[x])
                    trees.append(np.array(spanning_links(ids_a[x], ids_b[y])))
                trees = [np.array(spanning_links(*np.concatenate(trees, axis=1)))]
                ids += [ids_a[linked_a > 0], ids_b[linked_b > 0]]
                linked += [linked_a[linked_a > 0], linked_b[linked_b > 0]]
            yield pd.DataFrame({"a": trees[0][0], "b": trees[0][1], "n": 0})
            if ids:
                sums = pd.Series(np.concatenate(linked)).groupby(np.concatenate(ids)).sum()
                yield pd.DataFrame({"a": sums.index, "b": sums.index, "n": sums.to_numpy()})

    pairs = block_pairs(left, right, F.col("j").between(F.col("i"), F.col("last")), (len(spans), len(spans)), BLOCK_ROWS * (width + 2) * 8)
    found = staged(pairs.mapInPandas(compare, "a long, b long, n long"), "vector_links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("near"))
    groups = connected_components(found.where("n = 0")).withColumnRenamed("id", "first_id")
    known = (unique.join(counts, "first_id", "left").join(groups, "first_id", "left")
             .select("vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
