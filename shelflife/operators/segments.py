"""Customers grouped by buying behaviour into a fitting number of segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.operators.customers import NUMERIC_FEATURES

# Counts and days are spread over orders of magnitude.
LONG_TAILED = ["n_sales", "n_lines", "days_since_last_sale"]
MOST_SEGMENTS = 10
# Customers that the first centres are sought among; all customers then move them.
FIRST_CUSTOMERS = 100_000
MOST_PASSES = 200
TOLERANCE = 1e-6


def scaled_features(features: DataFrame) -> DataFrame:
    """(customer_id, features): the numeric features as one vector, each with mean 0 and deviation 1.

    Long-tailed ones enter by their logarithm. One without spread or values is 0 throughout.
    """
    values = [F.coalesce(F.log1p(F.greatest(F.lit(0.0), c)) if c in LONG_TAILED else F.col(c), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    rows = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="values").transform(features.select("customer_id", *values))
    scaler = StandardScaler(inputCol="values", outputCol="features", withMean=True, withStd=True)
    return scaler.fit(rows).transform(rows).select("customer_id", "features")


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def settled_centres(points: DataFrame, splits: list[np.ndarray]) -> list[np.ndarray]:
    """The centres of each split, moved to the mean of the rows of ``points`` nearest to them until they stay.

    A pass over the rows serves all splits that still move. It reads them packed into matrices.
    """
    splits, moving, width = list(splits), list(range(len(splits))), splits[0].shape[1]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"matrix": [np.stack(rows["features"].to_list()).tobytes()]})

    packed = points.select("features").mapInPandas(pack, "matrix binary").checkpoint()
    for _ in range(MOST_PASSES):
        now = {n: splits[n] for n in moving}

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {n: np.zeros((len(c), c.shape[1] + 1)) for n, c in now.items()}
            for rows in batches:
                for matrix in rows["matrix"]:
                    own = np.frombuffer(matrix).reshape(-1, width)
                    counted = np.column_stack([own, np.ones(len(own))])
                    for n, centres in now.items():
                        sums[n] += (_nearest(own, centres) == np.arange(len(centres))[:, None]).astype(float) @ counted
            yield pd.DataFrame([(n, i, row.tolist()) for n, own in sums.items() for i, row in enumerate(own)], columns=["split", "centre", "sums"])

        added = (packed.mapInPandas(add_up, "split int, centre int, sums array<double>")
                 .groupBy("split", "centre").agg(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).collect())
        moved = {n: c.copy() for n, c in now.items()}
        for n, i, *sums, size in added:
            if size:
                moved[n][i] = np.array(sums) / size
        moving = [n for n in moving if np.linalg.norm(moved[n] - now[n], axis=1).max() > TOLERANCE]
        for n in moving:
            splits[n] = moved[n]
        if not moving:
            break
    return splits


def customer_segments(features: DataFrame, out: str, seed: int) -> DataFrame:
    """(customer_id, segment) for every row of ``features``; segment 1 is the largest.

    K-means splits the customers into 2 to 10 segments, and the split with the best mean
    silhouette counts. Fewer than two different customers form one segment. ``out/silhouettes``
    keeps the silhouette of each split tried, ``out/segments`` each segment's size and mean
    features; a rerun replaces both.

    The centres start from about a hundred thousand customers (all, if fewer), where many small
    steps are cheap. Then passes over all customers move the centres of all splits together.
    """
    spark = features.sparkSession
    features = features.checkpoint()
    if features.isEmpty():
        return features.select("customer_id", F.lit(1).alias("segment"))
    points = scaled_features(features).checkpoint()
    different = len(points.select("features").distinct().take(MOST_SEGMENTS))
    share = points.count() // FIRST_CUSTOMERS + 1
    first = points if share == 1 else points.where(F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(share)) == 0)
    first.persist()
    try:
        splits = [np.array(KMeans(k=k, seed=seed, maxIter=MOST_PASSES, tol=TOLERANCE).fit(first).clusterCenters()) for k in range(2, different + 1)]
    finally:
        first.unpersist()
    rows = points.select("customer_id", vector_to_array("features").alias("features")).checkpoint()
    if not splits:
        splits = [np.zeros((1, len(NUMERIC_FEATURES)))]
    elif share > 1:
        splits = settled_centres(rows, splits)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                own = np.stack(part["features"].to_list())
                yield part.assign(nearest=list(np.column_stack([_nearest(own, c) for c in splits]).astype(np.int32)))

    assigned = rows.mapInPandas(assign, "customer_id long, features array<double>, nearest array<int>").checkpoint()
    tried = []
    for n, centres in enumerate(splits if different > 1 else []):
        split = assigned.select(array_to_vector("features").alias("features"), F.col("nearest")[n].alias("prediction"))
        tried.append((len(centres), ClusteringEvaluator(metricName="silhouette").evaluate(split)))
    spark.createDataFrame(tried, "k int, silhouette double").coalesce(1).write.mode("overwrite").parquet(f"{out}/silhouettes")
    best = max(range(len(tried)), key=lambda n: tried[n][1], default=0)
    best = assigned.select("customer_id", F.col("nearest")[best].alias("prediction"))
    # At most ten rows, so one window orders them all.
    sizes = best.groupBy("prediction").agg(F.count(F.lit(1)).alias("size"), F.min("customer_id").alias("first"))
    ranks = sizes.select("prediction", F.row_number().over(Window.orderBy(F.desc("size"), "first")).alias("segment"))
    found = best.join(F.broadcast(ranks), "prediction").select("customer_id", "segment")
    (found.join(features, "customer_id").groupBy("segment")
     .agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"mean_{c}") for c in NUMERIC_FEATURES])
     .write.mode("overwrite").parquet(f"{out}/segments"))
    return found
