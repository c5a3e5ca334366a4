"""Exact top-k search by inner product with MaxScore pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.blocks import block_pairs, finite, matrix
from shelflife.llm.storage import staged

QUERY_ROWS = 1024
SHARD_ROWS = 4096


class Shard:
    """Part of the searched rows: for each term, the row numbers and weights that are not 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.postings = [(rows, column[rows]) for column in weights.T for rows in [np.flatnonzero(column)]]
        self.high, self.low = weights.max(axis=0, initial=0), weights.min(axis=0, initial=0)

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of all rows that can be among the ``k`` best, ties included.

        A term adds at most its bound to a score. Terms are traversed from the largest bound
        on, until the others together stay below the k-th best score known: those are not
        essential, and only rows that they can still lift to that score are probed for them.
        """
        bound = np.maximum(query * self.high, query * self.low)
        order = np.argsort(-bound, kind="stable")
        left = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0]])
        scores = np.zeros(len(self.weights), np.int64)
        least = None
        for n, term in enumerate(order):
            if n % 8 == 0 and n and len(scores) > k:
                best = np.argpartition(scores, -k)[-k:]
                known = (self.weights[best] @ query).min()
                least = known if least is None else max(least, known)
            if least is not None and left[n] < least:
                break
            rows, weights = self.postings[term]
            if query[term]:
                scores[rows] += weights * query[term]
        else:
            n = len(order)
        rows = np.arange(len(scores)) if least is None else np.flatnonzero(scores + left[n] >= least)
        scores = scores[rows]
        for first in range(n, len(order), 8):
            terms = order[first: first + 8]
            scores = scores + self.weights[np.ix_(rows, terms)] @ query[terms]
            able = scores + left[min(first + 8, len(order))] >= least
            rows, scores = rows[able], scores[able]
        if len(rows) > k:
            able = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[able], scores[able]
        return rows, scores


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best matches of every row that ``is_query`` marks.

    Rows are ``vectors`` (vec_id, embedding) with each component x turned into floor(scale * x).
    The score is the inner product in whole numbers; all rows but the query's own compete, and
    ties go to the smaller vec_id. With fewer rows, all are returned. Vectors that are null,
    empty, or hold a null or non-finite component take no part; components that a shorter
    vector lacks count as 0. vec_id must be unique. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.where(finite(vector) & F.col("vec_id").isNotNull()).select("vec_id", vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]

    def packer(size: int):
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in batches:
                for first in range(0, len(part), size):
                    own = part.iloc[first: first + size]
                    weights = np.floor(matrix(list(own["vector"]), width) * scale).astype("<i8")
                    yield pd.DataFrame({"ids": [own["vec_id"].to_numpy("<i8").tobytes()], "weights": [weights.tobytes()]})
        return pack

    schema = "ids binary, weights binary"
    shards = staged(rows.mapInPandas(packer(SHARD_ROWS), schema), "search_shards")
    queries = staged(rows.where("asks").coalesce(8).mapInPandas(packer(QUERY_ROWS), schema), "search_queries")
    left = queries.select(F.col("ids").alias("query_ids"), F.col("weights").alias("query_weights"))
    pairs = block_pairs(left, shards, F.lit(True), (queries.count(), shards.count()), SHARD_ROWS * (width + 1) * 8)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for pair in part.itertuples(index=False):
                ids, query_ids = np.frombuffer(pair.ids, "<i8"), np.frombuffer(pair.query_ids, "<i8")
                shard = Shard(np.frombuffer(pair.weights, "<i8").reshape(-1, width))
                for query_id, query in zip(query_ids, np.frombuffer(pair.query_weights, "<i8").reshape(-1, width)):
                    found, scores = shard.top(query, k + 1)
                    other = ids[found] != query_id
                    best = np.lexsort((ids[found][other], -scores[other]))[:k]
                    yield pd.DataFrame({"query_id": query_id, "vec_id": ids[found][other][best], "score": scores[other][best]})

    merged = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
