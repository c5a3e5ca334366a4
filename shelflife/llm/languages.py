"""Language of a text by rank-order n-gram profiles."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
EXAMPLES = 1500
SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the runs of one to three letters in a text, in lower case.

    Anything between words counts as one space, as does either end. A key holds the characters'
    code points, 21 bits each.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    is_letter = _letters()[points]
    points = np.where(is_letter, points, SPACE)[is_letter | np.concatenate([[True], is_letter[:-1]])]
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    return np.unique(np.concatenate([points[points != SPACE], pairs, triples]), return_counts=True)


def most_frequent(keys: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent keys, ties by key."""
    if len(keys) > size:
        able = counts >= np.partition(counts, -size)[-size]
        keys, counts = keys[able], counts[able]
    return keys[np.lexsort((keys, -counts))][:size]


class Profiles:
    """Ranked n-grams of each language, to compare documents with."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.keys = np.unique(np.concatenate([profiles[n] for n in self.names])) if profiles else np.empty(0, np.int64)
        self.ranks = np.full((len(self.names), len(self.keys) + 1), -1)
        for row, name in zip(self.ranks, self.names):
            row[np.searchsorted(self.keys, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(self, text: str) -> tuple[str, float]:
        """The language with the least out-of-place distance, and how far the distance is below the largest possible.

        Each of the text's most frequent n-grams adds the difference of its ranks, or the
        profile size if the language's profile lacks it.
        """
        keys, counts = ngram_counts(text)
        if not self.names or not (keys < 1 << 21).any():
            return "und", 0.0
        own = most_frequent(keys, counts)
        place = np.searchsorted(self.keys, own)
        place[self.keys[np.minimum(place, len(self.keys) - 1)] != own] = len(self.keys)
        ranks = self.ranks[:, place]
        distance = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best] / (PROFILE_SIZE * len(own)))


def language_profiles(examples: DataFrame) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language in ``examples`` (text, lang)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                keys, counts = ngram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    grams = (examples.where("text is not null and lang is not null").select("text", "lang").mapInPandas(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_SIZE).toPandas())
    return {lang: own.sort_values("place")["gram"].to_numpy() for lang, own in grams.groupby("lang")}


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row of ``docs``, from its whole ``text`` alone.

    lang_pred is a language of ``profiles``, or ``und`` with score 0 if the text is null or has
    no letter. Ties go to the first name. Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = Profiles(shared.value)
        return pd.DataFrame([known.nearest(t or "") for t in texts], columns=["lang_pred", "score"])

    # Spark would predict anew for a filter on the result, in a second worker beside the first.
    once = predict.asNondeterministic()
    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("language_found", once("text")).select(*[docs[c] for c in docs.columns], "language_found.*")
