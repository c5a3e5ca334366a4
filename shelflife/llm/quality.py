"""Quality of a text by gradient-boosted trees over its statistics."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.storage import staged

EXAMPLES = 12_000
TREES, DEPTH, BINS = 20, 4, 64
_SPACES, _DIGITS, _UPPER, _LOWER = b" \t\n\r\x0b\x0c", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123))
_STOPS = b".,;:!?'\"()-"


def _byte_classes() -> np.ndarray:
    out = np.zeros((256, 8))
    for column, members in enumerate((_SPACES, b"\n", _DIGITS, _UPPER, _LOWER, _STOPS, range(128, 256))):
        out[list(members), column] = 1
    out[:, 7] = out[:, [0, 2, 3, 4, 5, 6]].sum(axis=1) == 0
    return out


_CLASSES = _byte_classes()


def text_statistics(text: str) -> np.ndarray:
    """Twelve figures of a text: its length, shares of kinds of bytes, and how words repeat."""
    raw = text.encode("utf-8", "replace")
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / max(1, len(raw))
    words = text.split()
    n = max(1, len(words))
    return np.array([np.log1p(len(words)), len(raw) / n, *kinds, sum(map(eq, words, words[1:])) / n, len(set(words)) / n])


class FlatTrees:
    """Boosted trees as arrays: all documents go down one level of a tree at a time."""

    def __init__(self, model: GBTClassificationModel):
        weights = list(model.treeWeights)
        self.trees = [self._flat(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, weights)]
        self.depth = max(tree.depth for tree in model.trees)

    @staticmethod
    def _flat(root, weight: float) -> tuple[np.ndarray, ...]:
        feature, limit, left, right, value = [], [], [], [], []

        def add(node) -> int:
            at = len(feature)
            is_leaf = node.subtreeDepth() == 0
            feature.append(0 if is_leaf else node.split().featureIndex())
            limit.append(np.inf if is_leaf else node.split().threshold())
            value.append(node.prediction() * weight)
            left.append(at)
            right.append(at)
            if not is_leaf:
                left[at], right[at] = add(node.leftChild()), add(node.rightChild())
            return at

        add(root)
        return tuple(map(np.array, (feature, limit, left, right, value)))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``features``."""
        rows, total = np.arange(len(features)), np.zeros(len(features))
        for feature, limit, left, right, value in self.trees:
            at = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                at = np.where(features[rows, feature[at]] <= limit[at], left[at], right[at])
            total += value[at]
        return 1 / (1 + np.exp(-2 * total))


def quality_trees(examples: DataFrame) -> FlatTrees | None:
    """Fit histogram gradient-boosted trees on ``examples`` (text, label); None unless both labels occur."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"].astype(float), "figures": [text_statistics(t) for t in rows["text"]]})

    rows = examples.where("label is not null").select(F.coalesce("text", F.lit("")).alias("text"), "label")
    rows = staged(rows.mapInPandas(measure, "label double, figures array<double>"), "text_statistics")
    if rows.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3, seed=1, featuresCol="features")
    return FlatTrees(trees.fit(rows.select("label", array_to_vector("figures").alias("features")).coalesce(4)))


def with_quality(docs: DataFrame, trees: FlatTrees | None, threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1, higher: better) and predicted (1 from ``threshold`` on) to every row of ``docs``.

    Only the whole ``text`` counts; null is scored as empty. Without trees every score is 0.5.
    Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if shared.value is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(shared.value.score(np.stack([text_statistics(t or "") for t in texts])))

    return docs.drop("score", "predicted").withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
