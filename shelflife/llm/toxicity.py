"""Toxicity of a text by votes of the most similar labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.storage import staged
from shelflife.llm.worker_memory import let_go

EXAMPLES = 8_000
# Of 32 settings, these gave examples the least log loss when all other examples voted on them.
NEIGHBOURS = 15
DENSITY = 12
WORDING = 0.3
COMMON = 16
BLOCK = 64
# Texts that are compared with a block at once.
TOGETHER = 128
ROUNDING = 1e-5
VOTES = np.linspace(0, 1, 11)
PRIOR = 10
LEAST_Z = 5.0
_WORD = re.compile(r"[^\W\d_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_SCRIPTS = re.compile(f"([{_UNSPACED}]+)|[^{_UNSPACED}]+")


def text_words(text: str) -> dict[str, int]:
    """How often a text has each word, in lower case.

    Scripts without spaces don't show where words end, so each two letters in a row count as one.
    """
    words = Counter(_WORD.findall(text.lower()))
    for run in [w for w in words if not w.isascii()]:
        parts = list(_SCRIPTS.finditer(run))
        if len(parts) > 1 or parts[0][1]:
            n = words.pop(run)
            for part in parts:
                own = part[0]
                for word in [own[i:i + 2] for i in range(len(own) - 1)] if part[1] and len(own) > 2 else [own]:
                    words[word] += n
    return words


def word_terms(word: str) -> list[str]:
    """The terms of a word: its beginnings of three to eight letters, since any may be its stem, and the whole word."""
    return [word[:n] for n in range(3, min(len(word), 8) + 1)] + [word] * (not 3 <= len(word) <= 8)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Labelled examples as unit vectors in an inverted index.

    A vector has two parts. One is the TF-IDF of all words. The other, of more weight, is how
    dense the telling ``terms`` are, those that toxic examples use far more often than others.
    Examples lie in blocks, whose largest weights tell which blocks a search can skip.
    ``words`` has each example's different words, parted by spaces, and their counts.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, words: list[tuple[str, np.ndarray]], terms: list[str], frequencies: np.ndarray):
        self.ids, self.labels, self.chances, self.shared = ids, labels.astype(float), VOTES, None
        self.terms = {t: i for i, t in enumerate(terms)}
        used = Counter(w for own, _ in words for w in own.split())
        self.words = {w: i for i, w in enumerate(used, len(terms) + 1)}
        often = np.concatenate([np.maximum(frequencies, 1), [1], np.fromiter(used.values(), float, len(used))])
        self.rarity = np.log(max(1, len(ids)) / often) + 1
        self.known: dict[str, tuple[int | None, tuple[int, ...]]] = {}
        # Texts with the same most frequent word are mostly in one language, so they share blocks.
        usual = [max(zip(counts.tolist(), own.split()), default=(0, ""))[1] for own, counts in words]
        vectors = [self.vector(dict(zip(own.split(), counts.tolist()))) for own, counts in words]
        self.known = {}
        loudness = [float(weight[1:][place[1:] < len(terms)].sum()) for place, weight in vectors]
        order = sorted(range(len(ids)), key=lambda i: (usual[i], loudness[i], i))
        self.ids, self.labels, vectors = self.ids[order], self.labels[order], [vectors[i] for i in order]
        place = np.concatenate([v[0] for v in vectors] or [np.empty(0, np.int64)])
        example = np.repeat(np.arange(len(ids), dtype=np.int32), [len(v[0]) for v in vectors])
        weight = np.concatenate([v[1] for v in vectors] or [np.empty(0, np.float32)])
        silent = np.bincount(example[place < len(terms)], minlength=len(ids)) == 0
        self.silent_share = float((self.labels[silent].sum() + self.labels.mean()) / (silent.sum() + 1)) if len(ids) else 0.0
        # What many examples have is a full row, the rest a list of the examples that have it.
        self.blocks = -(-len(ids) // BLOCK)
        common = np.flatnonzero(np.bincount(place, minlength=len(often)) * COMMON > len(ids))
        self.rows = np.full(len(often), -1)
        self.rows[common] = np.arange(len(common))
        is_full = self.rows[place] >= 0
        full = np.zeros((len(common), self.blocks * BLOCK), np.float32)
        full[self.rows[place[is_full]], example[is_full]] = weight[is_full]
        full = full.reshape(len(common), self.blocks, BLOCK)
        self.full, self.full_most = np.ascontiguousarray(full.transpose(1, 0, 2)), full.max(axis=2, initial=0)
        kept = np.flatnonzero(~is_full)[np.argsort(place[~is_full], kind="stable")]
        self.examples, self.weights = example[kept], weight[kept]
        self.sizes = np.bincount(place[kept], minlength=len(often))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __getstate__(self) -> dict:
        return {**self.__dict__, "shared": None}

    def sent_to_tasks(self, spark: SparkSession) -> Broadcast:
        """The index for the tasks of ``spark``. It is sent once, so that no worker holds two."""
        if self.shared is None:
            self.shared = spark.sparkContext.broadcast(self)
        return self.shared

    def vector(self, words: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Place numbers and weights, of length 1 together, of a text with these words.

        A telling term weighs its share of the text's words times its rarity. All words together
        are one more term of fixed weight, so a few hits in a long text stay near texts without any.
        """
        if len(self.known) > 300_000:
            self.known = {}
        telling, own, counts = {len(self.terms): sum(words.values())}, [], []
        for word, n in words.items():
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = self.words.get(word), tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
            if found[0] is not None:
                own.append(found[0])
                counts.append(n)
            for term in found[1]:
                telling[term] = telling.get(term, 0) + n
        place = np.array([*telling, *own], np.int64)
        density = np.fromiter(telling.values(), float, len(telling)) / max(1, telling[len(self.terms)])
        density[1:] *= self.rarity[place[1:len(telling)]] * DENSITY
        density[0] = 1
        wording = np.array(counts, float) * self.rarity[place[len(telling):]]
        wording *= WORDING ** 0.5 / (np.linalg.norm(wording) or 1)
        weight = np.concatenate([density / np.linalg.norm(density), wording])
        return place, (weight / np.linalg.norm(weight)).astype(np.float32)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """For each vector the numbers and cosines of its ``k`` most similar examples, ties to the first, and how many blocks were compared.

        Short lists are added up whole. For the common terms, the largest weights of a block bound
        what they can add. The blocks with the highest bounds are compared first, then those whose
        bound reaches the ``k``-th best cosine found there. A block meets all vectors that need it
        at once. The cosines of the best are then added up anew, so they don't depend on the other vectors.
        """
        if not vectors:
            return []
        rare = np.zeros((len(vectors), self.blocks * BLOCK))
        common = np.zeros((len(vectors), len(self.full_most)), np.float32)
        for i, (places, weights) in enumerate(vectors):
            rows, sizes = self.rows[places], self.sizes[places]
            common[i, rows[rows >= 0]] = weights[rows >= 0]
            entry = _ranges(self.starts[places], sizes)
            rare[i] = np.bincount(self.examples[entry], np.repeat(weights, sizes) * self.weights[entry], rare.shape[1])
        rare[:, len(self.ids):] = -np.inf
        rare = rare.reshape(len(vectors), self.blocks, BLOCK)
        bounds = rare.max(axis=2) + common @ self.full_most
        cosines = np.full(rare.shape, -np.inf, np.float32)

        def compare(needed: np.ndarray) -> None:
            for block in np.flatnonzero(needed.any(axis=0)):
                own = np.flatnonzero(needed[:, block])
                cosines[own, block] = rare[own, block] + common[own] @ self.full[block]

        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, np.argsort(-bounds, axis=1, kind="stable")[:, :-(-k // BLOCK) + 1], True, axis=1)
        compare(first)
        able = ~first & (bounds >= self._least(cosines[first].reshape(len(vectors), -1), k)[:, None] - ROUNDING)
        compare(able)
        cosines, rare = cosines.reshape(len(vectors), -1), rare.reshape(len(vectors), -1)
        least = np.maximum(self._least(cosines, k) - 2 * ROUNDING, np.finfo(np.float32).min)
        found = []
        for i, (places, weights) in enumerate(vectors):
            numbers = np.flatnonzero(cosines[i] >= least[i])
            rows = self.rows[places]
            shared = self.full[numbers // BLOCK, rows[rows >= 0][:, None], numbers % BLOCK]
            exact = rare[i, numbers] + (shared * weights[rows >= 0].astype(float)[:, None]).sum(axis=0)
            top = np.lexsort((numbers, -exact))[:k]
            found.append((numbers[top], exact[top], int(first[i].sum() + able[i].sum())))
        return found

    @staticmethod
    def _least(cosines: np.ndarray, k: int) -> np.ndarray:
        """The ``k``-th highest number of each row; less than any, if there are fewer."""
        return np.partition(cosines, -k, axis=1)[:, -k] if cosines.shape[1] >= k else np.full(len(cosines), -np.inf)

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS, but: list[int] | None = None) -> list[tuple[float, list[int]]]:
        """For each vector the share of toxic ones among its nearest examples, and the ids of the toxic ones.

        Neighbours vote by closeness: the weight falls with one less the cosine. The example that
        ``but`` names for a vector has no vote.
        """
        shares = []
        for i, (found, cosines, _) in enumerate(self.nearest(vectors, k + (but is not None))):
            if but is not None:
                others = self.ids[found] != but[i]
                found, cosines = found[others][:k], cosines[others][:k]
            votes = 1 / (0.02 + np.maximum(0, 1 - cosines))
            share = votes @ self.labels[found] / max(votes.sum(), 1e-9)
            shares.append((float(min(1.0, max(0.0, share))), [int(i) for i in self.ids[found[self.labels[found] > 0]]]))
        return shares

    def scores(self, texts: list[str], k: int = NEIGHBOURS) -> list[tuple[float, list[int]]]:
        """For each text the chance that it is toxic, and the examples that speak for it.

        A text that has no word of any example gets the share of toxic ones among examples without
        telling terms.
        """
        scores: list[tuple[float, list[int]]] = [(self.silent_share, [])] * len(texts)
        for first in range(0, len(texts) if len(self.ids) else 0, TOGETHER):
            vectors = [(i, self.vector(text_words(t))) for i, t in enumerate(texts[first:first + TOGETHER], first)]
            known = [(i, v) for i, v in vectors if len(v[0]) > 1]
            for (i, _), (share, evidence) in zip(known, self.votes([v for _, v in known], k)):
                scores[i] = float(np.interp(share, VOTES, self.chances)), evidence
        return scores

    def score(self, text: str, k: int = NEIGHBOURS) -> tuple[float, list[int]]:
        """The chance and examples of one text."""
        return self.scores([text], k)[0]


def calibrated_chances(index: ExampleIndex, examples: DataFrame) -> np.ndarray:
    """How often examples (doc_id, text, label) are toxic for each share of votes in ``VOTES``.

    Each example is voted on by all others. Shares that few examples got stay near the share itself.
    """
    shared = index.sent_to_tasks(examples.sparkSession)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for rows in batches:
            for first in range(0, len(rows), TOGETHER):
                own = rows.iloc[first:first + TOGETHER]
                vectors = [shared.value.vector(text_words(t)) for t in own["text"]]
                known = [len(v[0]) > 1 for v in vectors]
                shares = shared.value.votes([v for v in vectors if len(v[0]) > 1], but=list(own["doc_id"][known]))
                yield pd.DataFrame({"share": [s for s, _ in shares], "label": own["label"][known].to_numpy()}).astype({"share": float})

    seen = (examples.mapInPandas(vote, "share double, label int").groupBy(F.round(F.col("share") * (len(VOTES) - 1)).cast("int").alias("place"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).toPandas())
    n, toxic = (np.bincount(seen["place"], seen[c], len(VOTES)) for c in ("n", "toxic"))
    return np.maximum.accumulate((toxic + PRIOR * VOTES) / (n + PRIOR))


def example_index(examples: DataFrame) -> ExampleIndex:
    """Index ``examples`` (doc_id, text, label) by all their words and by the terms that toxic ones use far more often.

    A term is telling if the shares of toxic and other examples that have it differ by at least five
    standard errors. Repeated texts count once. The number of examples bounds the index.
    """
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for label, text in zip(rows["label"], rows["text"]):
                found = {t for w in text_words(text) for t in word_terms(w)}
                if found:
                    yield pd.DataFrame({"term": list(found), "toxic": int(label)})

    rows = staged(examples.where("text is not null and label is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
                  .dropDuplicates(["text"]), "toxicity_examples")
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    found = rows.mapInPandas(terms, "term string, toxic int").groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
    if not 0 < toxic < total:
        found = found.where(F.lit(False))
    share = F.col("n") / total
    error = F.sqrt(share * (1 - share) * (total / (max(toxic, 1) * max(total - toxic, 1))))
    kept = found.where((F.col("t") / max(toxic, 1) - (F.col("n") - F.col("t")) / max(total - toxic, 1)) >= LEAST_Z * error).where("n < %d" % max(total, 1)).orderBy("term").toPandas()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            words = [text_words(t) for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "label": part["label"], "words": [" ".join(w) for w in words], "counts": [list(w.values()) for w in words]})

    counted = rows.mapInPandas(count, "doc_id long, label int, words string, counts array<int>").orderBy("doc_id").toPandas()
    words = [(w, np.asarray(n, np.int32)) for w, n in zip(counted["words"], counted.pop("counts"))]
    index = ExampleIndex(counted["doc_id"].to_numpy(), counted["label"].to_numpy(), words, list(kept["term"]), kept["n"].to_numpy())
    index.chances = calibrated_chances(index, rows)
    return index


def with_toxicity(docs: DataFrame, index: ExampleIndex, threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1), predicted (1 from ``threshold`` on) and evidence to every row of ``docs``.

    ``evidence`` lists the doc_ids of the toxic examples nearest to the text. Only the whole
    ``text`` counts; null is scored as empty, and rows with the same text score the same. No rows
    give none. Columns with these names are replaced, all others stay.
    """
    shared, chances = index.sent_to_tasks(docs.sparkSession), index.chances

    @F.pandas_udf("score double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        let_go()
        shared.value.chances = chances  # counted after the index was sent
        return pd.DataFrame(shared.value.scores([t or "" for t in texts]), columns=["score", "evidence"])

    docs = docs.drop("score", "predicted", "evidence")
    return (docs.withColumn("toxicity_found", score("text"))
            .select(*[docs[c] for c in docs.columns], "toxicity_found.score", (F.col("toxicity_found.score") >= threshold).cast("int").alias("predicted"), "toxicity_found.evidence"))
