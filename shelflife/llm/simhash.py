"""Near-duplicate texts by SimHash fingerprints, compared around the words of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.components import connected_components, thinned
from shelflife.llm.storage import checkpointed, staged

SEED = 42
CODE_BITS = 31
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half the XXH64 hashes of the text's word shingles.

    Words are runs of bytes between ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = hashes[part: part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def nearest_code_words(words: np.ndarray) -> np.ndarray:
    """The word of the Hamming code of length 31 that differs from each given word in at most one bit.

    Every word lies within one bit of exactly one code word: the places of its ones, counted
    from 1, combined by exclusive or give the place of the bit to change, or 0.
    """
    place = np.zeros(words.shape, np.uint64)
    for j in range(5):
        mask = sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> j & 1)
        place |= (np.bitwise_count(words & np.uint64(mask)).astype(np.uint64) & np.uint64(1)) << np.uint64(j)
    return words ^ ((np.uint64(1) << place) >> np.uint64(1))


def anchors(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Home anchors (n, 2) and all anchors (n, 2, m) that each fingerprint goes to, with repeats.

    Bits 0-30 and 31-61 are covered separately. Two fingerprints with at most ``distance``
    different bits differ in at most half as many in one of these runs. A code word within the
    covering radius 1 plus that many bits of a word is the nearest code word of some word
    within that many bits; so one fingerprint's home is among the other's anchors.
    """
    runs = np.stack([fingerprints & np.uint64((1 << CODE_BITS) - 1), fingerprints >> np.uint64(CODE_BITS) & np.uint64((1 << CODE_BITS) - 1)], 1)
    changes = {0}
    for _ in range(distance // 2):
        changes |= {c ^ 1 << i for c in changes for i in range(CODE_BITS)}
    side = np.array([0, 1 << CODE_BITS], np.uint64)
    near = nearest_code_words(runs[:, :, None] ^ np.array(sorted(changes), np.uint64))
    return nearest_code_words(runs) | side, near | side[:, None]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Fingerprints with at most ``distance`` (up to 3) different bits are linked; component_id is
    the smallest doc_id reachable over links, the row's own included. ``fingerprint`` has 16
    hex digits. A null text has no words, and texts without words are linked like any others.
    Equal fingerprints are compared once, whatever their number. Rows that repeat a doc_id all
    return; rows without doc_id return without a component. Other columns are ignored.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = np.array([simhash(t, shingle) for t in rows["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "bits": values.view(np.int64)})

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    prints = staged(texts.mapInPandas(hashed, "doc_id string, bits long").withColumn("doc_id", F.col("doc_id").cast("long")), "fingerprints")
    groups = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).where("first_id is not null"))

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first in range(0, len(rows), 2000):
                part = rows.iloc[first: first + 2000]
                home, near = anchors(part["bits"].to_numpy().view(np.uint64), distance)
                near = np.sort(near.reshape(len(part), -1), axis=1)
                own, column = np.nonzero(np.diff(near, axis=1, prepend=np.uint64(2**64 - 1)))
                code = near[own, column]
                is_home = (code[:, None] == home[own]).any(axis=1)
                yield pd.DataFrame({"anchor": code.view(np.int64), "bits": part["bits"].to_numpy()[own],
                                    "first_id": part["first_id"].to_numpy()[own], "home": is_home})

    placed = groups.mapInPandas(around, "anchor long, bits long, first_id long, home boolean")
    homes = placed.where("home").select("anchor", F.col("bits").alias("home_bits"), F.col("first_id").alias("a"))
    close = F.bit_count(F.col("bits").bitwiseXOR(F.col("home_bits"))) <= distance
    links = (placed.alias("p").join(homes.alias("h"), (F.col("p.anchor") == F.col("h.anchor")) & (F.col("home_bits") < F.col("bits")) & close)
             .select("a", F.col("first_id").alias("b")))
    joined = connected_components(thinned(links)).withColumnRenamed("id", "first_id")
    groups = groups.join(joined, "first_id", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
