"""Token ids on disk, entropy-coded by a static range asymmetric numeral system.

A folder of token files holds two Parquet tables. ``frequencies`` has one row per token id that
occurs: its share of 2**20, counted over the whole corpus. ``blocks`` has one row per block of
whole documents, in ascending order of doc_id by (part, block):

- ``doc_ids`` and ``doc_sizes``, the number of ids of each;
- ``stream``: 32-bit words of the coder. Id number i of a block belongs to lane i % ``lanes``;
- ``points``: for every 64th step of the lanes, the stream position and the lanes' states, so
  that decoding can begin there;
- ``checksum``: crc32 of the block's ids as little-endian unsigned 32-bit integers.

All blocks use the same frequencies and none needs another, so they are written and read in
parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.encoding import encoder
from shelflife.llm.storage import staged

BITS = 20
LOWEST = np.uint64(1 << 31)
POINT_STEPS = 64
BLOCK_TOKENS = 1 << 20
PART_TOKENS = 1 << 23
TEXT_BATCH = 1 << 21
BLOCK_SCHEMA = ("part int, block int, start long, n_tokens long, lanes int, doc_ids array<long>, doc_sizes array<long>, "
                "stream binary, points binary, checksum long")
BLOCK_TYPE = pa.schema({"part": pa.int32(), "block": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64(), "lanes": pa.int32(),
                        "doc_ids": pa.list_(pa.int64()), "doc_sizes": pa.list_(pa.int64()), "stream": pa.binary(), "points": pa.binary(), "checksum": pa.int64()})


def text_batches(texts: list[str], most: int = TEXT_BATCH) -> Iterator[slice]:
    """Slices of consecutive texts with about ``most`` characters each."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = 0, width: int = 4) -> DataFrame:
    """(doc_id, ids) per row of ``docs``: the ids of its whole text, then ``end_id``, as unsigned integers of ``width`` bytes."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = rows["text"].to_pylist()
            for part in text_batches(texts):
                ids, sizes = encoder(tokenizer_file).encode(texts[part])
                raw = np.insert(ids, np.cumsum(sizes), end_id).astype(f"<u{width}").tobytes()
                yield pa.record_batch({"doc_id": rows["doc_id"][part], "ids": _cut(raw, (sizes + 1) * width)})

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(encode, "doc_id long, ids binary"))


def _cut(raw: bytes, sizes: np.ndarray) -> pa.Array:
    """Runs of ``sizes`` bytes each as values of a binary column."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(raw)])


def shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**BITS, with at least 1 for every id that occurs."""
    total = 1 << BITS
    used = np.flatnonzero(counts)
    if len(used) > total:
        raise ValueError(f"more than {total} different token ids")
    spare = total - len(used)
    scaled = counts[used] / counts[used].sum() * spare
    out = np.zeros(len(counts), np.int64)
    out[used] = 1 + np.floor(scaled).astype(np.int64)
    out[used[np.argmax(counts[used])]] += total - out.sum()
    return out


class Coder:
    """Encodes and decodes blocks of ids with one table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.size = frequencies.astype(np.uint64)
        self.low = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.ids = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[int, bytes, bytes]:
        """Lanes, stream and points of a block with at least one id."""
        lanes = 1 << min(12, max(0, (len(ids) // 64).bit_length() - 1))
        size, low = self.size[ids], self.low[ids]
        most = size << np.uint64(63 - BITS)
        state = np.full(lanes, LOWEST)
        words, written, points = [], 0, []
        for step in reversed(range(-(-len(ids) // lanes))):
            part = slice(step * lanes, min(len(ids), (step + 1) * lanes))
            own, n = state[: part.stop - part.start], size[part]
            full = own >= most[part]
            if full.any():
                words.append(own[full].astype("<u4"))
                written += len(words[-1])
                own = np.where(full, own >> np.uint64(32), own)
            times = own // n
            state[: len(own)] = (times << np.uint64(BITS)) + own - times * n + low[part]
            if step % POINT_STEPS == 0:
                points.append(np.concatenate([[np.uint64(written)], state]))
        stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
        table = np.array(points[::-1], "<u8")
        table[:, 0] = len(stream) - table[:, 0]
        return lanes, stream.tobytes(), table.tobytes()

    def decode(self, n: int, lanes: int, stream: bytes, points: bytes, point: int = 0, most: int | None = None) -> np.ndarray:
        """Ids of a block of ``n`` from its checkpoint number ``point`` on, for ``most`` checkpoints or to its end."""
        words = np.frombuffer(stream, "<u4").astype(np.uint64)
        table = np.frombuffer(points, "<u8").reshape(-1, lanes + 1)
        at, state = int(table[point, 0]), table[point, 1:].copy()
        first = point * POINT_STEPS * lanes
        last = n if most is None else min(n, first + most * POINT_STEPS * lanes)
        out = np.empty(last - first, np.uint32)
        for begin in range(0, len(out), lanes):
            own = state[: min(lanes, n - first - begin)]
            slot = own & np.uint64((1 << BITS) - 1)
            ids = self.ids[slot]
            own = self.size[ids] * (own >> np.uint64(BITS)) + slot - self.low[ids]
            empty = np.flatnonzero(own < LOWEST)
            own[empty] = (own[empty] << np.uint64(32)) | words[at: at + len(empty)]
            at += len(empty)
            state[: len(own)] = own
            out[begin: begin + lanes] = ids
        return out


def _frequencies(spark: SparkSession, folder: str) -> np.ndarray:
    """The shared table, which the size of the vocabulary bounds."""
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas()
    out = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, np.int64)
    out[rows["token"]] = rows["share"]
    return out


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text) to new token files in ``folder``.

    A null text counts as empty: its only id is ``end_id``. Rows that repeat a doc_id are all
    kept, next to each other; null doc_ids come first. Other columns are ignored. An empty
    table gives files without blocks.
    """
    spark = docs.sparkSession
    width = 2 if max(end_id, encoder(tokenizer_file).largest_id) < 1 << 16 else 4
    tokens = staged(token_ids(docs, tokenizer_file, end_id, width), "token_ids")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for rows in batches:
            for ids in rows["ids"]:
                new = np.bincount(np.frombuffer(ids, f"<u{width}"))
                if len(new) > len(total):
                    total = np.pad(total, (0, len(new) - len(total)))
                total[: len(new)] += new
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": total[used]})

    counts = tokens.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.int64)
    table[counts["token"]] = counts["n"]
    table = shares(table) if len(counts) else table
    used = np.flatnonzero(table)
    spark.createDataFrame(pd.DataFrame({"token": used, "share": table[used]}), "token long, share long").coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = Coder(shared.value), TaskContext.get().partitionId()
        docs: list[int | None] = []
        held: list[bytes] = []
        block = start = size = 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), f"<u{width}").astype("<u4")
            lanes, stream, points = coder.encode(ids)
            row = {"part": part, "block": block, "start": start, "n_tokens": size, "lanes": lanes, "doc_ids": docs,
                   "doc_sizes": [len(x) // width for x in held], "stream": stream, "points": points, "checksum": zlib.crc32(ids)}
            return pa.RecordBatch.from_pylist([row], BLOCK_TYPE)

        for rows in batches:
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), rows["ids"].to_pylist()):
                docs.append(doc_id)
                held.append(ids)
                size += len(ids) // width
                if size >= BLOCK_TOKENS:
                    yield closed()
                    block, start, size, docs, held = block + 1, start + size, 0, [], []
        if held:
            yield closed()

    parts = int(counts["n"].sum()) // PART_TOKENS + 1
    ordered = tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document of the token files, decoded block by block.

    ``start`` counts the ids of all documents before it. A block whose ids don't match its
    checksum fails the read.
    """
    shared = spark.sparkContext.broadcast(_frequencies(spark, folder))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for rows in batches:
            for i in range(rows.num_rows):
                row = {name: rows[name][i] for name in rows.schema.names}
                n, lanes, stream, points = (row[k].as_py() for k in ("n_tokens", "lanes", "stream", "points"))
                raw = coder.decode(n, lanes, stream, points).astype("<u4").tobytes()
                if zlib.crc32(raw) != row["checksum"].as_py():
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                sizes = row["doc_sizes"].values.to_numpy()
                starts = row["start"].as_py() + np.cumsum(sizes) - sizes
                yield pa.record_batch({"part": pa.array(np.full(len(sizes), row["part"].as_py(), np.int64)), "doc_id": row["doc_ids"].values,
                                       "start": pa.array(starts), "n_tokens": pa.array(sizes), "ids": _cut(raw, sizes * 4)})

    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    totals["before"] = totals["n"].cumsum() - totals["n"]
    before = spark.createDataFrame(totals[["part", "before"]].astype("int64"), "part long, before long")
    return (blocks.mapInArrow(decode, "part long, doc_id long, start long, n_tokens long, ids binary")
            .join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
