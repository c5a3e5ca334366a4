"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.ranks import numbered
from shelflife.llm.storage import staged
from shelflife.llm.token_files import token_ids

SLOT_SCHEMA = "length int, first_piece long, pieces long, each int, first_sequence long, first_offset int"


class OpenBins:
    """Groups of equally full bins, by room left, under a segment tree that finds the tightest room."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.width)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.width
        while at:
            self.tree[at] += n
            at //= 2

    def put(self, room: int, first: int, count: int) -> None:
        self.groups[room].append((first, count))
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove the group with the least room of at least ``length``: (room, first bin, bins)."""
        at = length + self.width
        if not self.tree[at]:
            while at > 1 and (at % 2 or not self.tree[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.width:
                at = 2 * at if self.tree[2 * at] else 2 * at + 1
        room = at - self.width
        self._add(room, -1)
        return (room, *self.groups[room].pop())


def best_fit_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places that best-fit decreasing gives to ``counts[length]`` pieces of each length.

    Pieces of one length are alike, so a whole run of them goes into a whole group of equally
    full bins at once: the tightest bin takes as many as fit, then the next. The work depends
    on the number of lengths, not of pieces. Each slot is (length, first piece, pieces, pieces
    in each bin, first bin, offset in the bin), with pieces numbered within their length.
    """
    bins, slots, used = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            found = bins.take(length)
            room, first, count = found or (capacity, used, -(-left // (capacity // length)))
            if not found:
                used += count
            each = room // length
            full = min(count, left // each)
            if full:
                slots.append((length, placed, full * each, each, first, capacity - room))
                bins.put(room - each * length, first, full)
                placed, left = placed + full * each, left - full * each
            if full < count and left:
                slots.append((length, placed, left, left, first + full, capacity - room))
                bins.put(room - left * length, first + full, 1)
                placed, left, full = placed + left, 0, full + 1
            if full < count:
                bins.put(room, first + full, count - full)
    return slots


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids, ids_crc32): each document's ids, cut only if longer than ``capacity``."""
    size = F.length("ids") / 4
    cut = token_ids(docs, tokenizer_file, end_id).select("doc_id", "ids", F.explode(F.sequence(F.lit(0), F.ceil(size / capacity).cast("int") - 1)).alias("piece"))
    part = F.expr(f"substring(ids, piece * {capacity * 4} + 1, {capacity * 4})")
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), part.alias("ids")).select(
        "doc_id", "piece", "start", (F.length("ids") / 4).cast("int").alias("length"), "ids", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the ids of every whole text of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece, start (ids of its document before it), length,
    ids (little-endian unsigned 32-bit integers), ids_crc32, sequence_id and offset, its place
    there. Pieces of a sequence leave no gaps. A null text is packed as an empty one, by its
    end id alone. Repeated rows are packed once each; other columns are ignored; an empty table
    gives no rows.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, capacity, end_id), "token_pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(best_fit_slots(counts, capacity), SLOT_SCHEMA).withColumnRenamed("length", "slot_length")
    number = F.col("number") - F.col("first_piece")
    return (numbered(pieces, "length", ["doc_id", "piece"], "number")
            .join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (number >= 0) & (number < F.col("pieces")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
                    (F.col("first_sequence") + F.floor(number / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + number % F.col("each") * F.col("length")).alias("offset")))
