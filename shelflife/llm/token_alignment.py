"""How the tokens of two tokenizers correspond within the same texts.

Both tokenizers cut a text into tokens. Wherever a token of each ends at the same byte, the text
falls into groups: the smallest runs of bytes that whole tokens of both cover. Tokens of one
group are linked. The links tell which ids of one vocabulary stand for which of the other.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.encoding import LETTERS, byte_characters
from shelflife.llm.storage import staged
from shelflife.llm.worker_memory import kept, let_go

BLOCK_CHARACTERS = 1 << 22
PART_CHARACTERS = 1 << 20
LANE_TOKENS = 128
LARGE_GROUP = 1 << 14
FILE_BLOCKS = 8
MANY = 255
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
PLAIN = re.compile(r" ?[A-Za-z]+")
OTHER_SPACE = re.compile(r"[^\S \n]| \n|\n ")

BLOCK_SCHEMA = ("block string, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
                "groups_sha256 array<string>, doc_pairs array<long>, link_pair binary, link_times binary, many_times array<long>, pairs array<long>, pair_docs array<long>")
_LONGS = pa.list_(pa.int64())
BLOCK_TYPE = pa.schema({"block": pa.string(), "doc_ids": _LONGS, "n_a": _LONGS, "n_b": _LONGS, "n_groups": _LONGS, "n_links": _LONGS,
                        "groups_sha256": pa.list_(pa.string()), "doc_pairs": _LONGS, "link_pair": pa.binary(), "link_times": pa.binary(),
                        "many_times": _LONGS, "pairs": _LONGS, "pair_docs": _LONGS})
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class _Memory:
    """Encodes texts word by word, each distinct word once.

    ``mark`` puts a separator between the words of a text, and ``encode_new`` gives for words
    what ``encode`` gives for texts: per tokenizer all ids and the number of ids of each text,
    and whether each text keeps its bytes. ``limit`` bounds the words remembered.
    """

    def __init__(self, mark: Callable[[str, str], str], encode_new: Callable, limit: int):
        self.mark, self.encode_new, self.limit = mark, encode_new, limit
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = array("q"), array("q")
        self.ends = array("q", [0]), array("q", [0])
        self.whole = array("b")

    def _learn(self, words: list[str]) -> None:
        encoded, whole = self.encode_new(words)
        for ids, ends, (new, sizes) in zip(self.ids, self.ends, encoded):
            ends.frombytes((np.cumsum(sizes) + len(ids)).astype(np.int64).tobytes())
            ids.frombytes(new.astype(np.int64).tobytes())
        self.whole.frombytes(whole.astype(np.int8).tobytes())
        self.places.update(zip(words, itertools.count(len(self.places))))

    def encode(self, texts: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        if len(self.places) > self.limit:
            self._forget()
        separator = next(c for c in map(chr, itertools.count(1)) if not any(c in t for t in texts))
        cut = pc.split_pattern(pa.array([self.mark(t, separator) for t in texts], pa.large_string()), separator)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
        words = pc.list_flatten(cut).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.places]
        if new:
            self._learn(new)
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        encoded = []
        for ids, ends in zip(self.ids, self.ends):
            ids, ends = np.array(ids), np.array(ends)
            start = ends[place]
            size = ends[place + 1] - start
            total = np.concatenate([[0], np.cumsum(size)])
            encoded.append((ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])], np.diff(total[bounds])))
        broken = np.concatenate([[0], np.cumsum(np.array(self.whole)[place] == 0)])
        return encoded, np.diff(broken[bounds]) == 0


class PairedEncoder:
    """Ids of texts under a byte-level vocabulary (A) and a piece vocabulary (B), with a space in front of each text.

    The ids of a text are those of its words in order if it is cut only where both tokenizers
    always cut: before a space, and between a letter and a mark or line feed that no piece of B
    has behind a letter. Texts are cut before spaces first; words not met before are cut again,
    and what is new then goes through the tokenizers.
    """

    def __init__(self, byte_file: str, piece_file: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=piece_file)
        values = {character: byte for byte, character in byte_characters().items()}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        if any(re.search(rf"[^{SPACE}]{SPACE}|\n", p) for p in pieces):
            raise ValueError(f"{piece_file} has pieces that hold a line feed or go on behind the end of a word")
        behind_letters = {m for p in pieces for m in re.findall(rf"(?<=[{LETTERS}])\W", p)}
        marks = re.escape("".join(m for m in "\n.,;:!?" if m not in behind_letters))
        self.starts = re.compile(r"(?<=\S)(?= )")
        self.part_starts = re.compile(rf"(?<=[{LETTERS}])(?=[{marks}])|(?<=\S)(?=\n)")
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        parts = _Memory(lambda word, separator: self.part_starts.sub(separator, word), self._encoded, limit)
        self.encode = _Memory(self._mark_words, parts.encode, limit).encode
        self.characters = byte_characters()

    def _mark_words(self, text: str, separator: str) -> str:
        if text[0] != " " or "  " in text or OTHER_SPACE.search(text):
            return self.starts.sub(separator, text)
        return text.replace(" ", separator + " ")[1:]

    def _byte_ids(self, words: list[str]) -> list[list[int]]:
        """Ids under the byte-level vocabulary; plain letters stand for their own bytes and need no cutting."""
        other = iter([e.ids for e in self.a.encode_batch_fast([w for w in words if not PLAIN.fullmatch(w)], add_special_tokens=False)])
        merge, space = self.a.model.tokenize, self.characters[32]
        return [[t.id for t in merge(w.replace(" ", space))] if PLAIN.fullmatch(w) else next(other) for w in words]

    def _keep_bytes(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether the tokens of both tokenizers spell the words."""
        raw = "".join(words).encode()
        return all(b"".join(map(spelled.__getitem__, itertools.chain.from_iterable(ids))) == raw for spelled, ids in ((self.a_bytes, a), (self.b_bytes, b)))

    def _encoded(self, words: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Words as the tokenizers encode them within a text."""
        a = self._byte_ids(words)
        # The piece tokenizer puts a space in front. Behind a line feed, which never merges, words are as within a text.
        b = [ids[2:] for ids in self.b.encode(["\n" + w for w in words], num_threads=1)]
        sizes = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b)]
        flat = [np.fromiter(itertools.chain.from_iterable(ids), np.int64, size.sum()) for ids, size in zip((a, b), sizes)]
        if self._keep_bytes(words, a, b):
            return list(zip(flat, sizes)), np.ones(len(words), bool)
        return list(zip(flat, sizes)), np.array([self._keep_bytes([w], [x], [y]) for w, x, y in zip(words, a, b)])


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, text_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stops in A and B of runs of tokens that can be merged side by side.

    A lane ends with its text, or after some 128 tokens where both tokenizers happen to end.
    """
    often = np.arange(LANE_TOKENS, len(ends_a), LANE_TOKENS)
    place = np.minimum(np.searchsorted(ends_b, ends_a[often - 1]), len(ends_b) - 1)
    stops = np.union1d(text_stops[text_stops > 0], often[ends_b[place] == ends_a[often - 1]])
    return stops, np.searchsorted(ends_b, ends_a[stops - 1]) + 1


def merged(ends_a: np.ndarray, ends_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> Iterator[np.ndarray]:
    """Merge the token ends of all lanes in lockstep; after each step give the groups it has cut.

    One state array holds, per lane, the next token of A and of B, where the open group began in
    both, and the lane's stop. In a step, the token that ends first moves on, or both if they end
    together, which cuts. Finished lanes leave the array. Each yield has four rows: first and
    stop in A, first and stop in B, one column per group.
    """
    first_a, first_b = np.concatenate([[0], stops_a[:-1]]), np.concatenate([[0], stops_b[:-1]])
    state = np.stack([first_a, first_b, first_a, first_b, stops_a])
    while state.shape[1]:
        end_a, end_b = ends_a[state[0]], ends_b[state[1]]
        state[0] += end_a <= end_b
        state[1] += end_b <= end_a
        cut = np.flatnonzero(end_a == end_b)
        if len(cut):
            a, b, from_a, from_b, stop = state[:, cut]
            yield np.stack([from_a, a, from_b, b])
            state[2:4, cut] = a, b
            if (a == stop).any():
                state = state[:, state[0] < state[4]]


def group_links(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in A and B of every pair of tokens within each group."""
    from_a, to_a, from_b, to_b = groups
    size_b = to_b - from_b
    size = (to_a - from_a) * size_b
    if len(size) == size.sum():
        return from_a, from_b
    group = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    return from_a[group] + place // size_b[group], from_b[group] + place % size_b[group]


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


class Aligner:
    """Aligns blocks of texts and keeps what a block's documents need later."""

    def __init__(self, byte_file: str, piece_file: str):
        self.encoder = PairedEncoder(byte_file, piece_file)
        n_a, self.n_b = len(self.encoder.a_bytes), len(self.encoder.b_bytes)
        self.pairs = n_a * self.n_b
        # A token's id as text with the sign behind it: ',' within one side of a group, then '|' and ';'.
        # Numpy pads them with zero bytes to one length.
        self.names = np.array([b"%d%s" % (i, sign) for count, last in ((n_a, b"|"), (self.n_b, b";")) for i in range(count) for sign in (b",", last)])
        self.b_names = 2 * n_a

    def _part(self, docs: np.ndarray, texts: list[str], totals: np.ndarray, digests: list) -> tuple[list, np.ndarray]:
        """Align parts of texts; add to the documents' totals and digests; give (keys, times) of their links."""
        ((ids_a, sizes_a), (ids_b, sizes_b)), whole = self.encoder.encode(texts)
        keep_a, keep_b = np.repeat(whole, sizes_a), np.repeat(whole, sizes_b)
        ids_a, ids_b, sizes_a, sizes_b = ids_a[keep_a], ids_b[keep_b], sizes_a * whole, sizes_b * whole
        if not len(ids_a):
            return [], whole
        ends_a, ends_b = np.cumsum(self.encoder.a_sizes[ids_a]), np.cumsum(self.encoder.b_sizes[ids_b])
        doc_a = np.repeat(docs, sizes_a)
        cuts_a, cuts_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        keys, found = [], []
        for groups in merged(ends_a, ends_b, *lanes(ends_a, ends_b, np.unique(np.cumsum(sizes_a)))):
            cuts_a[groups[1] - 1] = cuts_b[groups[3] - 1] = True
            large = (groups[1] - groups[0]) * (groups[3] - groups[2]) > LARGE_GROUP
            if large.any():
                for from_a, to_a, from_b, to_b in groups[:, large].T:
                    own_a, times_a = np.unique(ids_a[from_a:to_a], return_counts=True)
                    own_b, times_b = np.unique(ids_b[from_b:to_b], return_counts=True)
                    found.append(((doc_a[from_a] * self.pairs + own_a[:, None] * self.n_b + own_b).ravel(), np.outer(times_a, times_b).ravel()))
                groups = groups[:, ~large]
            a, b = group_links(groups)
            keys.append(doc_a[a] * self.pairs + ids_a[a] * self.n_b + ids_b[b])
        found.append(np.unique(np.concatenate(keys), return_counts=True))
        np.add.at(totals, docs, np.stack([sizes_a, sizes_b, np.diff(np.concatenate([[0], np.cumsum(cuts_a)])[np.concatenate([[0], np.cumsum(sizes_a)])])], axis=1))
        self._name_groups(docs, ids_a, ids_b, sizes_a, sizes_b, cuts_a, cuts_b, digests)
        return found, whole

    def _name_groups(self, docs, ids_a, ids_b, sizes_a, sizes_b, cuts_a, cuts_b, digests) -> None:
        """Add the groups as text, A's ids before B's, to the documents' digests."""
        stop_a, stop_b = np.flatnonzero(cuts_a) + 1, np.flatnonzero(cuts_b) + 1
        group_a, group_b = np.cumsum(cuts_a) - cuts_a, np.cumsum(cuts_b) - cuts_b
        names = np.empty(len(ids_a) + len(ids_b), np.int64)
        names[np.arange(len(ids_a)) + np.concatenate([[0], stop_b])[group_a]] = 2 * ids_a + cuts_a
        names[np.arange(len(ids_b)) + stop_a[group_b]] = self.b_names + 2 * ids_b + cuts_b
        first = 0
        for doc, size in zip(docs.tolist(), (sizes_a + sizes_b).tolist()):
            if size:
                text = self.names[names[first: first + size]].tobytes().translate(None, b"\0")
                if digests[doc] is None:
                    digests[doc] = hashlib.sha256(text[:-1])
                else:
                    digests[doc].update(b";" + text[:-1])
                first += size

    def _parts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
        """The texts in parts of about a million characters; a longer text is cut between words."""
        docs, parts, size = [], [], 0
        for doc, text in enumerate(texts):
            first = 0
            while first < len(text):
                cut = self.encoder.starts.search(text, first + PART_CHARACTERS) if len(text) - first > PART_CHARACTERS else None
                stop = cut.start() if cut else len(text)
                docs.append(doc)
                parts.append(text[first:stop])
                size, first = size + stop - first, stop
                if size >= PART_CHARACTERS:
                    yield np.array(docs), parts
                    docs, parts, size = [], [], 0
        if docs:
            yield np.array(docs), parts

    def block(self, name: str, doc_ids: list[int], texts: list[str | None]) -> dict:
        """One row of the table of blocks: figures per document, links by document and pair, and the block's pairs.

        ``doc_pairs`` says how many different pairs each document links. How often it links each
        takes one byte; numbers from 255 on follow in ``many_times``.
        """
        totals, digests = np.zeros((len(texts), 3), np.int64), [None] * len(texts)
        good, found = np.ones(len(texts), bool), []
        for docs, parts in self._parts([f" {t}" if t else "" for t in texts]):
            links, whole = self._part(docs, parts, totals, digests)
            found.extend(links)
            good[docs[~whole]] = False
        keys, times = found[0] if len(found) == 1 else _summed(*(np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in (0, 1)))
        used = good[keys // self.pairs]
        keys, times = keys[used], times[used]
        totals[~good] = 0
        link_doc = keys // self.pairs
        pairs, link_pair, pair_docs = np.unique(keys % self.pairs, return_inverse=True, return_counts=True)
        n_links = np.bincount(link_doc, times, len(texts)).astype(np.int64)
        return {"block": name, "doc_ids": doc_ids, "n_a": totals[:, 0], "n_b": totals[:, 1], "n_groups": totals[:, 2], "n_links": n_links,
                "groups_sha256": [d.hexdigest() if d and ok else "" for d, ok in zip(digests, good)],
                "doc_pairs": np.bincount(link_doc, minlength=len(texts)), "link_pair": link_pair.astype("<u4").tobytes(),
                "link_times": np.minimum(times, MANY).astype("u1").tobytes(), "many_times": times[times >= MANY],
                "pairs": pairs // self.n_b << 32 | pairs % self.n_b, "pair_docs": pair_docs}


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of consecutive documents with about ``BLOCK_CHARACTERS`` characters."""
    doc_ids, texts, size = [], [], 0
    for rows in batches:
        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"]):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= BLOCK_CHARACTERS:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if doc_ids:
        yield doc_ids, texts


def aligned_blocks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align all texts of ``docs`` (doc_id, text), in blocks of a few million characters, and store the blocks."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = byte_file, piece_file
        aligner = kept(("aligner", files), lambda: Aligner(*files))
        numbers = itertools.count()
        for doc_ids, texts in _text_blocks(batches):
            name = f"{TaskContext.get().partitionId()}-{next(numbers)}"
            yield pa.RecordBatch.from_pylist([aligner.block(name, doc_ids, texts)], BLOCK_TYPE)

    return staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCK_SCHEMA), "aligned_blocks", FILE_BLOCKS)


def _block_pairs(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs"))).select("block", F.col("pos").alias("place"), "col.*")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, id_a, id_b, documents, best) for every pair of linked ids in a table of blocks.

    ``documents`` says how many documents link them, ``best`` whether no other id of B is linked
    to the same id of A in more. ``pair`` is id_a * 2**32 + id_b.
    """
    counts = _block_pairs(blocks).groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_docs").alias("documents"))
    counts = counts.withColumn("id_a", F.shiftright("pair", 32)).withColumn("id_b", F.col("pair").bitwiseAND((1 << 32) - 1))
    # An id of A has at most as many rows as B has ids.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("id_a")))


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a piece vocabulary (B) correspond in each row of ``docs`` (doc_id, text).

    Each text is encoded with a space in front. Per row: the numbers of tokens, groups and links;
    ``n_best``, links to the id of B that is linked to the same id of A in most documents;
    ``count_sum``, over all links the number of documents with the same linked ids; and the
    SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that
    a tokenizer does not keep byte by byte, have no tokens: zeros and an empty digest. Repeated
    rows count as documents of their own. Other columns of ``docs`` are not read.

    Counts return to the documents block by block: a block sends each of its id pairs once,
    however many of its documents link them.
    """
    blocks = aligned_blocks(docs, byte_file, piece_file)
    counts = _block_pairs(blocks).withColumnRenamed("pairs", "pair").join(pair_counts(blocks), "pair").select(F.col("block").alias("of_block"), "place", "documents", "best")

    def result(own: pa.Table, counts: pa.Table) -> pa.Table:
        let_go()  # the vocabularies
        row = own.slice(0, 1)
        pair, times = (np.frombuffer(row[c][0].as_py(), t).astype(np.int64) for c, t in (("link_pair", "<u4"), ("link_times", "u1")))
        times[times == MANY] = row["many_times"][0].values.to_numpy()
        doc_pairs = row["doc_pairs"][0].values.to_numpy()
        doc = np.repeat(np.arange(len(doc_pairs)), doc_pairs)
        found = {c: row[c][0].values for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")}
        for name, column in (("n_best", "best"), ("count_sum", "documents")):
            values, sums = np.zeros(len(counts), np.int64), np.zeros(len(found["doc_ids"]), np.int64)
            values[counts["place"].to_numpy()] = counts[column].to_numpy()
            np.add.at(sums, doc, times * values[pair])
            found[name] = pa.array(sums)
        found["groups_sha256"] = row["groups_sha256"][0].values
        return pa.table(list(found.values()), names=["doc_id", *list(found)[1:]])

    return blocks.drop("pairs", "pair_docs").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(result, RESULT_SCHEMA)
