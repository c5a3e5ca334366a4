"""Exact copies, token alignment and the filter audit against brute force, on small made-up rows with odd ones among them."""

import functools
import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflife.llm import queries, token_alignment
from shelflife.llm.exact_copies import exact_copies
from shelflife.llm.filter_audit import filter_audit, survivors, text_counts
from shelflife.llm.token_alignment import aligned_blocks, aligned_documents, pair_counts

TEXTS = ["same words here", "same words here ", "", None, "Same words here", "x", "long " * 40_000, "naïve \N{LOWER ONE EIGHTH BLOCK} bar"]


def documents(spark, texts):
    """Made-up rows with an extra column whose name clashes with one of the results."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, kept string")


@pytest.mark.parametrize("largest", [False, True])
@pytest.mark.parametrize("digest", [F.md5, lambda text: F.substring(F.md5(text), 1, 1), lambda text: F.lit("all alike")])
def test_exact_copies_match_brute_force_whatever_the_hash(spark, largest, digest):
    rng = random.Random(1)
    rows = [(i * 7 % 211, rng.choice(TEXTS)) for i in range(1, 200)] + [(500, "same words here")] * 2
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    want = sorted((i, (max if largest else min)(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    found = exact_copies(documents(spark, rows), largest, digest).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)


def test_exact_copies_of_no_rows(spark):
    assert exact_copies(documents(spark, [])).collect() == []


@functools.cache
def libraries():
    a = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))


def spelled(text):
    """Ids and end bytes of a text under both tokenizers, by the libraries alone; None if a byte is lost."""
    a, b = libraries()
    raw = f" {text}".encode()
    # Offsets of the byte-level tokens come from its own byte alphabet.
    letters = {c: i for i, c in token_alignment.byte_characters().items()}
    encoded = a.encode(f" {text}", add_special_tokens=False)
    sides = [[(i, bytes(letters[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)],
             [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]]
    if any(b"".join(t for _, t in side) != raw for side in sides):
        return None
    return [list(zip([i for i, _ in side], itertools.accumulate(len(t) for _, t in side))) for side in sides]


def plain_alignment(texts):
    """The documented figures of each text by the definition of groups and links."""
    groups = []
    for text in texts:
        sides = spelled(text) if text else None
        cuts = sorted({end for _, end in sides[0]} & {end for _, end in sides[1]}) if sides else []
        groups.append([[[i for i, end in side if first < end <= cut] for side in sides] for first, cut in zip([0, *cuts], cuts)])
    counts = Counter(pair for own in groups for pair in {(a, b) for left, right in own for a in left for b in right})
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = []
    for own in groups:
        links = [(a, b) for left, right in own for a in left for b in right]
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        rows.append((sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links), sum(counts[p] == best[p[0]] for p in links),
                     sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows, counts


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_CHARACTERS": 900, "PART_CHARACTERS": 50, "LANE_TOKENS": 4, "LARGE_GROUP": 3}])
def test_alignment_matches_the_definition(spark, monkeypatch, sizes):
    rng = random.Random(4)
    odd = [None, "", " ", "  ", "a  b\n\n c ", "<|endoftext|> and <s> or <0x0A>", "\N{LOWER ONE EIGHTH BLOCK}", "a \N{LOWER ONE EIGHTH BLOCK} b", "\x01\x02 z",
           "日本語のテキスト", "hello, World! it's 12.5² fine.\nNew; line: x\r\n;\r", "word " * 300, "a" * 500, "🙂🙂 é́", "\tTab\t\tbed"]
    texts = odd + ["".join(rng.choice("ab cde  X'sñ.,!;\n\t 1é²İ́—日") for _ in range(rng.randint(1, 60))) for _ in range(250)] + odd[:9]
    for name, value in sizes.items():
        # Tasks import the module anew, so the blocks are built here.
        monkeypatch.setattr(token_alignment, name, value)
    files = [queries.tokenizer_file(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    want, counts = plain_alignment(texts)
    if sizes:
        block = token_alignment.Aligner(*files).block("b", list(range(len(texts))), texts)
        assert list(zip(*(block[c].tolist() for c in ("n_a", "n_b", "n_groups", "n_links")), block["groups_sha256"])) == [(*w[:4], w[6]) for w in want]
        assert dict(zip(zip((block["pairs"] >> 32).tolist(), (block["pairs"] & (1 << 32) - 1).tolist()), block["pair_docs"].tolist())) == counts
        return
    docs = documents(spark, list(enumerate(texts))).repartition(5)
    found = sorted(aligned_documents(docs, *files).collect())
    assert [tuple(r)[1:] for r in found] == want
    assert {(r["id_a"], r["id_b"]): r["documents"] for r in pair_counts(aligned_blocks(docs, *files)).collect()} == counts
    assert aligned_documents(documents(spark, []), *files).collect() == []


def test_gray_code_walk_matches_counting_each_subset():
    rng = np.random.default_rng(2)
    fails, counts = np.arange(32), rng.integers(0, 50, (32, 3))
    want = [counts[(fails & subset) == 0].sum(axis=0).tolist() for subset in range(32)]
    assert survivors(fails, counts, 5).tolist() == want


def test_filter_audit_matches_applying_the_filters_in_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None, ""]), *(rng.random() < p for p in (0.5, 0.3, 0.2)), rng.choice([True, False, None]), rng.choice([True, False, None])) for _ in range(300)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, x boolean, y boolean, z boolean, good boolean, toxic boolean, part int")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit(docs, {"X": F.col("x"), "Y": F.col("y"), "Z": F.col("z")}, F.col("lang"), F.col("good"), F.col("toxic")).collect()}
    assert len(found) == 3 * 6 * 3
    removed_by = Counter()
    for part in ("a", "b", ""):
        own = [r for r in rows if (r[0] or "") == part]
        for order in itertools.permutations("XYZ"):
            left = own
            for step, name in enumerate(order, 1):
                fails = [r for r in left if r["XYZ".index(name) + 1]]
                left = [r for r in left if not r["XYZ".index(name) + 1]]
                all_failing = [r for r in own if r["XYZ".index(name) + 1]]
                row = found[part, "".join(order), step]
                assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(fails), len(all_failing) - len(fails))
                assert row["unique_fails"] == sum(sum(r[1:4]) == 1 for r in all_failing)
                assert (row["good_lost"], row["toxic_lost"]) == (sum(r[4] is True for r in fails), sum(r[5] is True for r in fails))
                removed_by[part, name] += len(fails)
    assert all(r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]] for r in found.values())


def test_text_counts(spark):
    texts = ["One two  two\nTHREE\x0bfour five", "", "É $ & *", "\x1c \x85 ñ"]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = df.select(text_counts(F.col("text")).alias("c")).select("c.*").collect()
    assert [tuple(r) for r in found] == [(5, 4, 6, 28, 0), (0, 0, 0, 0, 0), (4, 4, 0, 7, 3), (3, 3, 0, 5, 0), (0, 0, 0, 0, 0)]


def test_audit_of_documents_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = queries.filter_interactions(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert len(found) == docs.select("lang").distinct().count() * 600
    assert sum(r["kept"] + r["removed"] for r in found if r["filter_order"] == "EDCBA" and r["step"] == 1) == docs.count()


def test_stored_blocks_keep_files_small_and_count_many_links(spark):
    text = " ".join(["same"] * (token_alignment.BLOCK_CHARACTERS // 5 + 1))
    docs = spark.range(9, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    blocks = aligned_blocks(docs, *[queries.tokenizer_file(f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    assert [tuple(r["many_times"]) for r in blocks.select("many_times").collect()] == [(text.count("same"),)] * 9
    # Spark decodes up to 4096 rows of a file at once, and a block takes megabytes.
    assert blocks.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 8
