"""Links, matches and near duplicates against brute force, on small made-up rows with odd ones among them."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelflife.llm import top_matches as matching
from shelflife.llm import vector_links as linking
from shelflife.llm.blocks import block_pairs
from shelflife.llm.components import connected_components
from shelflife.llm.simhash import anchors, near_duplicates, simhash
from shelflife.llm.top_matches import top_matches
from shelflife.llm.vector_links import vector_links


def components(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = {i: (centres[i % 12] + rng.normal(size=8) * 0.25).astype(np.float32).tolist() for i in range(1, 240)}
    rows[300] = rows[301] = rows[302] = rows[7]
    return rows


ODD = {900: None, 901: [], 902: [0.0] * 8, 903: [1.0, None] + [0.0] * 6, 904: [float("nan")] * 8, 905: [float("inf")] + [1.0] * 7}


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows.items()], "vec_id long, embedding array<float>, n_links int")


def test_vector_links_match_brute_force(spark, vectors):
    ids = sorted(vectors)
    units = np.array([vectors[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    low = components(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close))])
    found = {r["vec_id"]: r for r in vector_links(table(spark, vectors | ODD)).collect()}
    assert len(found) == len(vectors) + len(ODD)
    assert all(found[i]["n_links"] == n and found[i]["component_id"] == low[i] and found[i]["kept"] == (low[i] == i)
               for i, n in zip(ids, close.sum(axis=1)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in ODD)


def test_top_matches_match_brute_force(spark, vectors):
    found = top_matches(table(spark, vectors | ODD), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in (vectors | {902: ODD[902]}).items()}
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((-int(whole[q] @ w), i) for i, w in whole.items() if i != q)[:5]
        assert [(r["rank"], -r["score"], r["vec_id"]) for r in sorted(found) if r["query_id"] == q] == [(n, *b) for n, b in enumerate(best, 1)]


def test_many_blocks_give_the_links_and_matches_of_one(spark, vectors, monkeypatch):
    rows, asked = table(spark, vectors | ODD), F.col("vec_id") % 20 == 0
    links, matches = set(vector_links(rows).collect()), set(top_matches(rows, asked).collect())
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    monkeypatch.setattr(matching, "SHARD_ROWS", 16)
    monkeypatch.setattr(matching, "QUERY_ROWS", 3)
    assert set(vector_links(rows).collect()) == links
    assert set(top_matches(rows, asked).collect()) == matches


def test_blocks_are_written_once_however_many_they_meet(spark):
    left, right = spark.range(40).withColumnRenamed("id", "i"), spark.range(40).withColumnRenamed("id", "j")
    pairs = block_pairs(left, right, F.expr("i <= j"), (40, 40), 1 << 20)
    assert {tuple(r) for r in pairs.collect()} == {(i, j) for j in range(40) for i in range(j + 1)}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan and "SortMergeJoin" not in plan


def test_vector_operators_take_empty_tables(spark):
    assert vector_links(table(spark, {})).count() == 0
    assert top_matches(table(spark, {}), F.lit(True)).count() == 0
    assert [tuple(r) for r in top_matches(table(spark, {1: [1.0], 2: [-2.0]}), F.col("vec_id") == 1).collect()] == [(1, 1, 2, -2 * 1024 * 1024)]


def plain_simhash(text):
    words = text.translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    base = " ".join(f"w{i * i % 97}" for i in range(4000))
    texts = {i: base + f" tail{i}" * (i % 3) for i in range(5, 40)}
    texts |= {50: None, 51: "", 52: " \n\t", 53: "One", 54: "one", 55: "Two words", 56: "a b c", 57: "É x y", 58: "long " * 30000}
    rows = [(i, t, "x") for i, t in texts.items()]
    prints = {i: plain_simhash(t or "") for i, t in texts.items()}
    low = components(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {(i, f"{p:016x}", low[i]) for i, p in prints.items()}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_close_fingerprints_always_share_a_home():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    home, near = anchors(a, 3)[0], anchors(b, 3)[1]
    assert (near == home[:, :, None]).any(axis=(1, 2)).all()
    assert simhash("") == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (260, 199), (199, 259)]
    low = components({x for p in links for x in p}, links)
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: c for i, c in low.items() if i != 5}
