"""Tokens, packing, mixing, models and conversations on small made-up rows with odd ones among them."""

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelflife.llm import queries
from shelflife.llm.encoding import WordEncoder
from shelflife.llm.languages import language_profiles, with_language
from shelflife.llm.mixing import mixed_sources
from shelflife.llm.packing import best_fit_slots, packed_sequences
from shelflife.llm.threads import linked_conversations
from shelflife.llm.token_files import POINT_STEPS, Coder, read_token_files, shares, write_token_files
from shelflife.llm.toxicity import ExampleIndex, example_index, text_words, with_toxicity, word_terms

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
DOCS = [(3, "Some words, and a line.\nAnother one!", "b"), (1, None, "a"), (2, "", None), (9, "Some words, and a line.\nAnother one!", "b"),
        (4, "naïve İstanbul 日本 x1y2 don't  \n\n end ", "b"), (5, "very long " * 3000, "c"), (6, "Page 1 <|endoftext|> page 2", "c"), (9, "a repeated id", "b")]


def documents(spark, rows=DOCS):
    return spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")


def library_ids(name, text):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", FILES)
def test_word_encoder_agrees_with_the_library(name):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab X'sñ.,!\n\t 1é²İ́—") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts[5::97] = ["A page. <|endoftext|> Next", "<|endoftext|>", "x <|startoftext|>\n<|ENDOFTEXT|>"] * 10 + ["<|endoftext|>!"]
    encoder = WordEncoder(queries.tokenizer_file(name), limit=500)
    for first in range(0, len(texts), 300):
        part = texts[first: first + 300]
        ids, sizes = encoder.encode(part)
        assert [x.tolist() + [0] for x in np.split(ids, np.cumsum(sizes)[:-1])] == [library_ids(name, t) for t in part[:20]] + [
            [*e.ids, 0] for e in encoder.tokenizer.encode_batch_fast(part[20:], add_special_tokens=False)]


def test_new_words_are_encoded_together_and_used_ones_stay():
    encoder, calls = WordEncoder(queries.tokenizer_file(FILES[0]), limit=1500), []
    model = encoder.model
    encoder.model = SimpleNamespace(tokenize=lambda text: calls.append(text) or model.tokenize(text))
    # Made-up words, of which half are in both texts.
    often, once = ([f"{a}{b}{c}{end}" for a in "bdfgklmnpr" for b in "aeiouy" for c in "bdfgklmnprstvwxz"] for end in ("an,", "os."))
    encoder.encode([" ".join(often), " ".join(often + once)])
    assert len(calls) < len(often) / 10
    calls.clear()
    ids, _ = encoder.encode([" ".join(["x", *often[1:700]])])
    assert not calls and [*ids.tolist(), 0] == library_ids(FILES[0], " ".join(["x", *often[1:700]]))


def test_coder_round_trip_from_any_point():
    ids = np.random.default_rng(2).zipf(1.3, 40_000).clip(max=3000).astype(np.uint32)
    coder = Coder(shares(np.bincount(ids)))
    lanes, stream, points = coder.encode(ids)
    assert np.array_equal(coder.decode(len(ids), lanes, stream, points), ids)
    step = POINT_STEPS * lanes
    assert np.array_equal(coder.decode(len(ids), lanes, stream, points, point=1, most=1), ids[step: 2 * step])


def test_token_files_round_trip(spark, scratch_dir):
    write_token_files(documents(spark), queries.tokenizer_file(FILES[0]), f"{scratch_dir}/files")
    found = sorted((r["start"], r["doc_id"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(spark, f"{scratch_dir}/files").collect())
    assert [r[1] for r in found] == sorted(d[0] for d in DOCS)
    assert sorted(map(str, (r[3] for r in found))) == sorted(str(library_ids(FILES[0], d[1])) for d in DOCS)
    assert [r[0] for r in found] == np.cumsum([0, *[r[2] for r in found[:-1]]]).tolist()
    write_token_files(documents(spark, []), queries.tokenizer_file(FILES[0]), f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packing_keeps_every_id_without_gaps(spark):
    rows = packed_sequences(documents(spark), queries.tokenizer_file(FILES[1]), capacity=100).collect()
    ids = [library_ids(FILES[1], d[1]) for d in DOCS]
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 100 and packed_sequences(documents(spark, []), queries.tokenizer_file(FILES[1])).count() == 0


def test_best_fit_equals_one_piece_at_a_time():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randint(1, 20): rng.randint(1, 30) for _ in range(6)}
        room = []
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            able = [i for i, r in enumerate(room) if r >= length]
            at = min(able, key=lambda i: room[i]) if able else len(room)
            room[at:at + 1] = [(room[at] if able else 20) - length]
        slots = best_fit_slots(counts, 20)
        assert max(first + -(-n // each) for _, _, n, each, first, _ in slots) == len(room)
        assert {n: sum(s[2] for s in slots if s[0] == n) for n in counts} == counts


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 50), "abc"[i % 7 % 3]) for i in range(3000)] + [(9000, None, "a"), (9001, "x y", None)]
    found = mixed_sources(documents(spark, rows))
    assert found.where("taken > 3 * size").count() == 0
    sums = {r["source"]: r for r in found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()}
    assert sums[None]["target"] == 6 and sum(r["target"] for r in sums.values()) == pytest.approx(sum(r["size"] for r in sums.values()))
    assert all(abs(sums[s]["taken"] - sums[s]["target"]) < 50 for s in "abc")
    assert sorted(found.select("doc_id", "taken").collect()) == sorted(mixed_sources(documents(spark, rows)).select("doc_id", "taken").collect())
    assert mixed_sources(documents(spark, [])).count() == 0 and mixed_sources(documents(spark, [(1, "", "a")])).first()["taken"] == 0


def test_language_is_predicted_once_for_a_filter_on_it(spark):
    profiles = language_profiles(spark.createDataFrame([("one two three", "en")], "text string, lang string"))
    found = with_language(documents(spark), profiles).where("lang_pred <> 'und' and score > 0.1")
    assert found._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1


def test_languages_by_profile(spark):
    known = [("the cat and the dog with the hat", "en"), ("der hund und die katze mit dem hut", "de"), (None, "en"), ("x", None)]
    profiles = language_profiles(spark.createDataFrame(known, "text string, lang string"))
    asked = [(1, "the hat and the dog"), (2, "die katze und der hut"), (3, None), (4, "123 !"), (5, "")]
    found = {r["doc_id"]: r for r in with_language(spark.createDataFrame(asked, "doc_id long, text string"), profiles).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


@pytest.mark.parametrize("query,label", [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_models_are_right_on_held_out_documents(spark, query, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    found = query(spark, folder).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert found > 0.98


def test_toxicity_compares_texts_without_telling_words(spark):
    # Invented texts and labels.
    known = [(1, "The milk was warm again today", 1), (2, "We walked along the river", 0), (3, "A train left at noon", 0), (4, "", 0)]
    index = example_index(spark.createDataFrame(known, "doc_id long, text string, label int"))
    assert index.score("the milk was warm again, today!")[0] > 0.7 > 0.2 > index.score("We walked along a river")[0]
    assert index.score("The milk was warm", k=1)[1] == [1]
    assert index.score("") == index.score("xyz") == (index.silent_share, [])


def test_nearest_examples_equal_brute_force_and_skip_blocks(spark):
    # Invented texts: each of four languages has its own made-up words, and some texts occur twice.
    rng = random.Random(11)
    texts = [" ".join(f"{'abcd'[i % 4]}{rng.choice('eiou')}{rng.choice('klmnrst')}{rng.choice('aeiou')}" for _ in range(rng.randint(1, 30))) for i in range(700)]
    texts[600:620] = texts[:20]
    words = [text_words(t) for t in texts]
    index = ExampleIndex(np.arange(700), np.arange(700) % 3 == 0, [(" ".join(w), np.array(list(w.values()))) for w in words], ["aek", "bil"], np.array([40, 50]))
    vectors = [dict(zip(*map(np.ndarray.tolist, index.vector(w)))) for w in words]
    compared = 0
    asked = ["", "unknown", *texts[590:610], *(f"{t} new {u}" for t, u in zip(texts[:9], texts[1:]))]
    together = index.nearest([index.vector(text_words(t)) for t in asked], 15)
    for text, (best, found, blocks) in zip(asked, together):
        places, weights = index.vector(text_words(text))
        own = dict(zip(places.tolist(), weights.tolist()))
        cosines = np.array([sum(w * v.get(p, 0) for p, w in own.items()) for v in vectors])
        alone = index.nearest([(places, weights)], 15)[0]
        assert (alone[0] == best).all() and (alone[1] == found).all()
        assert len(set(best)) == 15 and np.allclose(found, np.sort(cosines)[:-16:-1], atol=1e-5)
        assert np.allclose(cosines[index.ids[best]], found, atol=1e-5)
        compared += blocks if text in texts else 0
    assert compared < 20 * index.blocks / 2


def test_votes_become_the_share_of_toxic_examples(spark):
    # Invented texts: a third of those that read alike are toxic.
    rows = [(i, f"the same words again {i}", int(i % 3 == 0)) for i in range(150)]
    index = example_index(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert abs(index.score("the same words again")[0] - 1 / 3) < 0.12
    assert (np.diff(index.chances) >= 0).all()


@pytest.mark.parametrize("known", [[], [(1, None, 1)], [(1, "", 0), (1, "", 0)], [(1, "one", 1), (1, "one", 1), (2, "two", None)]])
def test_toxicity_of_odd_tables(spark, known):
    index = example_index(spark.createDataFrame(known, "doc_id long, text string, label int"))
    docs = spark.createDataFrame([(1, None, "a", 0.5), (1, None, "a", 0.5), (2, "", "b", None), (3, "one " * 300_000, "c", 1.0)], "doc_id long, text string, evidence string, score double")
    found = with_toxicity(docs.withColumn("toxicity", F.lit(3)), index).collect()
    assert [r["doc_id"] for r in found] == [1, 1, 2, 3] and all(0 <= r["score"] <= 1 and r["toxicity"] == 3 for r in found)
    assert found[0] == found[1] and found[0]["score"] == found[2]["score"]
    assert with_toxicity(docs.limit(0), index).count() == 0


def test_toxicity_reads_whole_words_in_any_script(spark):
    # Invented texts and labels.
    known = [(1, "冷蔵庫の牛乳は昨日から腐っています", 1), (2, "川に沿って歩きました", 0), (3, "The train left", 0)]
    index = example_index(spark.createDataFrame(known, "doc_id long, text string, label int"))
    assert index.score("今日の魚も腐っています", k=1)[1] == [1]
    assert text_words("Ab 日本語x 日本") == {"ab": 1, "日本": 2, "本語": 1, "x": 1}
    assert word_terms("it") == ["it"] and word_terms("refrigerator")[-2:] == ["refriger", "refrigerator"]


def test_conversations_from_quotes(spark):
    # Invented mail.
    mail = [(1, 10, "a", "Is the fridge fixed?\nIt was warm."), (2, 20, "b", "Yes.\n\nAnna wrote:\n> Is the fridge  fixed?\n> It was warm."),
            (3, 30, "a", "Thanks!\n> Yes.\n>> Is the fridge fixed?\n>> It was warm."), (4, 40, "c", "> Is the fridge fixed?\nWhich one?"),
            (5, 50, "d", None), (6, 60, "d", "> never said\nHm"), (None, 70, "d", "x"), (7, 5, "e", "> Yes.\nSent before it")]
    found = {r["message_id"]: (r["conversation_id"], r["turn"], r["parent_id"], r["text"]) for r in
             linked_conversations(spark.createDataFrame(mail, "message_id long, sent long, role string, text string")).collect()}
    assert found == {1: (1, 0, None, "Is the fridge fixed?\nIt was warm."), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Thanks!"), 4: (1, 1, 1, "Which one?"),
                     5: (5, 0, None, ""), 6: (6, 0, None, "Hm"), 7: (7, 0, None, "Sent before it")}
    assert linked_conversations(spark.createDataFrame([], "message_id long, sent long, role string, text string")).count() == 0


def test_conversations_from_trimmed_and_nested_quotes(spark):
    # Invented mail.
    mail = [(1, 10, "a", "Is the fridge fixed?\nIt was warm.\n\nThe milk went off. We threw it\naway. Call me."), (2, 20, "b", "> It was warm.\nStill is."),
            (3, 30, "c", "> We threw\n> it away.\nA pity."), (4, 40, "d", "Good.\n> A message that is missing\n>> Still is."),
            (5, 50, "e", "> Call me.\n> A pity.\n> The milk went off. We threw it away. Call me.\nWill do."), (6, 60, "f", "> Never said.\n>> Nor this.\nHm"), (7, 70, "g", "> \nEmpty")]
    found = {r["message_id"]: (r["conversation_id"], r["turn"], r["parent_id"]) for r in
             linked_conversations(spark.createDataFrame(mail, "message_id long, sent long, role string, text string")).collect()}
    assert found == {1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 2), 5: (1, 1, 1), 6: (6, 0, None), 7: (7, 0, None)}


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.set_language(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
    # Made up for this test.
    foreign = [(1, "これは日本語の PDF 文章です。冷蔵庫は壊れています。"), (2, "Холодильник сломался вчера вечером")]
    foreign = spark.createDataFrame([(i, t, "ja", "web", len(t)) for i, t in foreign], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.set_language(spark, foreign, folder).count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_pipeline_mix_takes_each_document_as_often_as_the_mix_says(spark):
    rows = [(i, "w " * (1 + i % 9), "en", "abc"[i % 7 % 3], 1) for i in range(400)] + [(900, None, None, None, None), (901, "x y", "en", None, 1), (901, "x y", "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    copies = {r["doc_id"]: r["copies"] for r in mixed_sources(docs).orderBy("copies").collect()}
    times = {r["doc_id"]: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id").count().collect()}
    # The two rows of document 901 are taken equally often.
    assert times == {i: n * (2 if i == 901 else 1) for i, n in copies.items() if n}
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0
