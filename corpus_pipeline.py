"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), with ``docs`` what the stage before kept and ``folder``
that of the tables. All but the last return the columns of ``documents``. ``run`` writes each
result as Parquet and reads it for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm import languages, toxicity
from shelflife.llm.languages import language_profiles, with_language
from shelflife.llm.mixing import mixed_sources
from shelflife.llm.packing import packed_sequences
from shelflife.llm.queries import table, tokenizer_file, toxicity_index
from shelflife.llm.samples import at_most
from shelflife.llm.simhash import near_duplicates
from shelflife.llm.storage import staged

# Texts in the known languages score 0.39 or more, other scripts with a few Latin words about 0.1.
LEAST_LANGUAGE_SCORE = 0.2
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7."""
    return toxicity.with_toxicity(docs, toxicity_index(spark, folder)).where("predicted = 0").select(COLUMNS)


def set_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, which becomes their ``lang``; texts without any letter or in a script of no known language go."""
    known = table(spark, folder, "documents").where("lang is not null").select("doc_id", "lang", "text")
    profiles = language_profiles(at_most(known, "doc_id", languages.EXAMPLES, "lang"))
    found = with_language(docs.select(COLUMNS), profiles).where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    groups = near_duplicates(docs, shingle=3, distance=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; rows that share a doc_id are taken equally often.

    The mix is worked out on ids and sizes. The texts then join it once.
    """
    copies = mixed_sources(docs.select("doc_id", "text", "source")).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.expr("array_repeat(1, int(copies))"))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 ids, piece by piece."""
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", set_language),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus_{name}")
    return docs
