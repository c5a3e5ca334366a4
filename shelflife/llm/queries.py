"""The corpus operators over a folder of tables, with production settings.

Every function takes (spark, folder) and returns a DataFrame. Results carry digests of long
values in place of the values: a checksum of token ids, a fingerprint in hex digits.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm import languages, quality, toxicity
from shelflife.llm.exact_copies import exact_copies
from shelflife.llm.filter_audit import filter_audit, text_counts
from shelflife.llm.languages import language_profiles, with_language
from shelflife.llm.mixing import mixed_sources
from shelflife.llm.packing import packed_sequences
from shelflife.llm.samples import at_most
from shelflife.llm.simhash import near_duplicates
from shelflife.llm.token_alignment import aligned_documents
from shelflife.llm.token_files import read_token_files, write_token_files
from shelflife.llm.top_matches import top_matches
from shelflife.llm.vector_links import vector_links
from shelflife.session import run_folder


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's ids."""
    files = run_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixed_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    return packed_sequences(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of each embedding at a cosine of 0.9."""
    return vector_links(table(spark, folder, "embeddings"), threshold=0.9)


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def fold(parts: int) -> Column:
    """A document's fold, from 0, by the crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labelled(spark: SparkSession, folder: str, label: str, known: Column, most: int) -> DataFrame:
    """About ``most`` rows (doc_id, text, label) of the labelled documents for which ``known`` holds."""
    labels = table(spark, folder, "labels").where(F.col(label).isNotNull()).where(known).select("doc_id", F.col(label).alias("label"))
    # The sample's size is bounded, so it can go to every task that reads the documents.
    return table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(at_most(labels, "doc_id", most)), "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from those outside fold 1 of 3."""
    docs = table(spark, folder, "documents")
    known = docs.where("lang is not null").where(fold(3) != 1).select("doc_id", "lang", "text")
    profiles = language_profiles(at_most(known, "doc_id", languages.EXAMPLES, "lang"))
    return with_language(docs.select("doc_id", "text", (fold(3) == 1).alias("held_out")), profiles).drop("text")


def toxicity_index(spark: SparkSession, folder: str) -> toxicity.ExampleIndex:
    """Labelled examples outside fold 1 of 3."""
    return toxicity.example_index(labelled(spark, folder, "toxic", fold(3) != 1, toxicity.EXAMPLES))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from labels outside fold 1 of 3."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold(3) == 1).alias("held_out"))
    return toxicity.with_toxicity(docs, toxicity_index(spark, folder)).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from labels outside fold 2 of 4."""
    trees = quality.quality_trees(labelled(spark, folder, "quality", fold(4) != 2, quality.EXAMPLES))
    return quality.with_quality(table(spark, folder, "documents").select("doc_id", "text", (fold(4) == 2).alias("held_out")), trees).drop("text")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the last doc_id of each stays."""
    return exact_copies(table(spark, folder, "documents"), largest=True)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual its linked ids are."""
    return aligned_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order of applying them.

    A: under 200 words; B: under half of the words are distinct; C: over 3% capitals; D: one of
    ``#$%&*|``; E: same text as a document with a smaller doc_id.
    """
    docs = table(spark, folder, "documents").select(
        "doc_id", "lang", text_counts(F.col("text")).alias("n")).select("doc_id", "lang", "n.*")
    copies = exact_copies(table(spark, folder, "documents")).where("not kept").select("doc_id", F.lit(True).alias("is_copy")).distinct()
    labels = table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    filters = {"A": F.col("words") < 200, "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
               "C": 100 * F.col("capitals") > 3 * F.col("characters"), "D": F.col("signs") > 0, "E": F.col("is_copy")}
    return filter_audit(docs.join(copies, "doc_id", "left").join(labels, "doc_id", "left"), filters,
                        part=F.col("lang"), good=F.col("quality") == 1, toxic=F.col("toxic") == 1)
