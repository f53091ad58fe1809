"""The text operators as ready-to-run jobs over a data folder.

Each function takes a session and a folder with the Parquet tables it names
and returns its result as a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm import language, packing, toxicity
from adrank.llm.collocations import collocations
from adrank.llm.decontamination import find_leaks
from adrank.llm.exact_duplicates import exact_duplicates
from adrank.llm.licenses import find_licenses
from adrank.llm.line_duplicates import drop_site_lines
from adrank.llm.near_duplicates import near_duplicates
from adrank.llm.sharding import assign_shards
from adrank.llm.tables import read
from adrank.llm.whitening import whiten


def fold(id_col: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    scored = language.identify(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out of training."""
    docs = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_start",
        "worst_end",
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read(spark, data_dir, "documents"), path)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_duplicates(read(spark, data_dir, "documents"), width=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with the document."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, each shard at most 8 MB of text."""
    return assign_shards(read(spark, data_dir, "documents"), limit=8_000_000)


def pages_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    return drop_site_lines(read(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in a document."""
    return find_licenses(read(spark, data_dir, "documents"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first 16 whitened components."""
    found = whiten(read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
