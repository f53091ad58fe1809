"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with all their columns; the last returns where their tokens go.
Between stages the documents are written to the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm import packing, toxicity
from adrank.llm.decontamination import find_leaks
from adrank.llm.exact_duplicates import drop_exact_duplicates
from adrank.llm.near_duplicates import drop_near_duplicates
from adrank.llm.tables import ROW, numbered, read, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model of the labelled ones."""
    model = toxicity.train(toxicity.labelled_texts(docs, read(spark, sf_dir, "labels")))
    # The other columns travel as one, so that none is taken for a result of the model.
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    scored = toxicity.score_toxicity(docs.select("text", others), model, keep_text=True)
    return scored.where("score < 0.5").select("text", "others.*").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    # Rows have numbers of their own, as ids may be null or repeated.
    rows = numbered(docs)
    leaks = find_leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
