"""Exact duplicates by full text, safe for very large groups of copies.

Two texts are equal when they are identical after every space, tab, line feed,
vertical tab, form feed and carriage return is deleted; null counts as empty.
Of equal texts the row with the most characters in its original text stays,
then the one with the smallest id.

Copies are combined in three steps, and each groups by the whole normalised
text next to its SHA-256 digest, so texts are compared and not only digests:

1. every task combines the copies it reads (map-side aggregation);
2. what is left of a group is merged per salt, so a group that holds a third
   of all rows is spread over ``salts`` reducers;
3. the few winners per salt are combined into one winner per text.

Rows are then labelled by joining on digest and a second, independent hash.
Adaptive execution splits the join partitions of very large groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.tables import ROW, first_of_groups, numbered

SALTS = 32
# Characters that don't count when texts are compared.
IGNORED = (" ", "\n", "\t", "\r", "\x0b", "\x0c")


def squeezed(text: Column) -> Column:
    """``text`` without the :data:`IGNORED` characters (plain replacements cost a fifth of a pattern)."""
    for character in IGNORED:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per row of ``docs``, with the copy of its text that stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (lower-case hex of the normalised text). Ids must be unique integers. All
    empty, blank and null texts form one group. Other columns are ignored and
    an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"), squeezed(text).alias("content"))
    # The coalesce only tells Spark that a digest is never null, which saves a filter that hashes again.
    rows = rows.withColumn("digest", F.coalesce(F.sha2("content", 256), F.lit("")))

    # One salt per task: all copies that a task reads meet in its own first aggregation.
    salted = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "content", "chars", "salt")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("size"))
    )
    groups = (
        salted.groupBy("digest", "content")
        .agg(F.max(F.struct("chars", (-F.col("id")).alias("rank"))).alias("best"), F.sum("size").alias("size"))
        .where("size > 1")
        .select("digest", F.xxhash64("content").alias("check"), (-F.col("best.rank")).alias("keep_id"), "size")
    )

    keyed = rows.select("id", "digest", F.xxhash64("content").alias("check"))
    labelled = keyed.join(groups, ["digest", "check"], "left")
    keep_id = F.coalesce("keep_id", "id")
    return labelled.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies that :func:`exact_duplicates` marks, all columns kept.

    Ids may be null or repeated; one row of each text stays.
    """
    rows, chars = numbered(docs), F.length(F.coalesce(F.col(text_col), F.lit("")))
    groups = exact_duplicates(rows, ROW, text_col).select(ROW, F.col("keep_id").alias("group"))
    return first_of_groups(rows, groups, -chars, F.col(id_col).isNull(), F.col(id_col))
