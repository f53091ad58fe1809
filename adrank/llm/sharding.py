"""Dealing rows into shards of bounded size by extendible hashing.

Every row has a 60-bit hash of its id and its place in the table. A directory maps leading bits of that hash to
shards: all rows start in one bucket, and only a bucket over the byte limit is
split on its next bit, again and again until every shard fits. A shard's name
is its bit prefix, so it stays put while others split.

Sizes are first summed per leading ``bits``, which leaves about
``2 ** SPARE_BITS`` sums per shard; all splits are then found on those sums. A
bucket that is still too large goes on with further bits of its own rows only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.tables import ROW, numbered, staged

HASH_BITS = 60
SPARE_BITS = 4
SHARD_BYTES = 64_000_000


def _directory(rows: DataFrame, done: int, bits: int, limit: int) -> DataFrame:
    """The shard of every hash prefix of ``bits`` bits, for buckets that ``done`` bits split already."""
    prefix = F.shiftright("hash", HASH_BITS - bits)
    sums = rows.groupBy(prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    # A bucket at depth d holds the sums with the same d leading bits; the first depth that fits is its shard.
    depths = F.array(*[F.struct(F.lit(d).alias("bits"), F.shiftright("prefix", bits - d).alias("bucket")) for d in range(done, bits + 1)])
    exploded = sums.select("prefix", F.col("bytes").alias("own"), F.col("n").alias("rows"), F.explode(depths).alias("at"))
    sized = exploded.groupBy("at.bits", "at.bucket").agg(F.sum("own").alias("size"), F.sum("rows").alias("rows"))
    fits = sized.where((F.col("size") <= limit) | (F.col("rows") == 1) | (F.col("bits") == bits))
    found = exploded.join(fits, (F.col("at.bits") == fits["bits"]) & (F.col("at.bucket") == fits["bucket"]))
    best = F.min(F.struct(fits["bits"], fits["bucket"], fits["size"], fits["rows"]))
    return found.groupBy("prefix").agg(best.alias("at"))


def _shards(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` (:data:`ROW`, ``hash``, ``bytes`` and others) with the ``shard`` of each and its ``shard_bytes``."""
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    done, bits, parts = 0, max(1, math.ceil(math.log2(max(total / limit, 1))) + SPARE_BITS), []
    columns = rows.columns
    while True:
        directory = _directory(rows, done, bits, limit)
        joined = rows.withColumn("prefix", F.shiftright("hash", HASH_BITS - bits)).join(directory, "prefix")
        full = (F.col("at.size") > limit) & (F.col("at.rows") > 1)
        last = bits == HASH_BITS or directory.where(full).isEmpty()
        parts.append(joined if last else joined.where(~full))
        if last:
            break
        # Written, so that further splits start from these rows and not from all steps before.
        rows, done, bits = staged(joined.where(full).select(*columns), "overfull_shards"), bits, min(HASH_BITS, bits + 8)
    name = F.when(F.col("at.bits") == 0, "").otherwise(F.expr("lpad(bin(at.bucket), at.bits, '0')"))
    named = [part.select(*columns, name.alias("shard"), F.col("at.size").alias("shard_bytes")) for part in parts]
    return reduce(DataFrame.union, named)


def _hashed(rows: DataFrame, id_col: str, size: Column) -> DataFrame:
    """Id, size and hash of :func:`numbered` rows. The number keeps rows with equal or null ids apart."""
    hashed = F.shiftrightunsigned(F.xxhash64(id_col, ROW), 64 - HASH_BITS)
    return rows.select(ROW, F.col(id_col).alias("id"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"), hashed.alias("hash"))


def assign_shards(
    docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The shard of every row: id, ``bytes`` (UTF-8), ``shard`` (its bits as text), ``shard_bytes``.

    Shards hold at most ``limit`` bytes of text. Only a row longer than that
    is a shard of its own beyond the limit. Null texts have 0 bytes. Rows with
    null or repeated ids are dealt one by one like all others.
    """
    # Texts are measured first, so that no text is written or shuffled.
    sizes = numbered(docs.select(id_col, F.octet_length(text_col).alias("_size")))
    found = _shards(_hashed(sizes, id_col, F.col("_size")), limit)
    return found.select(F.col("id").alias(id_col), "bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every row of ``docs`` once, with one folder per shard (``shard=b<bits>``), each written by one task.

    A column of ``docs`` named ``shard`` is left out.
    """
    rows = numbered(docs.drop("shard"))
    shards = _shards(_hashed(rows, id_col, F.octet_length(text_col)), limit).select(ROW, F.concat(F.lit("b"), "shard").alias("shard"))
    rows.join(shards, ROW).drop(ROW).repartition("shard").write.partitionBy("shard").parquet(path)
