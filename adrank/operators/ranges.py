"""Totals and ranks over rows in order, however many rows a group has.

Rows are dealt into ranges of the order. Every task works on its own range, and what
it needs of the ranges before is one small row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.session import ensure_checkpoint_dir

RANGE = "_range"


def in_ranges(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rows with the number of their :data:`RANGE`, written once so that it stays the same."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).checkpoint()


def running_totals(rows: DataFrame, order: Sequence[Column | str], size: Column, name: str) -> DataFrame:
    """Rows with the sum of ``size`` over all rows before them. The order must be total."""
    ranges = in_ranges(rows.withColumn("_size", size.cast("long")), *order)
    earlier = (Window.unboundedPreceding, -1)
    own = F.sum("_size").over(Window.partitionBy(RANGE).orderBy(*order).rowsBetween(*earlier))
    sizes = ranges.groupBy(RANGE).agg(F.sum("_size").alias("_sum"))
    before = sizes.select(RANGE, F.sum("_sum").over(Window.orderBy(RANGE).rowsBetween(*earlier)).alias("_before"))
    total = F.coalesce("_own", F.lit(0)) + F.coalesce("_before", F.lit(0))
    return ranges.withColumn("_own", own).join(F.broadcast(before), RANGE).select(*rows.columns, total.alias(name))


def rank_across(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """Rows numbered from 1 within their group; a large group is ranked by many tasks.

    Keys must not be null, and the order must be total within a group.
    """
    ranges = in_ranges(rows, *keys, *order)
    own = F.row_number().over(Window.partitionBy(RANGE, *keys).orderBy(*order))
    sizes = ranges.groupBy(RANGE, *keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a range can have rows in earlier ones.
    before = sizes.select(RANGE, *keys, F.sum("_size").over(earlier).alias("_before")).where("_before > 0")
    numbered = ranges.withColumn("_own", own).join(F.broadcast(before), [RANGE, *keys], "left")
    return numbered.select(*rows.columns, (F.col("_own") + F.coalesce("_before", F.lit(0))).cast("int").alias(name))


def latest_before(rows: DataFrame, at: str, marks: DataFrame, value: str) -> DataFrame:
    """Rows with the ``value`` of the last mark at or before their ``at``; ``marks`` has both columns."""
    kind = F.lit(None).cast(marks.schema[value].dataType)
    both = rows.withColumn(value, kind).withColumn("_row", F.lit(1)).unionByName(
        marks.select(at, value).withColumn("_row", F.lit(0)), allowMissingColumns=True
    )
    ranges = in_ranges(both, at, "_row")
    own = F.last(value, ignorenulls=True).over(Window.partitionBy(RANGE).orderBy(at, "_row"))
    ends = ranges.groupBy(RANGE).agg(F.max_by(value, F.when(F.col("_row") == 0, F.col(at))).alias("_end"))
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(RANGE, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = ranges.withColumn("_own", own).join(F.broadcast(before), RANGE).where("_row = 1")
    return found.select(*rows.columns, F.coalesce("_own", "_before").alias(value))
