"""What happened to a model store, and which of its files no reader sees any more.

Both reports come from the store's commit log and one count per partition, and
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.plans.store import COMMIT_LOG, EXPIRE, ModelStore
from adrank.sources.tables import empty


def _partitions(store: ModelStore) -> DataFrame:
    """Rows per (``date``, ``run``) partition on disk."""
    data = store.spark.read.schema("advertiser_id string, date date, run string").parquet(store.data_path)
    return data.groupBy("date", "run").agg(F.count(F.lit(1)).alias("rows"))


def history(store: ModelStore) -> DataFrame:
    """Every load, reload and expiry of a date: ``step``, ``action``, ``date`` and ``rows``.

    Steps count from 1 as they happened; ``rows`` is what the date held afterwards.
    """
    log = store.log()
    if log is None:
        return empty(store.spark, "step bigint, action string, date date, rows bigint")
    return log.join(_partitions(store), ["date", "run"], "left").select(
        F.col("seq").alias("step"), "action", "date", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def hidden_partitions(store: ModelStore) -> DataFrame:
    """Partitions that no reader sees: ``date``, ``step``, ``reason``, ``rows`` and ``path``.

    ``step`` loaded the partition and ``reason`` says what hid it: ``expired``,
    or ``superseded`` by newer rows. Partitions that were written but never
    loaded have no step and the reason ``uncommitted``; a load that is still
    running shows up as such, so remove those only while none is.
    """
    log = store.log()
    if log is None:
        log = empty(store.spark, COMMIT_LOG)
    hidden_by = F.lead("action").over(Window.partitionBy("date").orderBy("seq"))
    fates = (
        log.withColumn("hidden_by", hidden_by)
        .where(F.col("run").isNotNull())
        .groupBy("date", "run")
        .agg(F.min("seq").alias("step"), F.max_by("hidden_by", "seq").alias("hidden_by"))
    )
    reason = (
        F.when(F.col("step").isNull(), "uncommitted")
        .when(F.col("hidden_by") == EXPIRE, "expired")
        .when(F.col("hidden_by").isNotNull(), "superseded")
    )
    path = F.concat(F.lit(f"{store.data_path}/date="), F.col("date").cast("string"), F.lit("/run="), "run")
    return (
        _partitions(store)
        .join(fates, ["date", "run"], "left")
        .select("date", "step", reason.alias("reason"), "rows", path.alias("path"))
        .where(F.col("reason").isNotNull())
    )
