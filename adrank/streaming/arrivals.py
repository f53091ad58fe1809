"""Arrival volume per hour, per log.

Every micro-batch counts its rows per log and hour of ``logged_at`` and writes
the counts under its batch id; reading sums them. No row is too late to count,
however far one log is behind the other, no state is kept, and a batch that is
run again replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adrank.streaming.batches import write_batch

# The hour is cut off without a time-zone conversion, so windows start on whole hours everywhere.
HOUR_START = "logged_at - make_dt_interval(0, 0, minute(logged_at), extract(SECOND FROM logged_at))"
COUNTS = "source string, window_start timestamp_ntz, rows bigint, batch_id bigint"


def start_hourly_counts(
    ads_stream: DataFrame, views_stream: DataFrame, path: str, checkpoint: str
) -> StreamingQuery:
    """Count both logs as they arrive, into a table at ``path``."""
    rows = ads_stream.select(F.lit("ads_views").alias("source"), "logged_at").unionByName(
        views_stream.select(F.lit("product_views").alias("source"), "logged_at")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source", F.expr(HOUR_START).alias("window_start")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        write_batch(counts, path, batch_id)

    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The count of every (source, hour) so far."""
    counts = spark.read.schema(COUNTS).parquet(path)
    return counts.groupBy("source", "window_start").agg(F.sum("rows").alias("rows")).select(
        "source", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "rows"
    )
