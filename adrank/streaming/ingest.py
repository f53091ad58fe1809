"""Continuous ingest, active filtering and late-row capture as file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adrank.functions import parse_event_date, run_instant
from adrank.operators import ActiveAdvertisers
from adrank.plans.ingest import split_valid
from adrank.streaming.batches import write_batch


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition:
        writer = writer.partitionBy(partition)
    return writer.start(path)


def start_ingest(
    stream: DataFrame, typed_schema: StructType, table_path: str, quarantine_path: str, checkpoint_root: str
) -> list[StreamingQuery]:
    """Append valid rows to a date-partitioned table and invalid rows, with reasons, aside.

    Each sink's checkpoint records progress, so a restart resumes where it
    stopped with no row lost or doubled.
    """
    valid, quarantined = split_valid(stream, typed_schema)
    return [
        _file_sink(valid, table_path, f"{checkpoint_root}/valid", "date"),
        _file_sink(quarantined, quarantine_path, f"{checkpoint_root}/quarantine", "reason"),
    ]


def start_filter_active(
    stream: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers, path: str, checkpoint: str
) -> StreamingQuery:
    """Pass on only events of listed advertisers, partitioned by ``batch_id``.

    Each micro-batch is filtered as a table of its own, so an allow-list of any
    size works as it does in the batch job.
    """
    active = ActiveAdvertisers.of(advertiser_ids)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(active.keep(batch), path, batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def late_rows(ads_stream: DataFrame, views_stream: DataFrame) -> DataFrame:
    """Rows logged at or after the daily run of their date, from both logs."""
    ads = ads_stream.select(
        F.lit("ads_views").alias("source"), "advertiser_id", "product_id", "type", "date", "logged_at"
    )
    views = views_stream.select(
        F.lit("product_views").alias("source"),
        "advertiser_id",
        "product_id",
        F.lit(None).cast("string").alias("type"),
        "date",
        "logged_at",
    )
    rows = ads.unionByName(views).withColumn("date", parse_event_date("date"))
    return rows.where(F.col("date").isNotNull() & (F.col("logged_at") >= run_instant("date")))


def start_late_rows(
    ads_stream: DataFrame, views_stream: DataFrame, path: str, checkpoint: str
) -> StreamingQuery:
    """Append late rows of both logs to their own table as they arrive."""
    return _file_sink(late_rows(ads_stream, views_stream), path, checkpoint)
