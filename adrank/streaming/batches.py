"""Output of micro-batches that may run twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write a batch's rows under its id; running the batch again replaces them."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partitions, "batch_id").parquet(path)
