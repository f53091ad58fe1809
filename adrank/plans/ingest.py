"""Ingest raw logs into typed, date-partitioned tables.

A row is valid when its advertiser, product and date are non-null and the
date is valid year-month-day text; the date is then parsed. Invalid rows are
set aside with their reason, so valid plus quarantined rows always equal the
input. Both outputs are written with dynamic partition overwrite, so a rerun
over the same input leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrank import schemas
from adrank.functions import parse_event_date
from adrank.sources.tables import read_table

QUARANTINE_REASON = "reason"


def invalid_reason() -> F.Column:
    """The first reason a raw row is invalid, or null when it is valid."""
    return (
        F.when(F.col("advertiser_id").isNull(), "null_advertiser")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("date").isNull(), "null_date")
        .when(parse_event_date("date").isNull(), "bad_date")
    )


def split_valid(raw: DataFrame, typed_schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Valid rows with the date parsed, and invalid rows with their reason."""
    labelled = raw.withColumn(QUARANTINE_REASON, invalid_reason())
    valid = labelled.where(F.col(QUARANTINE_REASON).isNull()).select(
        *[
            (parse_event_date("date") if name == "date" else F.col(name)).alias(name)
            for name in typed_schema.fieldNames()
        ]
    )
    quarantined = labelled.where(F.col(QUARANTINE_REASON).isNotNull())
    return valid, quarantined


def write_ingested(valid: DataFrame, quarantined: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write valid rows partitioned by date and invalid rows partitioned by reason."""
    for df, path, partition in (
        (valid, table_path, "date"),
        (quarantined, quarantine_path, QUARANTINE_REASON),
    ):
        # Rebalancing on the partition column lets adaptive execution size the
        # write tasks: a big date is split over several files, small ones are
        # merged, instead of every scan task writing a file per date it holds.
        df.hint("rebalance", partition).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(partition).parquet(path)


def ingest_log(
    spark: SparkSession, raw: DataFrame, typed_schema: StructType, table_path: str, quarantine_path: str
) -> DataFrame:
    """Ingest one raw log; returns the typed table as written."""
    valid, quarantined = split_valid(raw, typed_schema)
    write_ingested(valid, quarantined, table_path, quarantine_path)
    # Without a valid row there is no file to read column names from.
    return read_table(spark, table_path, typed_schema, check=False)


def ingest_ads_views(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    return ingest_log(spark, raw, schemas.TYPED_ADS_VIEWS, table_path, quarantine_path)


def ingest_product_views(
    spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    return ingest_log(spark, raw, schemas.TYPED_PRODUCT_VIEWS, table_path, quarantine_path)
