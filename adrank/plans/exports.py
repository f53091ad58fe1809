"""Exports of the stored rankings: CSV files, JSON records and database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas
from adrank.plans.store import stored_rows
from adrank.sources.csv import read_csv, write_csv
from adrank.sources.json import json_records
from adrank.sources.jdbc import export_model_jdbc, read_model_jdbc


def export_models_csv(
    spark: SparkSession, top_ctr_rows: DataFrame, top_product_rows: DataFrame, folder: str
) -> DataFrame:
    """Write each model as headed CSV under ``folder/<model>`` and read both back.

    The read-back binds columns by header name and checks the header, so it
    returns exactly the stored rows: +Infinity stays +Infinity and product
    ids such as ``004711`` or ``12e345`` stay text.
    """
    back = {}
    for model, rows in ((schemas.TOP_CTR, top_ctr_rows), (schemas.TOP_PRODUCT, top_product_rows)):
        path = f"{folder.rstrip('/')}/{model}"
        write_csv(rows.select(*schemas.MODEL_SCHEMAS[model].fieldNames()), path)
        back[model] = read_csv(spark, path, schemas.MODEL_SCHEMAS[model])
    return stored_rows(back[schemas.TOP_CTR], back[schemas.TOP_PRODUCT])


def export_json_records(spark: SparkSession, top_product_rows: DataFrame, path: str) -> DataFrame:
    """Write one compact JSON object per stored view-ranking row, and read the lines back."""
    records = json_records(top_product_rows.select(*schemas.TOP_PRODUCT_ROWS.fieldNames()))
    records.write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "record")


def export_models_jdbc(
    spark: SparkSession,
    top_ctr_rows: DataFrame,
    top_product_rows: DataFrame,
    url: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy both stores into one database table per model and read them back."""
    back = {}
    for model, rows in ((schemas.TOP_CTR, top_ctr_rows), (schemas.TOP_PRODUCT, top_product_rows)):
        export_model_jdbc(rows.select(*schemas.MODEL_SCHEMAS[model].fieldNames()), url, model, properties)
        back[model] = read_model_jdbc(spark, url, model, model, properties)
    return stored_rows(back[schemas.TOP_CTR], back[schemas.TOP_PRODUCT])
