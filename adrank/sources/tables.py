"""Parquet tables with declared schemas.

A data folder holds one Parquet table per dataset, named after it:
``advertiser_ids``, ``ads_views``, ``product_views`` and the two stored
rankings ``top_ctr_store`` and ``top_product_store``. Tables are always read
with their declared schema and columns come back in the declared order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrank import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class MissingColumns(ValueError):
    """A table lacks columns its declared schema names."""


def read_table(spark: SparkSession, path: str, schema: StructType, check: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema, columns in schema order.

    A declared schema alone would read a missing or renamed column as nulls,
    so by default the file's own columns are checked against it first.
    """
    if check:
        present = set(spark.read.parquet(path).columns)
        missing = [name for name in schema.fieldNames() if name not in present]
        if missing:
            raise MissingColumns(f"{path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet files of a folder, or None if there is no such folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise


def read_advertiser_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "advertiser_ids"), schemas.ADVERTISER_IDS)


def read_ads_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "ads_views"), schemas.ADS_VIEWS)


def read_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "product_views"), schemas.PRODUCT_VIEWS)


def read_stored_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """A stored ranking shipped as one table, e.g. ``top_ctr_store``."""
    schema = schemas.MODEL_SCHEMAS[model]
    return read_table(spark, table_path(data_dir, f"{model}_store"), schema)


@dataclass(frozen=True)
class LogTables:
    """The three raw inputs of the daily job."""

    advertiser_ids: DataFrame
    ads_views: DataFrame
    product_views: DataFrame


def read_logs(spark: SparkSession, data_dir: str) -> LogTables:
    return LogTables(
        advertiser_ids=read_advertiser_ids(spark, data_dir),
        ads_views=read_ads_views(spark, data_dir),
        product_views=read_product_views(spark, data_dir),
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame with a schema."""
    return spark.createDataFrame([], schema)


def with_columns_of(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns become typed nulls."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def query(spark: SparkSession, text: str, params: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL text over DataFrames with values bound as parameters.

    Tables are referenced as ``{name}`` and values as ``:name`` markers, so a
    value such as an advertiser id never becomes part of the SQL text.
    """
    return spark.sql(text, args=params or {}, **tables)
