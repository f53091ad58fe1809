"""Copy stored rankings into relational database tables for serving.

Spark's JDBC writer inserts rows through prepared statements, so values only
ever enter the database as bound parameters. Each model goes to one table
named after it. The export replaces the table's contents with the store's
rows (``truncate`` keeps the table definition and its grants), so dates no
longer in the store disappear and a repeated export changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas

# Column types for databases that need a length on text columns.
COLUMN_TYPES = "advertiser_id VARCHAR(64), product_id VARCHAR(512)"


def export_model_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Replace the rows of database table ``table`` with ``df``; errors raise."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .option("createTableColumnTypes", COLUMN_TYPES)
        .option("isolationLevel", "READ_COMMITTED")
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_model_jdbc(
    spark: SparkSession, url: str, table: str, model: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read a model table back from the database with the model's columns."""
    schema = schemas.MODEL_SCHEMAS[model]
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .options(**(properties or {}))
        .load()
    )
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
