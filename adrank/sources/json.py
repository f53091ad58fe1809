"""JSON records: one compact object per row, as a reader of the rankings gets them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_records(df: DataFrame, column: str = "record") -> DataFrame:
    """One compact JSON object per row, keys in column order.

    Dates render as ``yyyy-MM-dd`` strings, text as JSON strings (so product
    ``004711`` stays ``"004711"``) and integers as JSON integers. Null fields
    are written as JSON null rather than dropped.
    """
    return df.select(
        F.to_json(
            F.struct(*df.columns),
            {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"},
        ).alias(column)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as newline-delimited JSON files, replacing an earlier export."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").option(
        "ignoreNullFields", "false"
    ).json(path)
