"""Headed comma-separated files.

Columns are bound by header name, not position: the files are read with the
declared schema reordered to the header, and a header that lacks a schema
column (or has an unknown one) is an error. Reading and writing use the same
text for +Infinity, so a CTR of +Infinity survives a round trip. Null is an
unquoted blank and empty text a quoted one. Quoted text may hold quotes
(doubled), backslashes and line feeds, so by default each file is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Options shared by the writer and the reader.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Reading compares every text with the null marker. Blanks are null by
# themselves, so the marker is a character that no text holds.
NO_TEXT = "\x00"


class HeaderMismatch(ValueError):
    """The header of a CSV file does not name the declared columns."""


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of the files at ``path``."""
    first = spark.read.option("header", "false").csv(path).limit(1).collect()
    if not first:
        return []
    return [c if c is not None else "" for c in first[0]]


def read_csv(
    spark: SparkSession, path: str, schema: StructType, empty_is_null: bool = False, line_breaks: bool = True
) -> DataFrame:
    """Read headed CSV files with a declared schema, binding columns by header name.

    Deliveries of systems that don't tell empty text from null can be read with
    ``empty_is_null``. Files that are known to hold no quoted line breaks are split
    over several tasks with ``line_breaks=False``.
    """
    header = read_header(spark, path)
    expected = schema.fieldNames()
    if sorted(header) != sorted(expected):
        raise HeaderMismatch(f"CSV header {header} does not match the declared columns {expected}")
    by_name = {f.name: f for f in schema.fields}
    file_schema = StructType([by_name[name] for name in header])
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", str(line_breaks).lower())
        .option("nullValue", NO_TEXT)
        .schema(file_schema)
        .csv(path)
    )
    if empty_is_null:
        texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
        df = df.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})
    return df.select(*expected)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files with no index column, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
