"""Reading, staging and broadcasting for the text operators."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.session import run_folder
from adrank.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


# A number that tells rows apart whose ids are null or repeated.
ROW = "_row"


# A file that Spark wrote, by the numbers of its task and of the file among those of the task.
_PART = r"/part-(\d+)(?:[^/]*-c(\d+))?[^/]*$"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a :data:`ROW` number per row that stays the same whenever the rows are read.

    Rows of a table that Spark wrote are numbered by file and place, if each is there
    once. Others are written first, as their order may differ between two runs.
    """
    files = [re.search(_PART, file) for file in df.inputFiles()]
    parts = {(int(found[1]), int(found[2] or 0)) for found in files if found}
    if len(parts) == len(files) > 0 and all(task < 1 << 21 and file < 1 << 8 for task, file in parts):
        number = [F.coalesce(F.regexp_extract("_metadata.file_path", _PART, k).try_cast("long"), F.lit(0)) for k in (1, 2)]
        place = F.col("_metadata.row_index")
        try:
            found = df.select("*", (number[0] * (1 << 42) + number[1] * (1 << 34) + place).alias(ROW))
            if found.groupBy(ROW).count().where("count > 1").isEmpty():
                return found
        except AnalysisException:
            pass  # joined or grouped rows have no place in a file
    return staged(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def first_of_groups(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Of every group the first :func:`numbered` row in some order; ``groups`` has each row's number and ``group``."""
    keys = [key.alias(f"k{i}") for i, key in enumerate(order)]
    ranked = rows.select(ROW, F.struct(*keys, ROW).alias("rank")).join(groups, ROW)
    first = ranked.groupBy("group").agg(F.min("rank").alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    return rows.join(first, ROW, "left_semi").drop(ROW)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read the written rows instead of computing them again,
    also after an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
