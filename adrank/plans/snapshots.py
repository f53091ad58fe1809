"""Ingested logs that change all at once.

An ingested log lives in one folder:

``rows/run=<token>/date=YYYY-MM-DD/``
    The valid rows of one write, typed and partitioned by date.
``quarantine/run=<token>/reason=<reason>/``
    The invalid rows of the same write.
``commits/``
    Which run's files of each partition are visible. A step is one small file that
    names partitions of both tables, so readers see the log before a change or
    after it, never in between.

A change writes only the partitions that it touches. Files that are no longer visible
stay for the storage's lifecycle rules to remove. A log has a single writer.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adrank.plans.ingest import QUARANTINE_REASON, split_valid
from adrank.sources.tables import empty, read_if_present

ROWS = "rows"
QUARANTINE = "quarantine"
PARTITIONED_BY = {ROWS: "date", QUARANTINE: QUARANTINE_REASON}

COMMITS = StructType(
    [
        StructField("seq", LongType()),
        StructField("table", StringType()),
        StructField("partition", StringType()),
        StructField("run", StringType()),
    ]
)


class IngestedLog:
    """One log's valid rows and its quarantine."""

    def __init__(self, spark: SparkSession, path: str, raw_schema: StructType, typed_schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.typed_schema = typed_schema
        quarantined = StructType([*raw_schema.fields, StructField(QUARANTINE_REASON, StringType())])
        self.schemas = {ROWS: typed_schema, QUARANTINE: quarantined}

    def _visible(self) -> tuple[int, dict[tuple[str, str], str]]:
        """The last step, and the visible run of every partition: a few entries per date and reason."""
        log = read_if_present(self.spark, f"{self.path}/commits", COMMITS)
        if log is None:
            return 0, {}
        latest = log.groupBy("table", "partition").agg(F.max_by("run", "seq").alias("run"), F.max("seq").alias("seq")).collect()
        return max((row.seq for row in latest), default=0), {(row.table, row.partition): row.run for row in latest if row.run}

    def _read(self, table: str) -> DataFrame:
        schema, key = self.schemas[table], PARTITIONED_BY[table]
        shown = [f"{run}/{partition}" for (name, partition), run in self._visible()[1].items() if name == table]
        if not shown:
            return empty(self.spark, schema)
        with_run = StructType([*schema.fields, StructField("run", StringType())])
        data = self.spark.read.schema(with_run).parquet(f"{self.path}/{table}")
        # A condition on partition columns only, so no other folder is read.
        return data.where(F.concat_ws("/", "run", F.col(key).cast("string")).isin(shown)).select(*schema.fieldNames())

    def rows(self) -> DataFrame:
        """The valid rows, their date parsed."""
        return self._read(ROWS)

    def quarantined(self) -> DataFrame:
        """The invalid rows as delivered, with their reason."""
        return self._read(QUARANTINE)

    def _write(self, table: str, rows: DataFrame, run: str) -> set[tuple[str, str]]:
        """Write rows that nobody sees yet; returns their partitions."""
        key, folder = PARTITIONED_BY[table], f"{self.path}/{table}/run={run}"
        rows.hint("rebalance", key).write.partitionBy(key).parquet(folder)
        files = self.spark.read.schema(self.schemas[table]).parquet(folder).inputFiles()
        return {(table, found[1]) for file in files if (found := re.search(rf"/{key}=([^/]+)/", file))}

    def _commit(self, seq: int, runs: dict[tuple[str, str], str | None]) -> None:
        if runs:
            entries = [(seq, table, partition, run) for (table, partition), run in sorted(runs.items())]
            self.spark.createDataFrame(entries, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def replace(self, raw: DataFrame) -> IngestedLog:
        """Make ``raw`` the whole log: dates and invalid rows that it doesn't hold are gone."""
        last, before = self._visible()
        run = uuid.uuid4().hex
        written = set()
        for table, rows in zip((ROWS, QUARANTINE), split_valid(raw, self.typed_schema)):
            written |= self._write(table, rows, run)
        self._commit(last + 1, dict.fromkeys(before) | dict.fromkeys(written, run))
        return self

    def remove(self, unwanted: Column) -> None:
        """Take all rows that meet a condition out of the log and its quarantine.

        Only partitions that hold such rows are written again, and none if there are no such rows.
        """
        last, _ = self._visible()
        run, changed = uuid.uuid4().hex, {}
        for table, key in PARTITIONED_BY.items():
            rows = self._read(table)
            held = [row[0] for row in rows.where(unwanted).select(key).distinct().collect()]
            if held:
                kept = rows.where(F.col(key).isin(held) & ~F.coalesce(unwanted, F.lit(False)))
                changed |= dict.fromkeys((table, str(value)) for value in held)
                changed |= dict.fromkeys(self._write(table, kept, run), run)
        self._commit(last + 1, changed)
