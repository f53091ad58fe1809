"""Daily rankings from log streams, closing each date at its daily run time.

Date d closes at 16:00 on d + 1 day (the run instant); rows of d logged at
or after that instant are late: they go to a side table and never count.
The stream's progress is the greatest ``logged_at`` seen, over all rows.

Each micro-batch (``foreachBatch``):

1. reads the record of the batch before: the progress and the dates that have
   counts but haven't closed;
2. splits the batch's usable, active rows: late rows and on-time rows that are
   delivered after their date closed go to side tables, the others are counted
   per (date, advertiser, product);
3. sums the counts of the dates that close now, reading only those dates, ranks
   them and writes them partitioned by date;
4. writes its own record. A batch that has one is done, so running it again
   after a restart closes no date twice.

Every table is partitioned by batch id (the rankings by date), so a batch that
stopped half-way replaces its own output. The work per batch is proportional
to the batch plus the dates that close in it, however many batches ran before.
The state folder and the stream's checkpoint belong together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adrank import schemas
from adrank.functions import ctr, run_instant
from adrank.operators import ActiveAdvertisers, top_k_per_group, usable_ad_rows, usable_view_rows
from adrank.operators.rows import event_date
from adrank.plans import models
from adrank.plans.store import ModelStore
from adrank.session import ensure_checkpoint_dir
from adrank.streaming.batches import write_batch

# What a micro-batch leaves to the next: the greatest logged_at so far and the dates still to close.
BATCH_RECORD = "seen timestamp_ntz, open array<date>"


def close_of(date: dt.date, hour: int = schemas.RUN_HOUR) -> dt.datetime:
    """When the daily run for ``date`` starts, as a Python value; the last possible date never closes."""
    if date == dt.date.max:
        return dt.datetime.max
    return dt.datetime.combine(date + dt.timedelta(days=1), dt.time(hour))


class DailyRanking:
    """One model's daily ranking maintained from a log stream."""

    def __init__(
        self,
        spark: SparkSession,
        model: str,
        advertiser_ids: DataFrame | ActiveAdvertisers,
        folder: str,
        k: int = schemas.TOP_K,
        on_close: Callable[[DataFrame, list[dt.date]], None] | None = None,
    ):
        if model not in schemas.MODELS:
            raise ValueError(f"unknown model {model!r}")
        self.spark = spark
        self.model = model
        self.active = ActiveAdvertisers.of(advertiser_ids)
        self.folder = folder.rstrip("/")
        self.k = k
        self.on_close = on_close
        ensure_checkpoint_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    # Per-batch steps ---------------------------------------------------------

    def _usable(self, batch: DataFrame) -> DataFrame:
        if self.model == schemas.TOP_CTR:
            rows = usable_ad_rows(batch)
        else:
            rows = usable_view_rows(batch)
        return self.active.keep_before_aggregate(rows)

    def _partial_counts(self, rows: DataFrame) -> DataFrame:
        if self.model == schemas.TOP_CTR:
            aggregates = [
                F.count_if(F.col("type") == schemas.CLICK).cast("long").alias("click"),
                F.count_if(F.col("type") == schemas.IMPRESSION).cast("long").alias("impression"),
            ]
        else:
            aggregates = [F.count(F.lit(1)).alias("count")]
        counts = rows.groupBy(*schemas.PRODUCT_KEY).agg(*aggregates)
        return self.active.keep_after_aggregate(counts)

    def _rank(self, counts: DataFrame) -> DataFrame:
        if self.model == schemas.TOP_CTR:
            summed = counts.groupBy(*schemas.PRODUCT_KEY).agg(
                F.sum("click").cast("long").alias("click"), F.sum("impression").cast("long").alias("impression")
            ).withColumn("ctr", ctr("click", "impression"))
            order = models.ctr_order()
        else:
            summed = counts.groupBy(*schemas.PRODUCT_KEY).agg(F.sum("count").cast("long").alias("count"))
            order = models.count_order()
        ranked = top_k_per_group(summed, schemas.LIST_KEY, order, self.k)
        return ranked.select(*schemas.MODEL_SCHEMAS[self.model].fieldNames())

    def _read(self, name: str, schema: str, **options: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).options(**options).parquet(self.path(name))
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
                return None
            raise

    def _read_dates(self, name: str, schema: str | StructType, dates: list[dt.date]) -> DataFrame:
        """Some dates of a table, without listing the others."""
        folders = [self.path(f"{name}/date={date}") for date in dates]
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders)

    def _counted_dates(self, batch_id: int) -> set[dt.date]:
        """The dates that a batch wrote counts of."""
        counts = self._read(f"counts/date=*/batch_id={batch_id}", "date date", basePath=self.path("counts"))
        return set() if counts is None else {r.date for r in counts.distinct().collect()}

    def _record(self, batch_id: int) -> tuple[dt.datetime | None, set[dt.date]] | None:
        """The progress and open dates after a batch, or null if it isn't done."""
        record = self._read(f"batches/batch_id={batch_id}", BATCH_RECORD)
        row = None if record is None else record.first()
        return None if row is None else (row.seen, set(row.open))

    def _set_aside(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write rows of listed advertisers to a side table."""
        write_batch(rows if self.active.small else self.active.keep(rows), self.path(name), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch and emit the dates it closes."""
        if self._record(batch_id) is not None:
            return
        before = self._record(batch_id - 1) if batch_id else (None, set())
        if before is None:
            raise RuntimeError(f"{self.folder} has no record of batch {batch_id - 1}")
        seen, waiting = before
        batch = batch.withColumn("date", event_date(batch)).persist()  # several steps read it; dates are parsed once
        try:
            rows = self._usable(batch)
            closes = run_instant("date")
            late = F.coalesce(F.col("logged_at") >= closes, F.lit(False))
            closed = closes <= F.lit(str(seen)).cast("timestamp_ntz") if seen else F.lit(False)
            self._set_aside(rows.where(late), "late", batch_id)
            self._set_aside(rows.where(~late & closed), "after_close", batch_id)
            write_batch(self._partial_counts(rows.where(~late & ~closed)), self.path("counts"), batch_id, "date")
            waiting |= self._counted_dates(batch_id)
            newest = batch.agg(F.max("logged_at")).first()[0]
        finally:
            batch.unpersist()

        seen = max(filter(None, (seen, newest)), default=None)
        closing = sorted(d for d in waiting if seen is not None and close_of(d) <= seen)
        if closing:
            self._emit(closing)
        record = self.spark.createDataFrame([(seen, sorted(waiting - set(closing)))], BATCH_RECORD)
        write_batch(record.coalesce(1), self.path("batches"), batch_id)

    def _emit(self, closing: list[dt.date]) -> None:
        """Rank the closing dates; a close handler reads what was written, so nothing is ranked twice or cached."""
        measures = "click long, impression long" if self.model == schemas.TOP_CTR else "count long"
        counts = self._read_dates("counts", f"date date, advertiser_id string, product_id string, {measures}", closing)
        self._rank(counts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(
            self.path("output")
        )
        if self.on_close is not None:
            schema = schemas.MODEL_SCHEMAS[self.model]
            self.on_close(self._read_dates("output", schema, closing).select(*schema.fieldNames()), closing)

    # Running -----------------------------------------------------------------

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process).start()

    def output(self) -> DataFrame:
        """The rankings of all dates emitted so far."""
        schema = schemas.MODEL_SCHEMAS[self.model]
        out = self._read("output", schema.simpleString()[len("struct<"):-1].replace(":", " "))
        if out is None:
            return self.spark.createDataFrame([], schema)
        return out.select(*schema.fieldNames())

    def _side_table(self, name: str) -> DataFrame:
        schema = schemas.TYPED_ADS_VIEWS if self.model == schemas.TOP_CTR else schemas.TYPED_PRODUCT_VIEWS
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def late(self) -> DataFrame:
        """Usable rows logged at or after the daily run of their date."""
        return self._side_table("late")

    def after_close(self) -> DataFrame:
        """Usable rows logged in time but delivered after their date closed; reload those dates to count them."""
        return self._side_table("after_close")


def store_loader(
    store: ModelStore, retention_days: int = schemas.RETENTION_DAYS
) -> Callable[[DataFrame, list[dt.date]], None]:
    """A close handler that loads closed dates into a store and expires old ones.

    Dates after the store's mark are appended; the run of the latest closed
    date d happens on d + 1, so dates up to d - retention expire.
    """

    def load(ranked: DataFrame, closing: list[dt.date]) -> None:
        mark = store.mark()
        store.put(ranked.where(F.col("date") > F.lit(mark)))
        store.expire_through(max(closing) - dt.timedelta(days=retention_days))

    return load
