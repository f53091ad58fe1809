"""Model stores: date-partitioned rankings with rolling retention.

A store lives in one folder and is append-only:

``data/date=YYYY-MM-DD/run=<token>/``
    The rows of one date as written by one write; every write uses a fresh
    run token, so it never touches files of another write.
``commits/``
    A log of what is visible: one row per date and step, with the action
    (``load``, ``reload``, ``expire`` or ``restore``) and the run whose rows of the
    date are visible from then on. A date is stored when its latest entry names a
    run; expired dates and dates reloaded without rows have none.

The log is what makes the store safe to rerun. Data is written first and the
log entry for its dates is appended afterwards in one small file, so a date
becomes visible all at once and the load mark (the greatest stored date)
never passes a date that was not fully written. A run stopped part-way leaves
at most uncommitted run folders, which no reader sees. Expiry and
replacement only append log entries; reads prune every partition that is not
visible, and superseded files are left for the storage's own lifecycle
rules, so a run never deletes or overwrites files. Until those rules remove
them, a store can be read as it was after any earlier step, and be brought back
to it by one more step.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from adrank import schemas
from adrank.sources.tables import empty, read_if_present, with_columns_of

LOAD = "load"
RELOAD = "reload"
EXPIRE = "expire"
RESTORE = "restore"

COMMIT_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("action", StringType()),
        StructField("date", DateType()),
        StructField("run", StringType()),
    ]
)

# Folder name of a date partition, as Spark writes it.
_DATE_DIR = re.compile(r"/date=(\d{4}-\d{2}-\d{2})/")


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


class ModelStore:
    """One model's stored rankings, e.g. the CTR top 20 per advertiser and day."""

    def __init__(self, spark: SparkSession, path: str, model: str, schema: StructType | None = None):
        """``schema`` replaces the columns of the model's rows; it must hold their ``date``."""
        if model not in schemas.MODEL_SCHEMAS:
            raise ValueError(f"unknown model {model!r}; expected one of {schemas.MODELS}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.model = model
        self.schema = schema or schemas.MODEL_SCHEMAS[model]
        # The visible run per date, read once from the log and then kept up to
        # date by this writer; a store has a single writer.
        self._state: dict[dt.date, str | None] | None = None
        self._seq: int | None = None
        self._buffer: list[tuple] | None = None

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def log_path(self) -> str:
        return f"{self.path}/commits"

    # Reading -----------------------------------------------------------------

    def log(self) -> DataFrame | None:
        """The commit log, or None when nothing was ever stored."""
        return read_if_present(self.spark, self.log_path, COMMIT_LOG)

    def _load_state(self) -> dict[dt.date, str | None]:
        if self._state is None:
            log = self.log()
            self._state, self._seq = {}, 0
            if log is not None:
                latest = log.groupBy("date").agg(
                    F.max_by("run", "seq").alias("run"), F.max("seq").alias("seq")
                )
                for row in latest.collect():
                    self._state[row.date] = row.run
                    self._seq = max(self._seq, row.seq)
        return self._state

    def refresh_state(self) -> None:
        """Forget the cached log state, e.g. after another writer changed the store."""
        self._state = self._seq = None

    def stored_dates(self) -> list[dt.date]:
        """Dates whose latest log entry names a run, ascending.

        The log holds a few entries per date, so this list is small and bounded
        by the number of dates ever loaded.
        """
        return sorted(self.visible_runs())

    def visible_runs(self) -> dict[dt.date, str]:
        """The run whose rows are visible for each stored date."""
        return {d: run for d, run in self._load_state().items() if run is not None}

    def last_step(self) -> int:
        """The number of the latest step in the log, 0 before the first."""
        self._load_state()
        return self._seq

    def runs_after(self, step: int) -> dict[dt.date, str]:
        """The run whose rows were visible for each stored date after an earlier step."""
        log = self.log()
        if log is None:
            return {}
        latest = log.where(F.col("seq") <= F.lit(step)).groupBy("date").agg(F.max_by("run", "seq").alias("run"))
        return {row.date: row.run for row in latest.collect() if row.run is not None}

    def rows(self, step: int | None = None) -> DataFrame:
        """The stored rows, now or as they were after an earlier step.

        Only the visible run's partition of each stored date is read.
        """
        visible = self.visible_runs() if step is None else self.runs_after(step)
        if not visible:
            return empty(self.spark, self.schema)
        data_schema = StructType([*self.schema.fields, StructField("run", StringType())])
        data = self.spark.read.schema(data_schema).parquet(self.data_path)
        # A predicate on partition columns only, so Spark prunes to these folders.
        wanted = F.lit(False)
        for d, run in visible.items():
            wanted = wanted | ((F.col("date") == F.lit(d)) & (F.col("run") == F.lit(run)))
        return data.where(wanted).select(*self.schema.fieldNames())

    def mark(self, floor: dt.date | str = schemas.FLOOR) -> dt.date:
        """The greatest stored date, or ``floor`` when the store is empty."""
        dates = self.stored_dates()
        return dates[-1] if dates else _as_date(floor)

    # Writing -----------------------------------------------------------------

    def _append_log(self, action: str, runs: dict[dt.date, str | None]) -> None:
        """Record one step: from now on each date shows the rows of its run, or none."""
        if not runs:
            return
        state = self._load_state()
        seq = self._seq + 1
        entries = [(seq, action, d, run) for d, run in sorted(runs.items())]
        if self._buffer is not None:
            self._buffer.extend(entries)
        else:
            self._write_log(entries)
        self._seq = seq
        state.update(runs)

    def _write_log(self, entries: list[tuple]) -> None:
        # One file per write, so everything in it becomes visible at once.
        self.spark.createDataFrame(entries, COMMIT_LOG).coalesce(1).write.mode("append").parquet(
            self.log_path
        )

    @contextmanager
    def batched_steps(self):
        """Record several steps and write them to the log as one file at the end.

        The steps become visible together, as one step would; if the block
        raises, none of them is recorded.
        """
        self._load_state()
        saved_state, saved_seq = dict(self._state), self._seq
        self._buffer = []
        try:
            yield self
            if self._buffer:
                self._write_log(self._buffer)
        except BaseException:
            self._state, self._seq = saved_state, saved_seq
            raise
        finally:
            self._buffer = None

    def write_data(self, rows: DataFrame) -> tuple[str, list[dt.date]]:
        """Write rows under a fresh run token; returns the token and the dates written.

        Nothing becomes visible until :meth:`commit`. The dates come from
        listing the run's own folders, so the rows are computed only once.
        """
        run = uuid.uuid4().hex
        (
            rows.select(*self.schema.fieldNames(), F.lit(run).alias("run"))
            .hint("rebalance", "date")
            .write.mode("append")
            .partitionBy("date", "run")
            .parquet(self.data_path)
        )
        try:
            written = (
                self.spark.read.option("basePath", self.data_path)
                .parquet(f"{self.data_path}/date=*/run={run}")
                .inputFiles()
            )
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            written = []  # no row, so no folder
        dates = sorted({dt.date.fromisoformat(m.group(1)) for f in written if (m := _DATE_DIR.search(f))})
        return run, dates

    def commit(self, run: str, dates: Iterable[dt.date]) -> None:
        """Make a run's fully written dates visible."""
        self._append_log(LOAD, dict.fromkeys(dates, run))

    def put(self, rows: DataFrame) -> list[dt.date]:
        """Write rows and make their dates visible; returns the dates written."""
        run, dates = self.write_data(rows)
        self.commit(run, dates)
        return dates

    def expire_through(self, cutoff: dt.date) -> list[dt.date]:
        """Remove stored dates on or before ``cutoff``; returns them."""
        expired = [d for d in self.stored_dates() if d <= cutoff]
        self._append_log(EXPIRE, dict.fromkeys(expired))
        return expired

    def replace_dates(self, dates: Iterable[dt.date], rows: DataFrame) -> None:
        """Replace the chosen dates whole with ``rows`` (restricted to those dates).

        A chosen date without rows ends with no stored rows.
        """
        dates = sorted({_as_date(d) for d in dates})
        if not dates:
            return
        run, written = self.write_data(rows.where(F.col("date").isin(dates)))
        self._append_log(RELOAD, {d: run if d in written else None for d in dates})

    def restore(self, step: int) -> list[dt.date]:
        """Bring the store back to what it held after an earlier step; returns the dates that change.

        Dates expired since then are back as they were stored, and dates loaded or
        reloaded since then are as before. Nothing is computed or copied. Restoring
        the same step again changes nothing.
        """
        before, now = self.runs_after(step), self.visible_runs()
        changed = {d: before.get(d) for d in before.keys() | now.keys() if before.get(d) != now.get(d)}
        self._append_log(RESTORE, changed)
        return sorted(changed)


def incremental_load(
    store: ModelStore,
    computed: DataFrame,
    as_of: dt.date | str,
    floor: dt.date | str = schemas.FLOOR,
    retention_days: int = schemas.RETENTION_DAYS,
) -> DataFrame:
    """Append the computed dates after the store's mark, up to yesterday, then expire.

    ``mark < date <= as_of - 1`` selects what is appended: missed days are
    caught up, today's rows wait, late events for stored dates change nothing
    and a rerun appends nothing. Dates on or before ``as_of - 1 - retention``
    are then expired, even when nothing was appended. A failed write raises
    before anything expires.
    """
    as_of = _as_date(as_of)
    yesterday = as_of - dt.timedelta(days=1)
    mark = store.mark(floor)
    new_rows = computed.where((F.col("date") > F.lit(mark)) & (F.col("date") <= F.lit(yesterday)))
    run, dates = store.write_data(new_rows)
    # The append and the expiry are recorded together, after the data is written.
    with store.batched_steps():
        store.commit(run, dates)
        store.expire_through(yesterday - dt.timedelta(days=retention_days))
    return store.rows()


def advance(
    store: ModelStore,
    run: str,
    written: Iterable[dt.date],
    as_of: dt.date | str,
    floor: dt.date | str = schemas.FLOOR,
    retention_days: int = schemas.RETENTION_DAYS,
) -> None:
    """One daily load from rows already written under ``run``, as log steps only.

    Equivalent to :func:`incremental_load` when ``run`` holds the computed
    rows of every date the load could select.
    """
    yesterday = _as_date(as_of) - dt.timedelta(days=1)
    mark = store.mark(floor)
    store.commit(run, [d for d in written if mark < d <= yesterday])
    store.expire_through(yesterday - dt.timedelta(days=retention_days))


def seed_store(store: ModelStore, snapshot: DataFrame) -> ModelStore:
    """Load a snapshot of stored rankings (e.g. a shipped table) into an empty store."""
    store.put(snapshot)
    return store


def stored_rows(top_ctr_rows: DataFrame, top_product_rows: DataFrame) -> DataFrame:
    """Both models as one table: ``model`` plus both models' columns, others null."""
    ctr = with_columns_of(top_ctr_rows.withColumn("model", F.lit(schemas.TOP_CTR)), schemas.STORED_ROWS)
    product = with_columns_of(
        top_product_rows.withColumn("model", F.lit(schemas.TOP_PRODUCT)), schemas.STORED_ROWS
    )
    return ctr.unionByName(product)
