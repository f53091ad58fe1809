"""Store history, hidden partitions and loads from ingested logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrank import jobs, schemas
from adrank.operators import event_date
from adrank.plans import audit, ingest
from adrank.plans.store import ModelStore, incremental_load
from adrank.sources.tables import read_ads_views
from tests.helpers import assert_same_rows

D = dt.date


def _rows(spark, *dates: dt.date):
    """A made-up ranking with one product a day."""
    return spark.createDataFrame([(d, "A", "p1", 1) for d in dates], schemas.TOP_PRODUCT_ROWS)


def test_history_and_hidden_partitions(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path), schemas.TOP_PRODUCT)
    assert audit.history(store).count() == 0
    store.put(_rows(spark, D(2024, 5, 1), D(2024, 5, 2)))
    store.replace_dates([D(2024, 5, 2), D(2024, 5, 4)], _rows(spark, D(2024, 5, 2)))
    incremental_load(store, _rows(spark, D(2024, 5, 9)), D(2024, 5, 10), retention_days=8)
    store.write_data(_rows(spark, D(2024, 5, 10)))  # stopped before its commit

    steps = sorted(tuple(r) for r in audit.history(store).select("step", "action", "date", "rows").collect())
    assert steps == [
        (1, "load", D(2024, 5, 1), 1),
        (1, "load", D(2024, 5, 2), 1),
        (2, "reload", D(2024, 5, 2), 1),
        (2, "reload", D(2024, 5, 4), 0),
        (3, "load", D(2024, 5, 9), 1),
        (4, "expire", D(2024, 5, 1), 0),
    ]
    hidden = audit.hidden_partitions(store).collect()
    assert sorted((r.date, r.step, r.reason) for r in hidden) == [
        (D(2024, 5, 1), 1, "expired"),
        (D(2024, 5, 2), 1, "superseded"),
        (D(2024, 5, 10), None, "uncommitted"),
    ]
    files = store.rows().select(F.input_file_name().alias("file")).collect()
    read = {"/" + r.file.removeprefix("file:").lstrip("/").rsplit("/", 1)[0] for r in files}
    listed = {r.path for r in hidden}
    written = {str(p.parent) for p in (tmp_path / "data").rglob("*.parquet")}
    assert read | listed == written and not read & listed


@pytest.mark.parametrize("as_of", ["2024-05-06", "2024-05-10"])
def test_ingested_logs_load_the_same_rows(spark, data_root, as_of):
    folder = f"{data_root}/sf0.001"
    got = jobs.refresh_from_ingested_logs(spark, folder, as_of).toPandas()
    assert_same_rows(got, jobs.daily_refresh(spark, folder, as_of).toPandas())
    assert len(got)


def test_filters_on_ingested_logs_read_only_wanted_dates(spark, odd, tmp_path):
    table = ingest.ingest_ads_views(spark, read_ads_views(spark, odd), str(tmp_path / "t"), str(tmp_path / "q"))
    plan = table.where(event_date(table) > D(2024, 5, 20))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "PushedFilters: []" in plan
