"""Ingested logs: replaced and thinned out as a whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adrank import schemas
from adrank.plans import refresh
from adrank.plans.snapshots import IngestedLog
from adrank.plans.store import ModelStore


def view(product: str | None, date: str | None, arrived: int | None, advertiser: str = "A") -> tuple:
    return advertiser, product, date, arrived and dt.datetime(2024, 5, arrived, 12)


def view_log(spark, path) -> IngestedLog:
    return IngestedLog(spark, str(path), schemas.PRODUCT_VIEWS, schemas.TYPED_PRODUCT_VIEWS)


def contents(log: IngestedLog) -> tuple[list, list]:
    valid = sorted((str(r.date), r.product_id) for r in log.rows().collect())
    return valid, sorted((r.reason, str(r.date)) for r in log.quarantined().collect())


def test_a_corrected_log_leaves_nothing_of_the_one_before(spark, tmp_path):
    log = view_log(spark, tmp_path / "log")
    assert contents(log) == ([], [])
    first = [view("p", "2024-05-01", 1), view("q", "2024-5-2", 2), view(None, "2024-05-01", 1), view("p", "n/a", 1)]
    log.replace(spark.createDataFrame(first, schemas.PRODUCT_VIEWS))
    assert contents(log) == ([("2024-05-01", "p"), ("2024-05-02", "q")], [("bad_date", "n/a"), ("null_product", "2024-05-01")])
    before = log.rows()
    log.replace(spark.createDataFrame([view("r", "2024-05-02", 2), view("r", None, 2)], schemas.PRODUCT_VIEWS))
    assert contents(log) == ([("2024-05-02", "r")], [("null_date", "None")])
    assert before.count() == 2  # a reader that started before keeps what it saw
    log.replace(spark.createDataFrame([], schemas.PRODUCT_VIEWS))
    assert contents(log) == ([], [])


def test_only_partitions_with_unwanted_rows_are_written_again(spark, tmp_path):
    log = view_log(spark, tmp_path / "log")
    rows = [view("p", "2024-05-01", 1), view("q", "2024-05-01", 3), view("p", "2024-05-02", None), view("p", "2024-05-03", 3)]
    log.replace(spark.createDataFrame([*rows, view(None, "x", 3), view(None, "y", 4)], schemas.PRODUCT_VIEWS))
    _, runs = log._visible()
    log.remove(F.to_date("logged_at") == F.lit("2024-05-03").cast("date"))
    assert contents(log) == ([("2024-05-01", "p"), ("2024-05-02", "p")], [("null_product", "y")])
    step, after = log._visible()
    assert {key for key in after if after[key] == runs[key]} == {("rows", "2024-05-02")}
    log.remove(F.lit(False))
    assert log._visible() == (step, after)


def test_a_withdrawn_delivery_changes_only_the_dates_it_touched(spark, tmp_path):
    ads = IngestedLog(spark, str(tmp_path / "ads"), schemas.ADS_VIEWS, schemas.TYPED_ADS_VIEWS)
    ads.replace(spark.createDataFrame([], schemas.ADS_VIEWS))
    rows = [
        view("p", "2024-05-01", 1), view("q", "2024-05-01", 4),  # ranked again without q
        view("p", "2024-05-02", 4),  # nothing remains of this date
        view("p", "2024-05-03", 4, "unlisted"), view("p", "2024-05-03", 3),  # no ranking used the withdrawn row
        view("p", "2024-05-04", 4),  # not stored
    ]
    views = view_log(spark, tmp_path / "views").replace(spark.createDataFrame(rows, schemas.PRODUCT_VIEWS))
    listed = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    both = [ModelStore(spark, str(tmp_path / model), model) for model in schemas.MODELS]
    stored = [(dt.date(2024, 5, day), "A", "old", 9) for day in (1, 2, 3)]
    both[1].put(spark.createDataFrame(stored, schemas.TOP_PRODUCT_ROWS))
    for _ in range(2):  # the second run changes nothing
        got = refresh.withdraw_delivery(ads, views, listed, *both, "2024-05-04").collect()
        assert sorted((r.date.day, r.product_id, r["count"]) for r in got) == [(1, "p", 1), (3, "old", 9)]
        assert both[1].last_step() == 2 and views.rows().count() == 2
