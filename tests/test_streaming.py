"""Streaming jobs on a few hand-made rows arriving as two files.

All ids and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from adrank import schemas
from adrank.operators import ActiveAdvertisers
from adrank.streaming.arrivals import read_hourly_counts, start_hourly_counts
from adrank.streaming.daily import DailyRanking
from adrank.streaming.ingest import start_filter_active, start_late_rows

T = dt.datetime


def _folder(spark) -> str:
    return tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))


FIRST = [
    ("A", "p1", "impression", "2024-05-01", T(2024, 5, 1, 9, 15)),
    ("A", "p1", "click", "2024-05-01", T(2024, 5, 1, 9, 40)),
    ("A", "p2", "impression", "2024-5-1", T(2024, 5, 1, 10, 5)),
    ("B", "p9", "click", "2024-05-01", T(2024, 5, 2, 8, 0)),
]
SECOND = [
    ("A", "p3", "click", "2024-05-01", T(2024, 5, 2, 16, 0)),  # late: at the run instant
    ("A", "p1", "impression", "2024-05-02", T(2024, 5, 2, 18, 0)),  # on time for 05-02
    ("A", "p2", "impression", "bad", T(2024, 5, 3, 17, 30)),  # moves progress past 05-03 16:00
]


def _stream(spark, folder: str):
    for name, rows in (("a", FIRST), ("b", SECOND)):
        spark.createDataFrame(rows, schemas.ADS_VIEWS).coalesce(1).write.parquet(f"{folder}/in/{name}")
    return (
        spark.readStream.schema(schemas.ADS_VIEWS)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(f"{folder}/in")
    )


def _drain(query) -> None:
    query.processAllAvailable()
    query.stop()


def test_late_rows_and_hourly_counts(spark):
    folder = _folder(spark)
    ads = _stream(spark, folder)
    spark.createDataFrame([], schemas.PRODUCT_VIEWS).write.parquet(f"{folder}/views")
    views = spark.readStream.schema(schemas.PRODUCT_VIEWS).parquet(f"{folder}/views")
    _drain(start_late_rows(ads, views, f"{folder}/late", f"{folder}/cp-late"))
    late = spark.read.parquet(f"{folder}/late").collect()
    assert [(r.product_id, r.date) for r in late] == [("p3", dt.date(2024, 5, 1))]

    ads = _stream(spark, _folder(spark))
    _drain(start_hourly_counts(ads, views, f"{folder}/hours", f"{folder}/cp-hours"))
    hours = {r.window_start: r.rows for r in read_hourly_counts(spark, f"{folder}/hours").collect()}
    expected = {}
    for *_, logged_at in FIRST + SECOND:
        hour = logged_at.replace(minute=0)
        expected[hour] = expected.get(hour, 0) + 1
    assert hours == expected


def test_daily_ranking_emits_closed_dates_once(spark):
    folder = _folder(spark)
    listed = spark.createDataFrame([("A",), ("B",)], schemas.ADVERTISER_IDS)
    ranking = DailyRanking(spark, schemas.TOP_CTR, listed, f"{folder}/state")
    _drain(ranking.start(_stream(spark, folder), f"{folder}/cp"))
    got = sorted((r.date, r.advertiser_id, r.product_id, r.click, r.impression) for r in ranking.output().collect())
    assert got == [
        (dt.date(2024, 5, 1), "A", "p1", 1, 1),
        (dt.date(2024, 5, 1), "A", "p2", 0, 1),
        (dt.date(2024, 5, 1), "B", "p9", 1, 0),
        (dt.date(2024, 5, 2), "A", "p1", 0, 1),
    ]
    assert [r.product_id for r in ranking.late().collect()] == ["p3"]


def _click(product: str, date: str, logged_at: dt.datetime) -> tuple:
    return ("A", product, "click", date, logged_at)


@pytest.mark.parametrize("limit", [1, 100])
def test_daily_ranking_keeps_rows_delivered_after_the_close(spark, limit):
    listed = spark.createDataFrame([("A",), ("B",)], schemas.ADVERTISER_IDS)
    closed = []
    ranking = DailyRanking(
        spark,
        schemas.TOP_CTR,
        ActiveAdvertisers(listed, broadcast_limit=limit),
        _folder(spark),
        on_close=lambda rows, dates: closed.extend(dates),
    )
    batches = [
        [_click("p1", "2024-05-01", T(2024, 5, 1, 9)), _click("p8", "9999-12-31", T(2024, 5, 1, 9))],
        [_click("p2", "2024-05-02", T(2024, 5, 2, 17)), ("X", "p7", "click", "2024-05-01", T(2024, 5, 2, 17))],
        [_click("p3", "2024-05-01", T(2024, 5, 1, 10)), _click("p4", "2024-05-01", T(2024, 5, 3, 15))],
    ]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, schemas.ADS_VIEWS)
        ranking.process(batch, number)
        ranking.process(batch, number)  # as after a restart
    assert closed == [dt.date(2024, 5, 1)]
    assert [r.product_id for r in ranking.output().collect()] == ["p1"]
    assert [r.product_id for r in ranking.after_close().collect()] == ["p3"]
    assert [r.product_id for r in ranking.late().collect()] == ["p4"]


@pytest.mark.parametrize("limit", [1, 100])
def test_filter_active_stream(spark, limit):
    folder = _folder(spark)
    listed = ActiveAdvertisers(spark.createDataFrame([("A",), ("C",)], schemas.ADVERTISER_IDS), broadcast_limit=limit)
    _drain(start_filter_active(_stream(spark, folder), listed, f"{folder}/out", f"{folder}/cp"))
    got = spark.read.parquet(f"{folder}/out").select(*schemas.ADS_VIEWS.fieldNames()).collect()
    assert sorted(map(tuple, got)) == sorted(r for r in FIRST + SECOND if r[0] == "A")


def test_daily_ranking_parses_dates_once(spark, monkeypatch):
    listed = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    ranking, kinds = DailyRanking(spark, schemas.TOP_CTR, listed, _folder(spark)), []
    usable = ranking._usable
    monkeypatch.setattr(ranking, "_usable", lambda batch: kinds.append(batch.schema["date"].dataType.typeName()) or usable(batch))
    ranking.process(spark.createDataFrame([_click("p1", "2024-5-1", T(2024, 5, 1, 9))], schemas.ADS_VIEWS), 0)
    assert kinds == ["date"]


def test_daily_ranking_writes_few_files(spark):
    folder, shuffles = _folder(spark), spark.conf.get("spark.sql.shuffle.partitions")
    listed = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    rows = [_click(f"p{n}", "2024-05-01", T(2024, 5, 1, 9)) for n in range(200)] + [_click("p1", "2024-05-03", T(2024, 5, 3, 17))]
    loaded = []
    ranking = DailyRanking(spark, schemas.TOP_CTR, listed, folder, on_close=lambda ranked, dates: loaded.append((ranked.count(), dates)))
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        ranking.process(spark.createDataFrame(rows, schemas.ADS_VIEWS), 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert loaded == [(20, [dt.date(2024, 5, 1)])]
    assert len(list(Path(folder, "counts", "date=2024-05-01").rglob("*.parquet"))) == 1
