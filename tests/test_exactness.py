"""Results that must not depend on list size, partitioning, lateness or odd text.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from adrank import schemas
from adrank.functions import parse_event_date
from adrank.operators import ActiveAdvertisers
from adrank.plans import ingest, models, synthetic
from adrank.sources.csv import read_csv, write_csv
from adrank.sources.tables import read_ads_views, read_advertiser_ids, read_product_views
from adrank.streaming.arrivals import read_hourly_counts, start_hourly_counts
from adrank.streaming.daily import close_of

COUNTED = [(models.top_ctr, read_ads_views), (models.top_product, read_product_views)]


@pytest.mark.parametrize(("rank", "reader"), COUNTED)
def test_rankings_are_the_same_for_a_large_allow_list(spark, sf001, rank, reader):
    rows, ids = reader(spark, sf001), read_advertiser_ids(spark, sf001)
    large = rank(rows, ActiveAdvertisers(ids, broadcast_limit=1))
    assert sorted(map(repr, large.collect())) == sorted(map(repr, rank(rows, ids).collect()))
    plan = large._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Window")  # the join stands above the cut


def test_csv_keeps_odd_text(spark, tmp_path):
    texts = ["", None, 'a "quoted" one', "back\\slash", "two\nlines", "comma, space ", "\\N"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    write_csv(rows, str(tmp_path / "out"))
    assert [r.text for r in read_csv(spark, str(tmp_path / "out"), rows.schema).orderBy("n").collect()] == texts


def test_hourly_counts_miss_no_late_row(spark, tmp_path):
    def day(d, h, m=10):
        return dt.datetime(2024, 5, d, h, m, 30, 5)

    for name, batches in {"ads": [[day(20, 8), day(20, 9)], [day(2, 1)]], "views": [[day(1, 5), day(1, 5, 59)], [day(1, 3)]]}.items():
        for batch in batches:
            spark.createDataFrame([(t,) for t in batch], "logged_at timestamp_ntz").coalesce(1).write.mode("append").parquet(
                str(tmp_path / name)
            )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        streams = [
            spark.readStream.schema("logged_at timestamp_ntz").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))
            for name in ("ads", "views")
        ]
        query = start_hourly_counts(*streams, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
        found = {(r.source, r.window_start): (r.window_end, r.rows) for r in read_hourly_counts(spark, str(tmp_path / "out")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sum(rows for _, rows in found.values()) == 6
    assert found["product_views", dt.datetime(2024, 5, 1, 5)] == (dt.datetime(2024, 5, 1, 6), 2)


def test_a_log_without_valid_rows_ingests_as_an_empty_table(spark, tmp_path):
    raw = spark.createDataFrame([("A", "p", "click", "n/a", None)], schemas.ADS_VIEWS)
    table = ingest.ingest_ads_views(spark, raw, str(tmp_path / "table"), str(tmp_path / "quarantine"))
    assert table.count() == 0 and table.columns == schemas.TYPED_ADS_VIEWS.fieldNames()


def test_advertisers_are_numbered_alike_for_any_partitioning(spark):
    ids = spark.range(500).selectExpr("concat('A', id) AS advertiser_id")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    found = []
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for n in ("3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append({tuple(r) for r in synthetic.number_advertisers(ids).collect()})
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found[0] == found[1] and {i for _, i in found[0]} == set(range(500))


def test_dates_at_the_ends_of_the_calendar(spark):
    rows = spark.createDataFrame([("0000-01-01",), ("0001-01-01",), ("9999-12-31",)], "d string")
    assert [r[0] for r in rows.select(parse_event_date("d")).collect()] == [None, dt.date.min, dt.date.max]
    assert close_of(dt.date.max) == dt.datetime.max
