"""Sketch-based reports against brute force, generators, ingest and exports."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from adrank import jobs, schemas
from adrank.plans import exports, ingest, reports, synthetic
from adrank.sources.csv import HeaderMismatch, read_csv, write_csv
from adrank.sources.tables import read_advertiser_ids, read_ads_views, read_product_views, read_stored_model


def _folder(spark) -> str:
    return tempfile.mkdtemp(prefix="io-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))


def test_approx_top_product_within_bounds(spark, sf001):
    e = 0.001
    approx = jobs.approx_top_product(spark, sf001).toPandas()
    exact = jobs.daily_product_view_counts(spark, sf001).toPandas()
    totals = exact.groupby(["date", "advertiser_id"])["count"].sum()
    for (date, adv), group in exact.groupby(["date", "advertiser_id"]):
        n = totals[(date, adv)]
        counts = dict(zip(group.product_id, group["count"]))
        ordered = sorted(counts.values(), reverse=True)
        c20 = ordered[min(19, len(ordered) - 1)]
        got = approx[(approx.date == date) & (approx.advertiser_id == adv)]
        assert len(got) == min(20, len(counts))
        for product, estimate in zip(got.product_id, got.count_estimate):
            assert abs(estimate - counts[product]) <= e * n
            assert counts[product] >= c20 - 2 * e * n
        must = {p for p, c in counts.items() if c > c20 + 2 * e * n}
        assert must <= set(got.product_id)


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = jobs.approx_distinct_products(spark, sf001).toPandas().set_index(["date", "advertiser_id"])
    funnel = jobs.product_funnel(spark, sf001)
    # Exact distinct counts, including products only seen in ads with odd or null types.
    logs = reports._used_rows(
        read_ads_views(spark, sf001),
        read_product_views(spark, sf001),
        reports.ActiveAdvertisers(read_advertiser_ids(spark, sf001)),
    )
    exact = (
        logs.groupBy("date", "advertiser_id")
        .agg(
            F.count_distinct(F.when(F.col("source") == "product_views", F.col("product_id"))).alias("viewed"),
            F.count_distinct(F.when(F.col("source") == "ads_views", F.col("product_id"))).alias("shown"),
        )
        .toPandas()
        .set_index(["date", "advertiser_id"])
    )
    assert set(exact.index) == set(approx.index)
    assert funnel.count() > 0
    for key, row in exact.iterrows():
        for exact_col, approx_col in (("viewed", "viewed_estimate"), ("shown", "shown_estimate")):
            truth, estimate = row[exact_col], approx.loc[key, approx_col]
            assert abs(estimate - truth) <= 0.05 * truth


def test_catalog_is_distinct_and_partition_independent(spark):
    advertisers = spark.createDataFrame([(f"ADV{i:02d}",) for i in range(7)], schemas.ADVERTISER_IDS)
    one = synthetic.generate_catalog(advertisers.coalesce(1), seed=9, size=500)
    many = synthetic.generate_catalog(advertisers.repartition(5), seed=9, size=500)
    rows = one.collect()
    assert len(rows) == 7 * 500
    assert len({(r.advertiser_id, r.product_id) for r in rows}) == 7 * 500
    assert all(len(r.product_id) == 6 and r.product_id.isalnum() and r.product_id == r.product_id.lower() for r in rows)
    assert sorted(rows) == sorted(many.collect())


def test_generated_logs_are_partition_independent(spark):
    advertisers = spark.createDataFrame([(f"ADV{i:02d}",) for i in range(5)], schemas.ADVERTISER_IDS)
    a = synthetic.generate_ads_views(spark, advertisers, 5000, seed=3, partitions=1)
    b = synthetic.generate_ads_views(spark, advertisers.repartition(3), 5000, seed=3, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    catalog = {(r.advertiser_id, r.product_id) for r in synthetic.generate_catalog(advertisers, seed=3).collect()}
    rows = a.collect()
    assert {(r.advertiser_id, r.product_id) for r in rows} <= catalog
    clicks = sum(r.type == "click" for r in rows)
    assert 10 <= clicks <= 100


def test_ingest_splits_every_row(spark, odd):
    folder = _folder(spark)
    raw = read_ads_views(spark, odd)
    valid = ingest.ingest_ads_views(spark, raw, f"{folder}/t", f"{folder}/q").collect()
    quarantined = spark.read.parquet(f"{folder}/q")
    assert len(valid) + quarantined.count() == raw.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    again = ingest.ingest_ads_views(spark, raw, f"{folder}/t", f"{folder}/q").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, valid))


def test_csv_round_trip_keeps_ids_and_infinity(spark, sf001):
    folder = _folder(spark)
    ctr = read_stored_model(spark, sf001, schemas.TOP_CTR)
    extra = spark.createDataFrame(
        [(dt.date(2024, 5, 3), "A", "004711", 1, 0, float("inf")), (dt.date(2024, 5, 3), "A", "12e345", 0, 2, 0.0)],
        schemas.TOP_CTR_ROWS,
    )
    rows = ctr.unionByName(extra)
    product = read_stored_model(spark, sf001, schemas.TOP_PRODUCT)
    back = exports.export_models_csv(spark, rows, product, folder)
    assert back.where("model = 'top_ctr'").drop("model", "count").exceptAll(rows).count() == 0
    assert rows.exceptAll(back.where("model = 'top_ctr'").drop("model", "count")).count() == 0
    assert back.where("model = 'top_product'").count() == product.count()


def test_csv_header_is_checked(spark):
    folder = _folder(spark)
    df = spark.createDataFrame([("A", "p1")], "advertiser_id string, item string")
    write_csv(df, f"{folder}/bad")
    with pytest.raises(HeaderMismatch):
        read_csv(spark, f"{folder}/bad", schemas.ADVERTISER_IDS)


def test_json_records(spark, sf001):
    folder = _folder(spark)
    product = read_stored_model(spark, sf001, schemas.TOP_PRODUCT).limit(50)
    # A made-up row with a quote in the id, to check JSON escaping.
    extra = spark.createDataFrame([(dt.date(2024, 5, 3), 'A"B', "004711", 4)], schemas.TOP_PRODUCT_ROWS)
    records = exports.export_json_records(spark, product.unionByName(extra), f"{folder}/json").collect()
    parsed = [json.loads(r.record) for r in records]
    assert all(list(p) == ["date", "advertiser_id", "product_id", "count"] for p in parsed)
    assert all(", " not in r.record and ": " not in r.record for r in records)
    special = [p for p in parsed if p["product_id"] == "004711"]
    assert special == [{"date": "2024-05-03", "advertiser_id": 'A"B', "product_id": "004711", "count": 4}]
    assert '"count":4}' in [r.record for r in records if "004711" in r.record][0]
