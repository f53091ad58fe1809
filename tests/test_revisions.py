"""Ranking revisions: deliveries folded in parts, and what their changes add up to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adrank import jobs, schemas
from adrank.plans.revisions import DeliveredCounts
from adrank.session import run_folder
from adrank.sources.tables import read_logs
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("model", schemas.MODELS)
def test_deliveries_in_parts_give_the_same_changes(spark, data_root, model):
    folder = f"{data_root}/sf0.001"
    logs = read_logs(spark, folder)
    log = logs.ads_views if model == schemas.TOP_CTR else logs.product_views
    counts = DeliveredCounts(spark, run_folder(spark, "revisions"), model)
    first = log.where(F.to_date("logged_at") <= "2024-05-12")
    parts = counts.fold(first, logs.advertiser_ids).toPandas()
    assert counts.fold(first, logs.advertiser_ids).count() == 0
    changes = counts.fold(log, logs.advertiser_ids).toPandas()
    assert len(parts) and len(changes) and changes["delivered"].min() > parts["delivered"].max()

    whole = jobs.ranking_revisions(spark, folder).where(F.col("model") == model).toPandas()
    in_order = whole.sort_values("delivered", kind="stable")
    lists = {}
    for row in in_order.itertuples():
        key = (row.date, row.advertiser_id, row.product_id)
        assert (key in lists) == (row.change != "added")
        if row.change == "removed":
            del lists[key]
        else:
            lists[key] = row
    expected = getattr(jobs, model)(spark, folder).toPandas()
    columns = list(expected.columns)
    got = in_order.loc[[row.Index for row in lists.values()], columns]
    assert_same_rows(got.astype(expected.dtypes), expected)
    late = whole[whole["delivered"] > parts["delivered"].max()]
    assert_same_rows(changes, late)


def test_a_list_is_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr("adrank.plans.revisions.ROWS_PER_TASK", 1)
    days = {"p": (1, 3), "q": (2, 2), "r": (3,)}
    rows = [("a", product, "2024-05-01", f"2024-05-0{day} 09:00:00") for product, own in days.items() for day in own]
    log = spark.createDataFrame(rows, "advertiser_id string, product_id string, date string, logged_at string")
    log = log.withColumn("logged_at", F.col("logged_at").cast("timestamp_ntz"))
    counts = DeliveredCounts(spark, run_folder(spark, "revisions"), schemas.TOP_PRODUCT)
    changes = counts.fold(log, log.select("advertiser_id"), k=2).collect()
    assert sorted((r.delivered.day, r.product_id, r.change, r["count"]) for r in changes) == [
        (1, "p", "added", 1),
        (2, "q", "added", 2),
        (3, "p", "changed", 2),
    ]
