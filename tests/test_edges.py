"""Edge cases of the models and the read queries on small hand-made rows.

All ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from adrank import jobs, schemas
from adrank.operators import ActiveAdvertisers
from adrank.plans import models, serving
from adrank.plans.store import stored_rows
from tests.helpers import assert_same_rows

D9 = dt.date(2024, 5, 9)
D8 = dt.date(2024, 5, 8)


def _ads(spark):
    rows = (
        [("A", "p1", "impression", "2024-05-09")] * 4
        + [("A", "p1", "click", "2024-05-09")]
        + [("A", "p2", "click", "2024-5-9")]
        + [("A", "p3", "impression", "2024-05-09")] * 2
        + [("A", "p4", "impression", "2024-05-09")]
        + [("A", None, "click", "2024-05-09"), ("A", "p5", None, "2024-05-09")]
        + [("A", "p6", "Click", "2024-05-09"), ("A", "p7", "impression ", "2024-05-32")]
        + [("B", "001234", "impression", "2024-05-08")]
        + [("B", "001234", "click", "2024-05-08")] * 2
        + [("Z", "p1", "click", "2024-05-09"), ("a", "p1", "click", "2024-05-09")]
    )
    stamped = [(*r, dt.datetime(2024, 5, 9, 12)) for r in rows]
    return spark.createDataFrame(stamped, schemas.ADS_VIEWS)


def _views(spark):
    rows = (
        [("A", "p1", "2024-05-09")] * 3
        + [("A", "p3", "2024-05-09")] * 2
        + [("A", "p4", "2024-05-09")] * 2
        + [("A", "p9", "2024-05-09")] * 2
        + [("B", "p7", "2024-05-08")]
        + [("Z", "p1", "2024-05-09")] * 5
    )
    stamped = [(*r, dt.datetime(2024, 5, 9, 12)) for r in rows]
    return spark.createDataFrame(stamped, schemas.PRODUCT_VIEWS)


def _listed(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], schemas.ADVERTISER_IDS)


def test_top_ctr_edges(spark):
    got = models.top_ctr(_ads(spark), _listed(spark, "A", "B"), k=3).collect()
    by_group = {}
    for r in got:
        by_group.setdefault((r.date, r.advertiser_id), []).append((r.product_id, r.click, r.impression, r.ctr))
    assert sorted(by_group[(D9, "A")], key=lambda t: t[0]) == [
        ("p1", 1, 4, 0.25),
        ("p2", 1, 0, float("inf")),
        ("p3", 0, 2, 0.0),
    ]
    assert by_group[(D8, "B")] == [("001234", 2, 1, 2.0)]
    assert len(by_group) == 2


def test_other_type_keeps_candidate_with_null_ctr(spark):
    got = models.daily_product_ctr(_ads(spark), _listed(spark, "A")).where("product_id = 'p6'").collect()
    assert [(r.click, r.impression, r.ctr) for r in got] == [(0, 0, None)]


def test_null_ctr_ranks_last(spark):
    got = models.top_ctr(_ads(spark), _listed(spark, "A"), k=20).where("advertiser_id = 'A'").collect()
    ranked = sorted(got, key=lambda r: (r.ctr is None, -(r.ctr if r.ctr is not None else 0), r.product_id))
    assert ranked[-1].product_id == "p6"
    assert {r.product_id for r in got} == {"p1", "p2", "p3", "p4", "p6"}


def test_top_product_ties_by_product_id(spark):
    got = models.top_product(_views(spark), _listed(spark, "A", "B"), k=3).collect()
    a = sorted((r.product_id, r["count"]) for r in got if r.advertiser_id == "A")
    assert a == [("p1", 3), ("p3", 2), ("p4", 2)]
    assert [(r.product_id, r["count"]) for r in got if r.advertiser_id == "B"] == [("p7", 1)]


def test_repeated_listing_counts_once(spark):
    once = models.top_ctr(_ads(spark), _listed(spark, "A", "B"), k=3)
    twice = models.top_ctr(_ads(spark), _listed(spark, "A", "A", "B", None), k=3)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_large_allow_list_path_gives_same_rows(spark):
    small = models.top_ctr(_ads(spark), ActiveAdvertisers(_listed(spark, "A", "B")), k=3)
    large = models.top_ctr(_ads(spark), ActiveAdvertisers(_listed(spark, "A", "B"), broadcast_limit=1), k=3)
    assert sorted(small.collect()) == sorted(large.collect())
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "LeftSemi" not in plan


def test_plan_uses_broadcast_and_group_limit(spark):
    plan = models.top_ctr(_ads(spark), _listed(spark, "A", "B"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def _stores(spark):
    ctr = models.top_ctr(_ads(spark), _listed(spark, "A", "B"), k=3)
    product = models.top_product(_views(spark), _listed(spark, "A", "B"), k=3)
    return ctr, product


def test_recommendations_order_and_not_found(spark):
    ctr, _ = _stores(spark)
    got = [(r.product_id, r.position) for r in serving.recommendations(ctr, "top_ctr", "A").collect()]
    assert got == [("p2", 1), ("p1", 2), ("p3", 3)]
    assert serving.recommendations(ctr, "top_ctr", "B").count() == 0
    assert serving.recommendations(ctr, "top_ctr", "A ").count() == 0


def test_unknown_model_is_an_error(spark):
    ctr, _ = _stores(spark)
    with pytest.raises(ValueError):
        serving.recommendations(ctr, "top_clicks", "A")


def test_history_window_and_labels(spark):
    ctr, product = _stores(spark)
    got = sorted(tuple(r) for r in serving.history(ctr, product, "B", as_of="2024-05-10").collect())
    assert got == [("top_ctr", D8, "001234"), ("top_product", D8, "p7")]
    assert serving.history(ctr, product, "B", as_of="2024-05-17").count() == 0
    assert serving.history(ctr, product, "B", as_of="2024-05-16").count() == 2


def test_overlap_stats_fixed_denominator(spark):
    ctr, product = _stores(spark)
    got = [tuple(r) for r in serving.model_overlap_stats(ctr, product).collect()]
    assert got == [("A", D9, "0.10")]


def test_overlap_text_rounding(spark):
    df = spark.createDataFrame([(n,) for n in (1, 3, 20, 7, 13)], "n long")
    from adrank.functions import overlap_share_text

    got = [r[0] for r in df.select(overlap_share_text("n", 20)).collect()]
    assert got == ["0.05", "0.15", "1.00", "0.35", "0.65"]
    odd = spark.createDataFrame([(1,)], "n long").select(overlap_share_text("n", 8)).first()[0]
    assert odd == "0.13"


def test_store_status_reports_empty_store(spark):
    ctr, _ = _stores(spark)
    empty = spark.createDataFrame([], schemas.TOP_PRODUCT_ROWS)
    got = {r.model: r for r in serving.store_status(ctr, empty).collect()}
    assert got["top_product"].latest_date is None and got["top_product"].rows == 0
    assert got["top_ctr"].rows == 4


def test_date_parsing_rules(spark):
    from adrank.functions import parse_event_date

    cases = {
        "2024-05-07": dt.date(2024, 5, 7),
        "2024-5-7": dt.date(2024, 5, 7),
        "2024-05-32": None,
        "2024-02-30": None,
        "2024/05/07": None,
        "n/a": None,
        "": None,
        " 2024-05-07": None,
        "2024-05-07 ": None,
        "20240515": None,
        "2024-005-07": None,
        "2024-02-29": dt.date(2024, 2, 29),
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.p for r in df.select("d", parse_event_date("d").alias("p")).collect()}
    assert got == cases


def test_event_type_pivot_fills_zero(spark):
    counts = models.event_type_counts(_ads(spark), _listed(spark, "A", "B"))
    pivoted = {r.product_id: (r.click, r.impression) for r in models.event_type_pivot(counts).collect()}
    assert pivoted["p1"] == (1, 4) and pivoted["p2"] == (1, 0) and pivoted["p6"] == (0, 0)


def test_sorted_view_counts(spark):
    counts = models.product_view_counts(_views(spark), _listed(spark, "A", "B"))
    got = [(r.advertiser_id, r.product_id) for r in models.sorted_view_counts(counts).collect()]
    assert got == [("B", "p7"), ("A", "p1"), ("A", "p3"), ("A", "p4"), ("A", "p9")]


def test_require_rows(spark):
    ctr, _ = _stores(spark)
    assert serving.require_rows(serving.recommendations(ctr, "top_ctr", "A"), "A").count() == 3
    with pytest.raises(LookupError):
        serving.require_rows(serving.recommendations(ctr, "top_ctr", "B"), "B")


def test_format_date(spark):
    from adrank.functions import format_date

    df = spark.createDataFrame([(D8,)], "d date")
    assert df.select(format_date("d")).first()[0] == "2024-05-08"


def test_generate_advertisers(spark):
    from adrank.plans import synthetic

    rows = synthetic.generate_advertisers(spark, seed=4, active=20, inactive=5).collect()
    assert len(rows) == 25 and sum(r.active for r in rows) == 20
    assert all(len(r.advertiser_id) == 20 and r.advertiser_id.isalnum() and r.advertiser_id == r.advertiser_id.upper() for r in rows)


def test_hot_advertisers_split_off_above_the_broadcast_bound(spark, odd):
    from adrank.sources.tables import read_advertiser_ids, read_ads_views

    ads, listed = read_ads_views(spark, odd), read_advertiser_ids(spark, odd)
    small = ActiveAdvertisers(listed).keep(ads)
    large = ActiveAdvertisers(listed, broadcast_limit=1, hot_share=0.05).keep(ads)
    assert sorted(map(repr, small.collect())) == sorted(map(repr, large.collect()))
    assert small.count() > 0


def test_tables_must_name_their_declared_columns(spark):
    import tempfile

    from adrank.sources.tables import MissingColumns, read_table

    folder = tempfile.mkdtemp(prefix="cols-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))
    # A made-up allow-list whose column is misnamed.
    spark.createDataFrame([("A",)], "advertiser string").write.parquet(f"{folder}/ids")
    with pytest.raises(MissingColumns):
        read_table(spark, f"{folder}/ids", schemas.ADVERTISER_IDS)


def test_query_binds_values_as_parameters(spark):
    from adrank.sources.tables import query

    ctr, _ = _stores(spark)
    text = "SELECT product_id FROM {t} WHERE advertiser_id = :advertiser ORDER BY ctr DESC NULLS LAST, product_id"
    got = [r.product_id for r in query(spark, text, {"advertiser": "A"}, t=ctr).collect()]
    assert got == ["p2", "p1", "p3"]
    # A made-up value that would break the query if it were spliced into the text.
    assert query(spark, text, {"advertiser": "A' OR '1'='1"}, t=ctr).count() == 0


def test_one_day_windows_are_the_daily_rankings(spark, odd):
    got = jobs.weekly_rankings(spark, odd, days=1).toPandas()
    assert_same_rows(got, stored_rows(jobs.top_ctr(spark, odd), jobs.top_product(spark, odd)).toPandas())
