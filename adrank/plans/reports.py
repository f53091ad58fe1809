"""Operational reports over the logs, the allow-list and the stores.

Every report is an aggregation. Where a report compares two inputs it labels
and unions them and aggregates once, instead of joining raw rows, and where it
needs the allow-list it aggregates the logs per advertiser first, so the
skewed advertiser key is never shuffled as raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions import parse_event_date, run_instant
from adrank.operators import ActiveAdvertisers, rank_within, usable_view_rows
from adrank.plans import models


def ingest_advertiser_ids(advertiser_ids: DataFrame) -> DataFrame:
    """Distinct non-null listed ids, compared exactly, with how often each is listed."""
    return (
        advertiser_ids.where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(F.count(F.lit(1)).alias("listed"))
    )


def _listed_flags(advertiser_ids: DataFrame, per_advertiser: DataFrame) -> DataFrame:
    """Join per-advertiser aggregates with a flag telling whether the id is listed."""
    active = ActiveAdvertisers(advertiser_ids)
    return active.listed(per_advertiser)


def data_quality_report(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame
) -> DataFrame:
    """Rows of each log by the first reason the rankings would leave them out, or ``ok``."""
    logs = models.labelled_logs(ads_views, product_views)
    # Aggregate to distinct (source, advertiser, product-null, date, type) shapes
    # first, so the allow-list join sees few rows even at full scale.
    shapes = logs.groupBy(
        "source",
        "advertiser_id",
        F.col("product_id").isNull().alias("null_product"),
        F.col("date").isNull().alias("null_date"),
        parse_event_date("date").isNull().alias("bad_date"),
        F.col("type").isNull().alias("null_type"),
        F.col("type").isin(schemas.CLICK, schemas.IMPRESSION).alias("known_type"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    flagged = _listed_flags(advertiser_ids, shapes)
    is_ads = F.col("source") == F.lit("ads_views")
    reason = (
        F.when(F.col("advertiser_id").isNull(), "null_advertiser")
        .when(F.col("null_product"), "null_product")
        .when(F.col("null_date"), "null_date")
        .when(F.col("bad_date"), "bad_date")
        .when(~F.col("listed"), "inactive")
        .when(is_ads & F.col("null_type"), "null_type")
        .when(is_ads & ~F.col("known_type"), "other_type")
        .otherwise("ok")
    )
    return flagged.groupBy("source", reason.alias("reason")).agg(F.sum("rows").cast("long").alias("rows"))


def late_arrivals(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Per log and event date: rows, rows logged after that date's daily run, worst delay."""
    logs = models.labelled_logs(ads_views, product_views).select(
        "source", parse_event_date("date").alias("date"), "logged_at"
    )
    logs = logs.where(F.col("date").isNotNull())
    run = run_instant("date")
    late = F.col("logged_at") >= run
    delay_hours = F.timestamp_diff("MICROSECOND", run, F.col("logged_at")) / F.lit(3_600_000_000.0)
    return logs.groupBy("source", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.max(F.when(late, delay_hours)).alias("max_delay_hours"),
    )


def inactive_advertiser_traffic(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame
) -> DataFrame:
    """Traffic the active filter drops, per unlisted advertiser id as logged."""
    logs = models.labelled_logs(ads_views, product_views).where(F.col("advertiser_id").isNotNull())
    is_ads = F.col("source") == F.lit("ads_views")
    date = parse_event_date("date")
    per_advertiser = logs.groupBy("advertiser_id").agg(
        F.count_if(is_ads).cast("long").alias("ad_events"),
        F.count_if(~is_ads).cast("long").alias("views"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    flagged = _listed_flags(advertiser_ids, per_advertiser)
    return flagged.where(~F.col("listed")).select(
        "advertiser_id", "ad_events", "views", "first_date", "last_date"
    )


def allowlist_audit(
    advertiser_ids: DataFrame, ads_views: DataFrame, product_views: DataFrame
) -> DataFrame:
    """Per distinct listed value: repeats, stray spaces, and exactly matching traffic."""
    listed = ingest_advertiser_ids(advertiser_ids)
    logs = models.labelled_logs(ads_views, product_views).where(F.col("advertiser_id").isNotNull())
    is_ads = F.col("source") == F.lit("ads_views")
    traffic = logs.groupBy("advertiser_id").agg(
        F.count_if(is_ads).cast("long").alias("ad_events"),
        F.count_if(~is_ads).cast("long").alias("views"),
    )
    joined = listed.join(traffic, "advertiser_id", "left")
    return joined.select(
        "advertiser_id",
        "listed",
        F.col("advertiser_id").rlike(r"^\s|\s$").alias("padded"),
        F.coalesce("ad_events", F.lit(0)).cast("long").alias("ad_events"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
    )


def _used_rows(ads_views: DataFrame, product_views: DataFrame, active: ActiveAdvertisers) -> DataFrame:
    """Both logs' rows with ids non-null and a valid date, active advertisers only."""
    logs = models.labelled_logs(ads_views, product_views).where(
        F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull()
    )
    logs = logs.withColumn("date", parse_event_date("date")).where(F.col("date").isNotNull())
    return active.keep_before_aggregate(logs.drop("logged_at"))


def product_funnel(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame
) -> DataFrame:
    """Views, impressions and clicks per active advertiser, product and date.

    The union of both logs is aggregated once: the full outer join of two
    count tables, without the join.
    """
    active = ActiveAdvertisers(advertiser_ids)
    rows = _used_rows(ads_views, product_views, active)
    is_ads = F.col("source") == F.lit("ads_views")
    counts = rows.groupBy(*schemas.PRODUCT_KEY).agg(
        F.count_if(~is_ads).cast("long").alias("views"),
        F.count_if(is_ads & (F.col("type") == schemas.IMPRESSION)).cast("long").alias("impressions"),
        F.count_if(is_ads & (F.col("type") == schemas.CLICK)).cast("long").alias("clicks"),
    )
    return active.keep_after_aggregate(counts)


def advertiser_daily_activity(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame
) -> DataFrame:
    """Per active advertiser and date: impressions, clicks, views and products touched.

    Counting per product first and then per advertiser-day replaces two
    distinct counts (which would expand every row) with two plain aggregates.
    """
    active = ActiveAdvertisers(advertiser_ids)
    rows = _used_rows(ads_views, product_views, active)
    is_ads = F.col("source") == F.lit("ads_views")
    per_product = rows.groupBy(*schemas.PRODUCT_KEY).agg(
        F.count_if(is_ads & (F.col("type") == schemas.IMPRESSION)).alias("impressions"),
        F.count_if(is_ads & (F.col("type") == schemas.CLICK)).alias("clicks"),
        F.count_if(is_ads).alias("ad_rows"),
        F.count_if(~is_ads).alias("views"),
    )
    per_product = active.keep_after_aggregate(per_product)
    return per_product.groupBy(*schemas.LIST_KEY).agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("views").cast("long").alias("views"),
        F.count_if(F.col("ad_rows") > 0).cast("long").alias("products_shown"),
        F.count_if(F.col("views") > 0).cast("long").alias("products_viewed"),
    )


def duplicate_event_report(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Per log and arrival day: rows, distinct rows and exact repeats.

    Rows are grouped by all their columns (nulls equal) and counted, then the
    groups are counted per day: map-side partial aggregation collapses the
    repeats before any shuffle.
    """
    logs = models.labelled_logs(ads_views, product_views)
    per_row = logs.groupBy(
        "source", F.to_date("logged_at").alias("logged_day"), *[c for c in logs.columns if c != "source"]
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("source", "logged_day").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def cut_tie_report(
    ads_views: DataFrame, advertiser_ids: DataFrame, k: int = schemas.TOP_K
) -> DataFrame:
    """Per (date, advertiser) with more than k candidates: how ties meet the cut.

    ``cut_ctr`` is the k-th candidate's CTR; ``tied`` counts candidates with
    that CTR (null equals null) and ``kept_tied`` those of them inside the list.

    No group is gathered in one task: the k-th value comes from the
    group-limited ranking (at most k rows per group cross the shuffle), and
    tie counts from an aggregate per (date, advertiser, CTR value), which
    collapses a large tie before anything is joined.
    """
    scored = models.daily_product_ctr(ads_views, advertiser_ids)
    per_value = scored.groupBy(*schemas.LIST_KEY, "ctr").agg(F.count(F.lit(1)).alias("n"))
    candidates = per_value.groupBy(*schemas.LIST_KEY).agg(F.sum("n").cast("long").alias("candidates"))
    top = rank_within(scored, schemas.LIST_KEY, models.ctr_order(), "position").where(
        F.col("position") <= F.lit(int(k))
    )
    cut = top.where(F.col("position") == F.lit(int(k))).select(*schemas.LIST_KEY, F.col("ctr").alias("cut_ctr"))
    groups = cut.join(candidates, list(schemas.LIST_KEY), "inner").where(F.col("candidates") > k)
    tied = groups.join(
        per_value.withColumnRenamed("ctr", "value"), list(schemas.LIST_KEY), "inner"
    ).where(F.col("value").eqNullSafe(F.col("cut_ctr")))
    kept = (
        top.join(cut, list(schemas.LIST_KEY), "inner")
        .where(F.col("ctr").eqNullSafe(F.col("cut_ctr")))
        .groupBy(*schemas.LIST_KEY)
        .agg(F.count(F.lit(1)).alias("kept_tied"))
    )
    return tied.join(kept, list(schemas.LIST_KEY), "inner").select(
        *schemas.LIST_KEY, "candidates", "cut_ctr", F.col("n").alias("tied"), "kept_tied"
    )


def daily_list_churn(top_ctr_rows: DataFrame, top_product_rows: DataFrame) -> DataFrame:
    """Per model, advertiser and stored date: products that entered, left or stayed.

    Only dates d whose store also holds d - 1 count. Each list row is labelled
    for its own date and, shifted by a day, as the previous list of d + 1;
    one aggregation then compares the two lists without a join.
    """
    rows = top_ctr_rows.select(
        F.lit(schemas.TOP_CTR).alias("model"), "advertiser_id", "date", "product_id"
    ).unionByName(
        top_product_rows.select(
            F.lit(schemas.TOP_PRODUCT).alias("model"), "advertiser_id", "date", "product_id"
        )
    )
    dates = rows.select("model", "date").distinct()
    comparable = dates.join(
        dates.select("model", F.date_add("date", 1).alias("date")), ["model", "date"], "inner"
    )
    both = rows.select("*", F.lit(True).alias("now"), F.lit(False).alias("before")).unionByName(
        rows.select(
            "model",
            "advertiser_id",
            F.date_add("date", 1).alias("date"),
            "product_id",
            F.lit(False).alias("now"),
            F.lit(True).alias("before"),
        )
    )
    both = both.join(F.broadcast(comparable), ["model", "date"], "left_semi")
    per_product = both.groupBy("model", "advertiser_id", "date", "product_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    return per_product.groupBy("model", "advertiser_id", "date").agg(
        F.count_if(F.col("now") & ~F.col("before")).cast("long").alias("entered"),
        F.count_if(F.col("before") & ~F.col("now")).cast("long").alias("left"),
        F.count_if(F.col("now") & F.col("before")).cast("long").alias("kept"),
    )


def store_model_drift(
    ads_views: DataFrame,
    product_views: DataFrame,
    advertiser_ids: DataFrame,
    top_ctr_rows: DataFrame,
    top_product_rows: DataFrame,
    k: int = schemas.TOP_K,
) -> DataFrame:
    """For stored dates, compare each stored list with what the logs give now."""
    active = ActiveAdvertisers(advertiser_ids)

    def on_dates(log: DataFrame, dates: DataFrame) -> DataFrame:
        # Only the stored dates are ranked: the store holds a handful of
        # dates, so their list is broadcast and filters the raw rows.
        keyed = log.withColumn("_day", parse_event_date("date"))
        return keyed.join(F.broadcast(dates.withColumnRenamed("date", "_day")), "_day", "left_semi").drop("_day")

    parts = []
    for model, stored, log in (
        (schemas.TOP_CTR, top_ctr_rows, ads_views),
        (schemas.TOP_PRODUCT, top_product_rows, product_views),
    ):
        stored = stored.select("date", "advertiser_id", "product_id")
        stored_dates = stored.select("date").distinct()
        ranked = models.top_ctr if model == schemas.TOP_CTR else models.top_product
        computed = ranked(on_dates(log, stored_dates), active, k).select("date", "advertiser_id", "product_id")
        parts.append(
            stored.select(F.lit(model).alias("model"), "*", F.lit(True).alias("stored"), F.lit(False).alias("computed"))
        )
        parts.append(
            computed.select(F.lit(model).alias("model"), "*", F.lit(False).alias("stored"), F.lit(True).alias("computed"))
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    per_product = rows.groupBy("model", "date", "advertiser_id", "product_id").agg(
        F.max("stored").alias("stored"), F.max("computed").alias("computed")
    )
    return per_product.groupBy("model", "date", "advertiser_id").agg(
        F.count_if(F.col("stored") & F.col("computed")).cast("long").alias("shared"),
        F.count_if(F.col("stored") & ~F.col("computed")).cast("long").alias("stored_only"),
        F.count_if(F.col("computed") & ~F.col("stored")).cast("long").alias("computed_only"),
    )


def approx_distinct_products(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct products viewed and shown per active advertiser and date.

    HyperLogLog sketches (2^14 buckets, about 0.8% relative standard error)
    merge map-side, so a hot advertiser-day costs one small sketch per task.
    Small groups stay in the sketch's exact list mode, so a handful of
    products is counted exactly rather than within a bucket collision, and a
    log without rows for the day gives 0.
    """
    active = ActiveAdvertisers(advertiser_ids)
    rows = _used_rows(ads_views, product_views, active)
    is_ads = F.col("source") == F.lit("ads_views")
    sketches = rows.groupBy(*schemas.LIST_KEY).agg(
        F.hll_sketch_agg(F.when(~is_ads, F.col("product_id")), lg_config_k).alias("viewed"),
        F.hll_sketch_agg(F.when(is_ads, F.col("product_id")), lg_config_k).alias("shown"),
    )
    sketches = active.keep_after_aggregate(sketches)
    return sketches.select(
        *schemas.LIST_KEY,
        F.round(F.hll_sketch_estimate("viewed")).cast("double").alias("viewed_estimate"),
        F.round(F.hll_sketch_estimate("shown")).cast("double").alias("shown_estimate"),
    )


def approx_top_product(
    product_views: DataFrame,
    advertiser_ids: DataFrame,
    k: int = schemas.TOP_K,
    max_items_tracked: int = 10_000,
) -> DataFrame:
    """Most viewed products per active advertiser and date from a frequent-items sketch.

    Each group keeps a bounded sketch (``max_items_tracked`` counters) that
    merges map-side, so memory per group does not grow with its traffic. The
    sketch's count error is at most about 3.5 / ``max_items_tracked`` of the
    group's rows (0.035% by default), and a group with fewer distinct
    products than counters is counted exactly.
    """
    active = ActiveAdvertisers(advertiser_ids)
    rows = active.keep_before_aggregate(
        usable_view_rows(product_views.select("advertiser_id", "product_id", "date"))
    )
    sketches = rows.groupBy(*schemas.LIST_KEY).agg(
        F.expr(f"approx_top_k(product_id, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    sketches = active.keep_after_aggregate(sketches)
    return sketches.select(*schemas.LIST_KEY, F.explode("top").alias("item")).select(
        *schemas.LIST_KEY,
        F.col("item.item").alias("product_id"),
        F.col("item.count").cast("long").alias("count_estimate"),
    )
