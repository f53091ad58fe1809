"""The two daily rankings and the counts behind them.

``top_ctr``: per date and active advertiser, the k products with the highest
click-through rate. ``top_product``: per date and active advertiser, the k
most viewed products. Both rank every date in the logs.

Plan shape: scan (only the needed columns) -> usable rows -> allow-list
filter -> partial aggregate -> shuffle on (date, advertiser, product) ->
final aggregate -> partial top-k -> shuffle on (date, advertiser) -> final
top-k. Two shuffles, both carrying aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions import ctr
from adrank.session import run_together
from adrank.operators import (
    ActiveAdvertisers,
    top_k_per_group,
    usable_ad_rows,
    usable_view_rows,
)
from adrank.operators.ranges import rank_across

# Best-first orders; ties always go to the smaller product id in byte order.
def ctr_order() -> tuple:
    """CTR descending (+Infinity first, null last), then product id."""
    return (F.col("ctr").desc_nulls_last(), F.col("product_id").asc())


def count_order() -> tuple:
    """Views descending, then product id."""
    return (F.col("count").desc(), F.col("product_id").asc())


class _AlreadyFiltered:
    """Stands in for the allow-list when the logs were filtered beforehand."""

    def keep(self, events: DataFrame) -> DataFrame:
        return events

    keep_before_aggregate = keep_after_aggregate = keep


def _active(advertisers: DataFrame | ActiveAdvertisers | None):
    """The allow-list filter; ``None`` means the logs hold only listed advertisers."""
    if advertisers is None:
        return _AlreadyFiltered()
    return ActiveAdvertisers.of(advertisers)


def _scored_products(ads_views: DataFrame, active: ActiveAdvertisers) -> DataFrame:
    """Clicks, impressions and CTR per product; with a large allow-list, of all advertisers."""
    rows = active.keep_before_aggregate(usable_ad_rows(ads_views.select("advertiser_id", "product_id", "type", "date")))
    counts = rows.groupBy(*schemas.PRODUCT_KEY).agg(
        F.count_if(F.col("type") == F.lit(schemas.CLICK)).cast("long").alias("click"),
        F.count_if(F.col("type") == F.lit(schemas.IMPRESSION)).cast("long").alias("impression"),
    )
    return counts.withColumn("ctr", ctr("click", "impression"))


def daily_product_ctr(ads_views: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers | None) -> DataFrame:
    """Clicks, impressions and CTR per (date, advertiser, product), before any cut.

    Types are matched exactly: ``Click`` or ``impression `` count as neither,
    but such a row still makes its product a candidate (with zero counts).
    """
    active = _active(advertiser_ids)
    return active.keep_after_aggregate(_scored_products(ads_views, active))


def top_ctr(
    ads_views: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers | None, k: int = schemas.TOP_K
) -> DataFrame:
    """The k products with the highest CTR per date and active advertiser.

    A large allow-list is joined after the cut, which sees k rows per advertiser
    and date and leaves the window free to spread an advertiser's dates.
    """
    active = _active(advertiser_ids)
    top = top_k_per_group(_scored_products(ads_views, active), schemas.LIST_KEY, ctr_order(), k)
    return active.keep_after_aggregate(top).select(
        *schemas.TOP_CTR_ROWS.fieldNames()
    )


def _viewed_products(product_views: DataFrame, active: ActiveAdvertisers) -> DataFrame:
    """Views per product; with a large allow-list, of all advertisers."""
    rows = active.keep_before_aggregate(usable_view_rows(product_views.select("advertiser_id", "product_id", "date")))
    return rows.groupBy(*schemas.PRODUCT_KEY).agg(F.count(F.lit(1)).alias("count"))


def product_view_counts(product_views: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers | None) -> DataFrame:
    """Views per (date, advertiser, product) of active advertisers."""
    active = _active(advertiser_ids)
    return active.keep_after_aggregate(_viewed_products(product_views, active))


def daily_product_view_counts(
    product_views: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers | None
) -> DataFrame:
    """View counts of every product, ranked within each (date, advertiser).

    Lists aren't cut here, so many tasks share the ranking of a large advertiser's day.
    """
    counts = product_view_counts(product_views, advertiser_ids)
    ranked = rank_across(counts, schemas.LIST_KEY, count_order(), "position")
    return ranked.select(*schemas.PRODUCT_KEY, "count", "position")


def top_product(
    product_views: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers | None, k: int = schemas.TOP_K
) -> DataFrame:
    """The k most viewed products per date and active advertiser, cut before a large allow-list is joined."""
    active = _active(advertiser_ids)
    top = top_k_per_group(_viewed_products(product_views, active), schemas.LIST_KEY, count_order(), k)
    return active.keep_after_aggregate(top).select(
        *schemas.TOP_PRODUCT_ROWS.fieldNames()
    )


def event_type_counts(ads_views: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers | None) -> DataFrame:
    """Active advertisers' ad events per date, product and type as logged."""
    active = _active(advertiser_ids)
    rows = active.keep_before_aggregate(usable_ad_rows(ads_views.select("advertiser_id", "product_id", "type", "date")))
    counts = rows.groupBy(*schemas.PRODUCT_KEY, "type").agg(F.count(F.lit(1)).alias("count"))
    return active.keep_after_aggregate(counts).select(*schemas.PRODUCT_KEY, "type", "count")


def event_type_pivot(type_counts: DataFrame) -> DataFrame:
    """Turn per-type counts into ``click`` and ``impression`` columns, 0 when absent.

    Listing the pivot values keeps the output columns fixed whatever types
    the log holds, and avoids the extra job Spark runs to find them.
    """
    pivoted = (
        type_counts.groupBy(*schemas.PRODUCT_KEY)
        .pivot("type", [schemas.CLICK, schemas.IMPRESSION])
        .agg(F.sum("count"))
    )
    return pivoted.select(
        *schemas.PRODUCT_KEY,
        *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t) for t in (schemas.CLICK, schemas.IMPRESSION)],
    )


def sorted_view_counts(counts: DataFrame) -> DataFrame:
    """View counts sorted by date, advertiser, then views descending and product id."""
    return counts.orderBy("date", "advertiser_id", F.col("count").desc(), "product_id")


def filter_active(
    ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers | None
) -> tuple[DataFrame, DataFrame]:
    """Both logs restricted to listed advertisers; nothing else is checked here.

    Rows with a null product, a null type or bad date text pass unchanged.
    """
    active = _active(advertiser_ids)
    return active.keep(ads_views), active.keep(product_views)


def labelled_logs(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Both logs as one table with a ``source`` column; views have a null type."""
    ads = ads_views.select(
        F.lit("ads_views").alias("source"), "advertiser_id", "product_id", "type", "date", "logged_at"
    )
    views = product_views.select(
        F.lit("product_views").alias("source"),
        "advertiser_id",
        "product_id",
        F.lit(None).cast("string").alias("type"),
        "date",
        "logged_at",
    )
    return ads.unionByName(views)


def write_filtered_logs(ads_views: DataFrame, product_views: DataFrame, folder: str) -> None:
    """Store the filtered logs as ``filtered_ads_views`` and ``filtered_product_views``."""
    run_together(
        lambda: ads_views.write.mode("overwrite").parquet(f"{folder}/filtered_ads_views"),
        lambda: product_views.write.mode("overwrite").parquet(f"{folder}/filtered_product_views"),
    )
