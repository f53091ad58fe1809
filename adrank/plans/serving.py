"""Read queries over the stored rankings.

Each query is one plan over the stores: the latest date is an uncorrelated
scalar subquery (a partition filter on a date-partitioned store), the
advertiser is a bound literal, and no query collects rows to the driver.
Queries for one advertiser have an ``_all`` form that answers every
advertiser in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions import days_before, overlap_share_text
from adrank.operators import rank_within


def model_score(model: str) -> str:
    """The score column of a model; unknown model names are an error."""
    if model not in schemas.MODEL_SCORES:
        raise ValueError(f"unknown model {model!r}; expected one of {schemas.MODELS}")
    return schemas.MODEL_SCORES[model]


def require_rows(result: DataFrame, what: str) -> DataFrame:
    """Raise ``LookupError`` when ``result`` is empty; otherwise return it.

    An opt-in check for callers that report an empty answer as not found
    (an unknown advertiser, no history, no overlap). It reads at most one row.
    """
    if result.isEmpty():
        raise LookupError(f"{what}: not found")
    return result


def latest_snapshot(table: DataFrame) -> DataFrame:
    """Rows on the table's greatest date, taken over all advertisers."""
    return table.where(F.col("date") == table.select(F.max("date")).scalar())


def recommendations_all(table: DataFrame, model: str) -> DataFrame:
    """Every advertiser's products on the latest date, numbered best first."""
    score = model_score(model)
    order = (F.col(score).desc_nulls_last(), F.col("product_id").asc())
    ranked = rank_within(latest_snapshot(table), ["advertiser_id"], order, "position")
    return ranked.select("advertiser_id", "product_id", "position")


def recommendations(table: DataFrame, model: str, advertiser: str) -> DataFrame:
    """One advertiser's products on the table's latest date, best first.

    An advertiser without a row on that date (even with older rows) gets no
    rows: the caller reports it as not found.
    """
    score = model_score(model)
    latest = latest_snapshot(table).where(F.col("advertiser_id") == F.lit(advertiser))
    order = (F.col(score).desc_nulls_last(), F.col("product_id").asc())
    ranked = rank_within(latest, ["advertiser_id"], order, "position")
    return ranked.select("product_id", "position").orderBy("position")


def _labelled(top_ctr_rows: DataFrame, top_product_rows: DataFrame) -> DataFrame:
    ctr = top_ctr_rows.select(F.lit(schemas.TOP_CTR).alias("model"), "advertiser_id", "date", "product_id")
    product = top_product_rows.select(
        F.lit(schemas.TOP_PRODUCT).alias("model"), "advertiser_id", "date", "product_id"
    )
    return ctr.unionByName(product)


def history_all(
    top_ctr_rows: DataFrame,
    top_product_rows: DataFrame,
    as_of: dt.date | str | None = None,
    lookback_days: int = schemas.LOOKBACK_DAYS,
) -> DataFrame:
    """Both models' lists of the ``lookback_days`` days before ``as_of``, per advertiser.

    The window is ``as_of - lookback_days`` through ``as_of - 1``, both ends
    included, and is pushed into each store's scan before the union.
    """
    window = F.col("date").between(days_before(as_of, lookback_days), days_before(as_of, 1))
    rows = _labelled(top_ctr_rows.where(window), top_product_rows.where(window))
    return rows.select("advertiser_id", "model", "date", "product_id").distinct()


def history(
    top_ctr_rows: DataFrame,
    top_product_rows: DataFrame,
    advertiser: str,
    as_of: dt.date | str | None = None,
    lookback_days: int = schemas.LOOKBACK_DAYS,
) -> DataFrame:
    """One advertiser's recent lists from both models; empty means not found."""
    mine = F.col("advertiser_id") == F.lit(advertiser)
    rows = history_all(top_ctr_rows.where(mine), top_product_rows.where(mine), as_of, lookback_days)
    return rows.select("model", "date", "product_id")


def model_overlap_products(top_ctr_rows: DataFrame, top_product_rows: DataFrame) -> DataFrame:
    """Products both rankings list for the same advertiser and date, with both scores."""
    product = top_product_rows.select(*schemas.PRODUCT_KEY, "count")
    return top_ctr_rows.join(product, list(schemas.PRODUCT_KEY), "inner").select(
        *schemas.PRODUCT_KEY, "click", "impression", "ctr", "count"
    )


def model_overlap_stats(
    top_ctr_rows: DataFrame,
    top_product_rows: DataFrame,
    denominator: int = schemas.OVERLAP_DENOMINATOR,
) -> DataFrame:
    """Share of shared products per advertiser and date, over a fixed list length.

    Pairs with no shared product are absent; the share is text with two
    decimals, e.g. ``0.15`` for 3 of 20, even when both lists are shorter.
    """
    shared = (
        top_ctr_rows.select(*schemas.PRODUCT_KEY)
        .join(top_product_rows.select(*schemas.PRODUCT_KEY), list(schemas.PRODUCT_KEY), "inner")
        .groupBy("advertiser_id", "date")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return shared.select(
        "advertiser_id", "date", overlap_share_text("shared", denominator).alias("coincidence_pctg")
    ).orderBy("advertiser_id", "date")


def store_status(top_ctr_rows: DataFrame, top_product_rows: DataFrame) -> DataFrame:
    """Per model: latest stored date, and how many dates, rows and advertisers it holds.

    A global aggregate always yields one row, so an empty store still reports
    (with a null latest date and zero counts).
    """

    def summary(rows: DataFrame, model: str) -> DataFrame:
        return rows.agg(
            F.lit(model).alias("model"),
            F.max("date").alias("latest_date"),
            F.count_distinct("date").alias("dates"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("advertiser_id").alias("advertisers"),
        )

    return summary(top_ctr_rows, schemas.TOP_CTR).unionByName(
        summary(top_product_rows, schemas.TOP_PRODUCT)
    )


def advertiser_exists(
    advertiser_ids: DataFrame, top_ctr_rows: DataFrame, top_product_rows: DataFrame
) -> DataFrame:
    """Per listed advertiser: can each model serve it on that model's latest date?"""
    listed = advertiser_ids.where(F.col("advertiser_id").isNotNull()).select("advertiser_id").distinct()

    def served(rows: DataFrame, column: str) -> DataFrame:
        return latest_snapshot(rows).select("advertiser_id").distinct().withColumn(column, F.lit(True))

    joined = listed.join(served(top_ctr_rows, "in_top_ctr"), "advertiser_id", "left").join(
        served(top_product_rows, "in_top_product"), "advertiser_id", "left"
    )
    return joined.select(
        "advertiser_id",
        F.coalesce("in_top_ctr", F.lit(False)).alias("in_top_ctr"),
        F.coalesce("in_top_product", F.lit(False)).alias("in_top_product"),
    )
