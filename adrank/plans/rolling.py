"""Rankings over several days, so that ties decide fewer places than in one-day lists.

A date's list counts the rows of the ``days`` days up to it, the rate being that of
the summed clicks and impressions. Logs are counted per day once. The counts are
then dealt by product, and each goes to the dates whose window holds its day without
another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions import ctr
from adrank.operators import ActiveAdvertisers, top_k_per_group
from adrank.plans import models
from adrank.plans.store import stored_rows
from adrank.sources.tables import LogTables


def window_totals(daily: DataFrame, counts: list[str], days: int) -> DataFrame:
    """Daily ``counts`` per product summed over the ``days`` days up to every date that ``daily`` holds."""
    ends = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    spread = daily.repartition("advertiser_id", "product_id").select("*", ends).withColumn("date", F.date_add("date", F.col("later")))
    totals = spread.groupBy("advertiser_id", "product_id", "date").agg(*[F.sum(name).alias(name) for name in counts])
    return totals.join(daily.select("date").distinct(), "date", "left_semi")


def rolling_rankings(logs: LogTables, days: int = 7, k: int = schemas.TOP_K) -> DataFrame:
    """Both models' lists of every date over the ``days`` days up to it, as one table."""
    if days < 1:
        raise ValueError(f"a window needs at least one day, not {days}")
    active = ActiveAdvertisers(logs.advertiser_ids)
    clicks = window_totals(models.daily_product_ctr(logs.ads_views, active), ["click", "impression"], days)
    clicks = clicks.withColumn("ctr", ctr("click", "impression"))
    views = window_totals(models.product_view_counts(logs.product_views, active), ["count"], days)
    return stored_rows(
        top_k_per_group(clicks, schemas.LIST_KEY, models.ctr_order(), k),
        top_k_per_group(views, schemas.LIST_KEY, models.count_order(), k),
    )
