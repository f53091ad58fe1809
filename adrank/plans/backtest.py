"""How well the rankings foresee the next day.

A list is judged by its advertiser's clicks and views one day later, and by how many
of them fell on listed products. Traffic is counted per product before it meets the
lists, so no event is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import ActiveAdvertisers
from adrank.plans import models
from adrank.sources.tables import LogTables


def next_day(logs: LogTables, k: int = schemas.TOP_K) -> DataFrame:
    """One row per list of either model: its length, and the next day's clicks and views in all and on the list.

    Lists of dates that no log follows with a usable row are left out.
    """
    active = ActiveAdvertisers(logs.advertiser_ids)
    counted = models.daily_product_ctr(logs.ads_views, active).select(
        *schemas.PRODUCT_KEY, F.col("click").alias("clicks"), F.lit(0).cast("long").alias("views")
    )
    viewed = models.product_view_counts(logs.product_views, active).select(
        *schemas.PRODUCT_KEY, F.lit(0).cast("long"), F.col("count")
    )
    traffic = counted.union(viewed).withColumn("date", F.date_sub("date", 1))
    sums = [F.sum(name).alias(name) for name in ("clicks", "views")]
    lists = models.top_ctr(logs.ads_views, active, k).select(F.lit(schemas.TOP_CTR).alias("model"), *schemas.PRODUCT_KEY)
    lists = lists.union(
        models.top_product(logs.product_views, active, k).select(F.lit(schemas.TOP_PRODUCT), *schemas.PRODUCT_KEY)
    )
    hits = traffic.groupBy(*schemas.PRODUCT_KEY).agg(*sums)
    judged = (
        lists.join(hits, list(schemas.PRODUCT_KEY), "left")
        .groupBy("model", *schemas.LIST_KEY)
        .agg(F.count(F.lit(1)).alias("listed"), F.sum("clicks").alias("listed_clicks"), F.sum("views").alias("listed_views"))
    )
    totals = traffic.groupBy(*schemas.LIST_KEY).agg(*sums)
    followed = judged.join(traffic.select("date").distinct(), "date", "left_semi")
    numbers = ("listed", "clicks", "listed_clicks", "views", "listed_views")
    return followed.join(totals, list(schemas.LIST_KEY), "left").select(
        "model", *schemas.LIST_KEY, *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers]
    )
