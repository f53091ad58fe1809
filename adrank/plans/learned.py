"""Click rates learned from all past days.

A product seen a few times says little about its rate, so its clicks are mixed with
those that its advertiser's rate leads one to expect, and the advertiser's with the
overall rate. How much the expected rates count is learned as well: the strength is
chosen that best predicts every past event from all the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import ActiveAdvertisers, usable_ad_rows
from adrank.operators.ranges import rank_across
from adrank.session import ensure_checkpoint_dir

# Events that an expected rate may count as much as.
STRENGTHS = [2.0**k for k in range(21)]


def _mixed(clicks: Column, events: Column, expected: Column, strength: float) -> Column:
    return (clicks + strength * expected) / (events + strength)


def _best_strength(counts: DataFrame, expected_by_click: Column, expected_by_other: Column) -> float:
    """The strength with the least log loss when each event is predicted from the others.

    ``counts`` has ``clicks`` and ``events``; the expected rates leave out one click or one other event.
    """
    clicks, others = F.col("clicks"), F.col("events") - F.col("clicks")

    def gain(strength: float) -> Column:
        hit = F.ln(_mixed(clicks - 1, F.col("events") - 1, expected_by_click, strength))
        miss = F.ln(1 - _mixed(clicks, F.col("events") - 1, expected_by_other, strength))
        return F.sum(F.when(clicks > 0, clicks * hit).otherwise(0) + F.when(others > 0, others * miss).otherwise(0))

    gains = counts.agg(*[gain(strength).alias(str(k)) for k, strength in enumerate(STRENGTHS)]).first()
    return max(zip(STRENGTHS, gains), key=lambda pair: -float("inf") if pair[1] is None else pair[1])[0]


def click_rates(ads_views: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers, through: dt.date | str) -> DataFrame:
    """Every active product seen up to ``through``, with its expected ``click_rate`` and its ``position``.

    Products are numbered per advertiser, highest rate first. Later rows have no influence.
    """
    active = ActiveAdvertisers.of(advertiser_ids)
    rows = usable_ad_rows(ads_views).where(F.col("type").isin(schemas.CLICK, schemas.IMPRESSION))
    past = active.keep_before_aggregate(rows.where(F.col("date") <= F.lit(through).cast("date")))
    counts = past.groupBy("advertiser_id", "product_id").agg(
        F.count_if(F.col("type") == schemas.CLICK).alias("clicks"), F.count(F.lit(1)).alias("events")
    )
    ensure_checkpoint_dir(ads_views.sparkSession)
    products = active.keep_after_aggregate(counts).checkpoint()
    totals = [F.sum(name).alias(name) for name in ("clicks", "events")]
    advertisers = products.groupBy("advertiser_id").agg(*totals)
    everything = advertisers.agg(*totals).first()
    # Half a click and half an impression more keep the rate within 0 and 1.
    overall = F.lit(((everything["clicks"] or 0) + 0.5) / ((everything["events"] or 0) + 1))

    strength = _best_strength(advertisers, overall, overall)
    whole = advertisers.withColumnsRenamed({"clicks": "all_clicks", "events": "all_events"})
    joined = products.join(whole, "advertiser_id")
    others = F.col("all_events") - 1
    own = _best_strength(
        joined,
        _mixed(F.col("all_clicks") - 1, others, overall, strength),
        _mixed(F.col("all_clicks"), others, overall, strength),
    )
    expected = _mixed(F.col("all_clicks"), F.col("all_events"), overall, strength)
    rated = joined.select("advertiser_id", "product_id", _mixed(F.col("clicks"), F.col("events"), expected, own).alias("click_rate"))
    return rank_across(rated, ["advertiser_id"], [F.desc("click_rate"), F.col("product_id")], "position")
