"""Synthetic advertising data at any size, generated in parallel.

Every random draw is a hash of (seed, field name, row id), so the output does
not depend on how rows are partitioned and any task can generate any slice.
Product ids come from an affine bijection modulo 36^6 rendered in base 36,
so they are distinct within an advertiser's catalogue without any lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.operators import ActiveAdvertisers
from adrank.operators.ranges import running_totals
from adrank.plans import models
from adrank.sources.tables import LogTables

ID_SPACE = 36**6  # six characters from a-z and 0-9
# Multiplier of the id bijection; coprime with 36 (odd and not a multiple of 3).
ID_STEP = 1_299_709
# Probability of a click among ad events: impressions to clicks 99 to 1.
CLICK_SHARE = 0.01
# Most values to draw from that every task gets whole.
FEW_VALUES = 100_000


def draw(seed: int | str, field: str, *keys: Column) -> Column:
    """A uniform non-negative 63-bit integer for (seed, field, keys)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), *keys)) % F.lit(2**62)


def product_id(seed: int, advertiser: Column, index: Column) -> Column:
    """The ``index``-th product id of an advertiser's catalogue."""
    offset = draw(seed, "catalog", advertiser) % F.lit(ID_SPACE)
    value = (index.cast("long") * F.lit(ID_STEP) + offset) % F.lit(ID_SPACE)
    return F.lpad(F.lower(F.conv(value.cast("string"), 10, 36)), 6, "0")


ADVERTISER_ID_LENGTH = 20  # upper-case letters and digits


def generate_advertisers(spark: SparkSession, seed: int = 4, active: int = 20, inactive: int = 5) -> DataFrame:
    """Advertiser ids with an ``active`` flag; the allow-list is the active ones.

    Each id is 20 upper-case base-36 characters from two independent 64-bit
    draws, so ids do not depend on partitioning; repeats are vanishingly
    unlikely (36^20 values) and are removed by the distinct anyway.
    """
    ids = spark.range(0, active + inactive)
    halves = [
        F.lpad(F.upper(F.conv((draw(seed, part, F.col("id")) % F.lit(36**10)).cast("string"), 10, 36)), 10, "0")
        for part in ("advertiser_id_high", "advertiser_id_low")
    ]
    return ids.select(
        F.concat(*halves).alias("advertiser_id"), (F.col("id") < F.lit(active)).alias("active")
    ).dropDuplicates(["advertiser_id"])


def generate_catalog(advertisers: DataFrame, seed: int = 4, size: int = 100) -> DataFrame:
    """``size`` distinct product ids per distinct advertiser."""
    if not 0 < size <= ID_SPACE:
        raise ValueError(f"catalogue size must be in 1..{ID_SPACE}")
    distinct = advertisers.where(F.col("advertiser_id").isNotNull()).select("advertiser_id").distinct()
    indexed = distinct.select("advertiser_id", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("i"))
    return indexed.select("advertiser_id", product_id(seed, F.col("advertiser_id"), F.col("i")).alias("product_id"))


def number_advertisers(advertisers: DataFrame) -> DataFrame:
    """Distinct advertisers numbered 0..n-1 without gathering them in one task.

    An id's number is its rank, however many partitions there are.
    """
    distinct = advertisers.where(F.col("advertiser_id").isNotNull()).select("advertiser_id").distinct()
    return running_totals(distinct, ["advertiser_id"], F.lit(1), "adv_index")


def _events(
    spark: SparkSession,
    advertisers: DataFrame,
    rows: int,
    seed: int,
    catalog_size: int,
    first_date: dt.date,
    days: int,
    partitions: int | None,
    log: str,
) -> DataFrame:
    """Rows of one log; draws are salted with the log's name, ids use the catalogue seed."""
    salt = f"{seed}/{log}"
    numbered = number_advertisers(advertisers)
    n = numbered.select(F.count(F.lit(1))).scalar()
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    events = ids.withColumn("adv_index", draw(salt, "advertiser", F.col("id")) % n)
    # The numbered list is broadcast only when small; otherwise this is a
    # shuffle join on a uniformly drawn index, which has no hot key.
    events = events.join(numbered, "adv_index")
    product_index = draw(salt, "product", F.col("id")) % F.lit(catalog_size)
    day = draw(salt, "date", F.col("id")) % F.lit(days)
    date = F.date_add(F.lit(first_date), day.cast("int"))
    second = draw(salt, "second", F.col("id")) % F.lit(86_400)
    logged_at = date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second.cast("decimal(18,6)"))
    return events.select(
        "id",
        "advertiser_id",
        product_id(seed, F.col("advertiser_id"), product_index).alias("product_id"),
        F.date_format(date, "yyyy-MM-dd").alias("date"),
        logged_at.alias("logged_at"),
    )


def generate_product_views(
    spark: SparkSession,
    advertisers: DataFrame,
    rows: int,
    seed: int = 4,
    catalog_size: int = 100,
    first_date: dt.date = dt.date(2024, 5, 1),
    days: int = 30,
    partitions: int | None = None,
) -> DataFrame:
    """A product-view log: uniform over advertiser, own product and date."""
    events = _events(spark, advertisers, rows, seed, catalog_size, first_date, days, partitions, "views")
    return events.select("advertiser_id", "product_id", "date", "logged_at")


def generate_ads_views(
    spark: SparkSession,
    advertisers: DataFrame,
    rows: int,
    seed: int = 4,
    catalog_size: int = 100,
    first_date: dt.date = dt.date(2024, 5, 1),
    days: int = 30,
    click_share: float = CLICK_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """An ad-event log drawn like the view log, with clicks at ``click_share``."""
    events = _events(spark, advertisers, rows, seed, catalog_size, first_date, days, partitions, "ads")
    is_click = (draw(f"{seed}/ads", "type", F.col("id")) % F.lit(1_000_000)) < F.lit(int(click_share * 1_000_000))
    return events.select(
        "advertiser_id",
        "product_id",
        F.when(is_click, "click").otherwise("impression").alias("type"),
        "date",
        "logged_at",
    )


def _drawn(events: DataFrame, salt: str, counts: DataFrame) -> DataFrame:
    """Events with the other columns of ``counts``, each drawn by its share of ``count``.

    All counts are laid end to end and every event picks a point of that line. The line is
    cut into stretches as long as an average count, so a stretch meets two counts on
    average, and a value that takes a third of the line is no hot key.
    """
    names = [name for name in counts.columns if name != "count"]
    line = running_totals(counts, names, F.col("count"), "_at").withColumn("_end", F.expr("_at + count"))
    values, total = line.agg(F.count(F.lit(1)), F.max("_end")).first()
    width = max(1, (total or 1) // max(values, 1))
    stretches = F.expr(f"sequence(_at div {width}, (_end - 1) div {width})")
    line = line.select(*names, "_at", "_end", F.explode(stretches).alias("_stretch"))
    line = F.broadcast(line) if values <= FEW_VALUES else line.hint("shuffle_hash")
    picked = events.withColumn("_point", draw(salt, ",".join(names), F.col("id")) % F.lit(total or 1))
    picked = picked.withColumn("_stretch", F.expr(f"_point div {width}"))
    return picked.join(line, "_stretch").where("_at <= _point and _point < _end").select(*events.columns, *names)


def generate_lifelike_logs(spark: SparkSession, logs: LogTables, factor: int = 2, seed: int = 4) -> DataFrame:
    """Both logs at ``factor`` times their usable rows, as skewed as they are.

    Advertiser, product and type of an event are drawn together by how often active
    advertisers have them in the log, its date independently by the dates' shares. The
    same seed gives the same rows however the work is split.
    """
    active = ActiveAdvertisers(logs.advertiser_ids)
    made = []
    for source, counts in (
        ("ads_views", models.event_type_counts(logs.ads_views, active)),
        ("product_views", models.product_view_counts(logs.product_views, active)),
    ):
        counts = counts.persist()
        own = [name for name in ("advertiser_id", "product_id", "type") if name in counts.columns]
        shares = [counts.groupBy(*names).agg(F.sum("count").alias("count")) for names in (["date"], own)]
        total = counts.agg(F.sum("count")).first()[0] or 0
        events = spark.range(0, factor * total)
        for share in shares:
            events = _drawn(events, f"{seed}/{source}", share)
        counts.unpersist()
        made.append(events.withColumn("source", F.lit(source)))
    both = made[0].unionByName(made[1], allowMissingColumns=True)
    return both.select("source", "advertiser_id", "product_id", "type", "date")
