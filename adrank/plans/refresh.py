"""The daily run: filter, rank, load and expire, as one Spark application.

``daily_refresh`` reads both stores' marks, stages the active advertisers'
rows of the dates it will load (the filtered logs), ranks those dates with
both models and loads each store on its own, expiring old dates only after
that store's append succeeded. A run at ``as_of`` equals the daily runs that
would have led up to it, except for dates already expired, and a rerun after
a stop part-way ends as one uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import ActiveAdvertisers, event_date, usable_ad_rows, usable_view_rows
from adrank.plans import models
from adrank.plans.snapshots import IngestedLog
from adrank.plans.store import ModelStore, advance, incremental_load, stored_rows
from adrank.session import run_together
from adrank.sources.tables import LogTables, read_table


def today() -> dt.date:
    return dt.date.today()


def _as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return today()
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def stage_filtered_logs(
    spark: SparkSession,
    logs: LogTables,
    folder: str,
    after: dt.date | None = None,
    through: dt.date | None = None,
) -> LogTables:
    """Write the active advertisers' rows of both logs and read them back.

    With ``after``/``through`` only rows whose date parses into
    ``after < date <= through`` are kept, so a daily run stages just the
    dates it loads; the date filter runs in the scan, before the join. Of logs
    that were ingested into date partitions, only those partitions are read.
    """
    active = ActiveAdvertisers(logs.advertiser_ids)
    ads, views = logs.ads_views, logs.product_views
    if after is not None:
        ads, views = (log.where(event_date(log) > F.lit(after)) for log in (ads, views))
    if through is not None:
        ads, views = (log.where(event_date(log) <= F.lit(through)) for log in (ads, views))
    ads, views = models.filter_active(ads, views, active)
    models.write_filtered_logs(ads, views, folder)
    return LogTables(
        advertiser_ids=logs.advertiser_ids,
        ads_views=read_table(spark, f"{folder}/filtered_ads_views", ads.schema),
        product_views=read_table(spark, f"{folder}/filtered_product_views", views.schema),
    )


def daily_refresh(
    spark: SparkSession,
    logs: LogTables,
    top_ctr_store: ModelStore,
    top_product_store: ModelStore,
    staging_folder: str,
    as_of: dt.date | str | None = None,
    floor: dt.date | str = schemas.FLOOR,
    retention_days: int = schemas.RETENTION_DAYS,
    k: int = schemas.TOP_K,
) -> DataFrame:
    """Run the whole daily job at ``as_of`` (today by default); returns both stores."""
    as_of = _as_date(as_of)
    yesterday = as_of - dt.timedelta(days=1)
    low = min(top_ctr_store.mark(floor), top_product_store.mark(floor))
    staged = stage_filtered_logs(spark, logs, staging_folder, after=low, through=yesterday)
    ctr_rows = models.top_ctr(staged.ads_views, None, k)
    product_rows = models.top_product(staged.product_views, None, k)
    # The stores are independent: each loads and then expires on its own.
    run_together(
        lambda: incremental_load(top_ctr_store, ctr_rows, as_of, floor, retention_days),
        lambda: incremental_load(top_product_store, product_rows, as_of, floor, retention_days),
    )
    return stored_rows(top_ctr_store.rows(), top_product_store.rows())


def reload_dates(
    logs: LogTables,
    top_ctr_store: ModelStore,
    top_product_store: ModelStore,
    dates: Iterable[dt.date | str],
    as_of: dt.date | str | None = None,
    k: int = schemas.TOP_K,
) -> DataFrame:
    """Recompute chosen dates from the current logs and replace them whole in both stores.

    Only dates up to ``as_of - 1`` are touched; other dates stay as they are
    and nothing expires. Running it twice gives the same rows.
    """
    yesterday = _as_date(as_of) - dt.timedelta(days=1)
    chosen = sorted({_as_date(d) for d in dates if _as_date(d) <= yesterday})
    if chosen:
        active = ActiveAdvertisers(logs.advertiser_ids)
        ctr_rows = models.top_ctr(logs.ads_views.where(event_date(logs.ads_views).isin(chosen)), active, k)
        views = logs.product_views.where(event_date(logs.product_views).isin(chosen))
        product_rows = models.top_product(views, active, k)
        top_ctr_store.replace_dates(chosen, ctr_rows)
        top_product_store.replace_dates(chosen, product_rows)
    return stored_rows(top_ctr_store.rows(), top_product_store.rows())


def withdraw_delivery(
    ads_views: IngestedLog,
    product_views: IngestedLog,
    advertiser_ids: DataFrame,
    top_ctr_store: ModelStore,
    top_product_store: ModelStore,
    delivered: dt.date | str,
    k: int = schemas.TOP_K,
) -> DataFrame:
    """Take the rows that arrived on one day out of both logs and out of the rankings; returns both stores.

    A stored date is ranked again, from the rows that remain, if its ranking used a
    withdrawn row; all others stay as stored. The logs change after the stores, so
    a run stopped part-way finds the same dates again. A second run changes nothing.
    """
    day, arrival = F.lit(_as_date(delivered)), F.col("logged_at")
    withdrawn = (arrival >= day.cast("timestamp_ntz")) & (arrival < F.date_add(day, 1).cast("timestamp_ntz"))
    active = ActiveAdvertisers(advertiser_ids)

    def withdraw(log: IngestedLog, store: ModelStore, usable: Callable[..., DataFrame], rank: Callable[..., DataFrame]) -> None:
        rows = log.rows()
        used = usable(rows.where(withdrawn & F.col("date").isin(store.stored_dates())))
        touched = [row.date for row in active.keep(used.select("date", "advertiser_id").distinct()).select("date").distinct().collect()]
        remaining = rows.where(F.col("date").isin(touched) & ~F.coalesce(withdrawn, F.lit(False)))
        store.replace_dates(touched, rank(remaining, active, k))
        log.remove(withdrawn)

    run_together(
        lambda: withdraw(ads_views, top_ctr_store, usable_ad_rows, models.top_ctr),
        lambda: withdraw(product_views, top_product_store, usable_view_rows, models.top_product),
    )
    return stored_rows(top_ctr_store.rows(), top_product_store.rows())


def apply_allowlist_change(
    spark: SparkSession,
    logs: LogTables,
    top_ctr_store: ModelStore,
    top_product_store: ModelStore,
    staging_folder: str,
    k: int = schemas.TOP_K,
) -> DataFrame:
    """Bring both stores in line with a changed allow-list; returns both stores.

    Rows of advertisers that are no longer listed go. Listed advertisers without
    a row on a stored date get the list that the logs give for it. All other rows
    stay as stored, even where late events would change them. Only dates that
    change are written again, so a second run writes nothing.
    """
    active = ActiveAdvertisers(logs.advertiser_ids)
    run_together(
        lambda: _realign(top_ctr_store, logs.ads_views, models.top_ctr, active, f"{staging_folder}/top_ctr", k),
        lambda: _realign(top_product_store, logs.product_views, models.top_product, active, f"{staging_folder}/top_product", k),
    )
    return stored_rows(top_ctr_store.rows(), top_product_store.rows())


def _realign(
    store: ModelStore, log: DataFrame, rank: Callable[..., DataFrame], active: ActiveAdvertisers, folder: str, k: int
) -> None:
    dates = store.stored_dates()
    if not dates:
        return
    stored = store.rows()
    present = stored.select("date", "advertiser_id").distinct()
    # Lists are compared, not events: they are short, and no advertiser has many of them.
    missing = rank(log.where(event_date(log).isin(dates)), active, k).join(present, ["date", "advertiser_id"], "left_anti")
    missing.write.parquet(folder)
    missing = read_table(store.spark, folder, store.schema, check=False)
    unlisted = active.listed(present).where("NOT listed")
    changed = [row.date for row in missing.select("date").union(unlisted.select("date")).distinct().collect()]
    kept = active.keep(stored.where(F.col("date").isin(changed))).select(*store.schema.fieldNames())
    store.replace_dates(changed, kept.unionByName(missing))


def replay_daily_loads(
    spark: SparkSession,
    logs: LogTables,
    top_ctr_store: ModelStore,
    top_product_store: ModelStore,
    first: dt.date | str,
    last: dt.date | str,
    staging_folder: str,
    floor: dt.date | str = schemas.FLOOR,
    retention_days: int = schemas.RETENTION_DAYS,
    k: int = schemas.TOP_K,
) -> DataFrame:
    """Run the daily load for each day from ``first`` to ``last`` and report the stores.

    The logs do not change during a replay, so both rankings are computed and
    written once, for every date any of the runs could load; each day's run
    then only commits its dates and expires old ones in the store's log,
    exactly as a daily load would. The per-day contents are counted at the
    end in one job: the rows of each visible (date, run) partition, joined
    with the small table of which partition was visible after which day.
    """
    first, last = _as_date(first), _as_date(last)
    # A store that empties during the replay falls back to the floor.
    low = min(top_ctr_store.mark(floor), top_product_store.mark(floor), _as_date(floor))
    staged = stage_filtered_logs(
        spark, logs, staging_folder, after=low, through=last - dt.timedelta(days=1)
    )
    written = {
        schemas.TOP_CTR: top_ctr_store.write_data(models.top_ctr(staged.ads_views, None, k)),
        schemas.TOP_PRODUCT: top_product_store.write_data(models.top_product(staged.product_views, None, k)),
    }
    stores = {schemas.TOP_CTR: top_ctr_store, schemas.TOP_PRODUCT: top_product_store}
    visible = []
    for model, store in stores.items():
        run, dates = written[model]
        with store.batched_steps():
            day = first
            while day <= last:
                advance(store, run, dates, day, floor, retention_days)
                visible.extend((day, model, d, r) for d, r in store.visible_runs().items())
                day += dt.timedelta(days=1)
    after_each = spark.createDataFrame(visible, "as_of date, model string, date date, run string")
    counts = None
    for model, store in stores.items():
        per_run = (
            spark.read.schema("date date, run string, advertiser_id string")
            .parquet(store.data_path)
            .groupBy("date", "run")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("model", F.lit(model))
        )
        counts = per_run if counts is None else counts.unionByName(per_run)
    return after_each.join(counts, ["model", "date", "run"], "inner").select("as_of", "model", "date", "rows")
