"""Ready-to-run jobs over a data folder.

Each function takes a session and a folder holding the five tables
(``advertiser_ids``, ``ads_views``, ``product_views``, ``top_ctr_store``,
``top_product_store``) and returns the job's result as a DataFrame. Jobs that
write (filtered logs, stores, exports) write into a fresh run folder under
``spark.checkpoint.dir``; stores start from the folder's stored rankings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.plans import backtest, exports, ingest, learned, models, refresh, reports, revisions, rolling, serving, synthetic
from adrank.plans.store import ModelStore, incremental_load, seed_store, stored_rows
from adrank.session import run_folder, run_together
from adrank.sources.tables import (
    LogTables,
    read_advertiser_ids,
    read_ads_views,
    read_logs,
    read_product_views,
    read_stored_model,
)


def _stores(spark: SparkSession, data_dir: str, folder: str) -> tuple[ModelStore, ModelStore]:
    """Both stores in ``folder``, loaded from the data folder's stored rankings."""
    made = [ModelStore(spark, f"{folder}/{model}", model) for model in schemas.MODELS]
    run_together(*[lambda s=store: seed_store(s, read_stored_model(spark, data_dir, s.model)) for store in made])
    return made[0], made[1]


# Rankings and counts -----------------------------------------------------------


def top_ctr(spark: SparkSession, data_dir: str, k: int = schemas.TOP_K) -> DataFrame:
    """The CTR top k per date and active advertiser, for every date in the log."""
    return models.top_ctr(read_ads_views(spark, data_dir), read_advertiser_ids(spark, data_dir), k)


def top_product(spark: SparkSession, data_dir: str, k: int = schemas.TOP_K) -> DataFrame:
    """The most viewed top k per date and active advertiser."""
    return models.top_product(read_product_views(spark, data_dir), read_advertiser_ids(spark, data_dir), k)


def daily_product_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, impressions and CTR of every active product and date, before the cut."""
    return models.daily_product_ctr(read_ads_views(spark, data_dir), read_advertiser_ids(spark, data_dir))


def daily_product_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts of every active product and date, ranked per advertiser and date."""
    return models.daily_product_view_counts(
        read_product_views(spark, data_dir), read_advertiser_ids(spark, data_dir)
    )


def weekly_rankings(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Both rankings of every date over the week up to it."""
    return rolling.rolling_rankings(read_logs(spark, data_dir), days)


def ranking_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's delivery of log rows changed the rankings of every date."""
    folder, logs = run_folder(spark, "ranking_revisions"), read_logs(spark, data_dir)
    counts = [revisions.DeliveredCounts(spark, f"{folder}/{model}", model) for model in schemas.MODELS]
    found = run_together(
        lambda: counts[0].fold(logs.ads_views, logs.advertiser_ids),
        lambda: counts[1].fold(logs.product_views, logs.advertiser_ids),
    )
    return found[0].unionByName(found[1])


def next_day_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the next day's traffic fell on each list's products."""
    return backtest.next_day(read_logs(spark, data_dir))


def learned_click_rates(spark: SparkSession, data_dir: str, through: dt.date | str | None = None) -> DataFrame:
    """Every active product's expected click rate from all days up to ``through`` (yesterday by default)."""
    through = through or refresh.today() - dt.timedelta(days=1)
    return learned.click_rates(read_ads_views(spark, data_dir), read_advertiser_ids(spark, data_dir), through)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active ad events per date, product and type as logged."""
    return models.event_type_counts(read_ads_views(spark, data_dir), read_advertiser_ids(spark, data_dir))


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs filtered to listed advertisers, stored, and read back as one table."""
    logs = read_logs(spark, data_dir)
    folder = run_folder(spark, "filter_active")
    staged = refresh.stage_filtered_logs(spark, logs, folder)
    return models.labelled_logs(staged.ads_views, staged.product_views)


# Ingest --------------------------------------------------------------------------


def ingest_ads_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ad events as a typed, date-partitioned table; invalid rows quarantined."""
    folder = run_folder(spark, "ingest_ads_views")
    return ingest.ingest_ads_views(
        spark, read_ads_views(spark, data_dir), f"{folder}/ads_views", f"{folder}/quarantine"
    )


def ingest_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid product views as a typed, date-partitioned table; invalid rows quarantined."""
    folder = run_folder(spark, "ingest_product_views")
    return ingest.ingest_product_views(
        spark, read_product_views(spark, data_dir), f"{folder}/product_views", f"{folder}/quarantine"
    )


def ingest_advertiser_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct listed ids the jobs match against, with how often each is listed."""
    return reports.ingest_advertiser_ids(read_advertiser_ids(spark, data_dir))


# Loading -------------------------------------------------------------------------


def incremental_load_top_ctr(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Load the CTR ranking's new dates into its store at ``as_of`` (today by default)."""
    as_of = as_of or refresh.today()
    store = ModelStore(spark, f"{run_folder(spark, 'incremental_load_top_ctr')}/top_ctr", schemas.TOP_CTR)
    seed_store(store, read_stored_model(spark, data_dir, schemas.TOP_CTR))
    computed = models.top_ctr(read_ads_views(spark, data_dir), read_advertiser_ids(spark, data_dir))
    return incremental_load(store, computed, as_of)


def incremental_load_top_product(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Load the view ranking's new dates into its store at ``as_of`` (today by default)."""
    as_of = as_of or refresh.today()
    store = ModelStore(
        spark, f"{run_folder(spark, 'incremental_load_top_product')}/top_product", schemas.TOP_PRODUCT
    )
    seed_store(store, read_stored_model(spark, data_dir, schemas.TOP_PRODUCT))
    computed = models.top_product(read_product_views(spark, data_dir), read_advertiser_ids(spark, data_dir))
    return incremental_load(store, computed, as_of)


def daily_refresh(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The whole daily run at ``as_of`` (today by default); returns both stores."""
    folder = run_folder(spark, "daily_refresh")
    ctr_store, product_store = _stores(spark, data_dir, folder)
    return refresh.daily_refresh(
        spark, read_logs(spark, data_dir), ctr_store, product_store, f"{folder}/staging", as_of
    )


def refresh_from_ingested_logs(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Ingest both logs, then run the daily job on just the date partitions it loads.

    By default it catches up the week after the older store's latest date.
    """
    folder = run_folder(spark, "refresh_from_ingested_logs")
    ctr_store, product_store = _stores(spark, data_dir, folder)
    raw = read_logs(spark, data_dir)
    ads, views = run_together(
        lambda: ingest.ingest_ads_views(spark, raw.ads_views, f"{folder}/ads_views", f"{folder}/bad_ads_views"),
        lambda: ingest.ingest_product_views(
            spark, raw.product_views, f"{folder}/product_views", f"{folder}/bad_product_views"
        ),
    )
    as_of = as_of or min(ctr_store.mark(), product_store.mark()) + dt.timedelta(days=7)
    logs = LogTables(raw.advertiser_ids, ads, views)
    return refresh.daily_refresh(spark, logs, ctr_store, product_store, f"{folder}/staging", as_of)


def reload_dates(
    spark: SparkSession,
    data_dir: str,
    dates: list[dt.date | str] | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Recompute chosen stored dates from the logs; by default every stored date."""
    folder = run_folder(spark, "reload_dates")
    ctr_store, product_store = _stores(spark, data_dir, folder)
    if dates is None:
        dates = sorted(set(ctr_store.stored_dates()) | set(product_store.stored_dates()))
    return refresh.reload_dates(read_logs(spark, data_dir), ctr_store, product_store, dates, as_of)


def apply_allowlist_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unlisted advertisers from both stores and fill in the stored dates of newly listed ones."""
    folder = run_folder(spark, "apply_allowlist_change")
    stores = _stores(spark, data_dir, folder)
    return refresh.apply_allowlist_change(spark, read_logs(spark, data_dir), *stores, f"{folder}/staging")


def replay_daily_loads(
    spark: SparkSession,
    data_dir: str,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> DataFrame:
    """Daily loads from ``first`` to ``last``; by default the week after the stores' marks."""
    folder = run_folder(spark, "replay_daily_loads")
    ctr_store, product_store = _stores(spark, data_dir, folder)
    if first is None:
        first = min(ctr_store.mark(), product_store.mark()) + dt.timedelta(days=1)
    first = dt.date.fromisoformat(first) if isinstance(first, str) else first
    if last is None:
        last = first + dt.timedelta(days=6)
    return refresh.replay_daily_loads(
        spark,
        read_logs(spark, data_dir),
        ctr_store,
        product_store,
        first,
        last,
        f"{folder}/staging",
    )


# Serving -------------------------------------------------------------------------


def _stored(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return read_stored_model(spark, data_dir, model)


def _first_advertiser(table: DataFrame) -> Column:
    """The smallest advertiser id on the table's latest date, as a scalar subquery."""
    return serving.latest_snapshot(table).select(F.min("advertiser_id")).scalar()


def recommendations(
    spark: SparkSession, data_dir: str, advertiser: str | None = None, model: str = schemas.TOP_CTR
) -> DataFrame:
    """One advertiser's products on the model's latest date, best first.

    Without an advertiser, the smallest id served on that date is shown.
    """
    table = _stored(spark, data_dir, model) if model in schemas.MODELS else None
    serving.model_score(model)
    chosen = advertiser if advertiser is not None else _first_advertiser(table)
    return serving.recommendations(table, model, chosen)


def recommendations_all(spark: SparkSession, data_dir: str, model: str = schemas.TOP_CTR) -> DataFrame:
    """Every advertiser's ranked products on the model's latest date."""
    serving.model_score(model)
    return serving.recommendations_all(_stored(spark, data_dir, model), model)


def history(
    spark: SparkSession,
    data_dir: str,
    advertiser: str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """One advertiser's lists from both models over the eight days before ``as_of``.

    Without an advertiser, the smallest id with a list in those days is shown.
    """
    ctr = _stored(spark, data_dir, schemas.TOP_CTR)
    product = _stored(spark, data_dir, schemas.TOP_PRODUCT)
    if advertiser is None:
        advertiser = serving.history_all(ctr, product, as_of).select(F.min("advertiser_id")).scalar()
    return serving.history(ctr, product, advertiser, as_of)


def history_all(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Every advertiser's lists from both models over the eight days before ``as_of``."""
    return serving.history_all(
        _stored(spark, data_dir, schemas.TOP_CTR), _stored(spark, data_dir, schemas.TOP_PRODUCT), as_of
    )


def model_overlap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of products both stored rankings list, per advertiser and date."""
    return serving.model_overlap_stats(
        _stored(spark, data_dir, schemas.TOP_CTR), _stored(spark, data_dir, schemas.TOP_PRODUCT)
    )


def model_overlap_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products both stored rankings list for the same advertiser and date."""
    return serving.model_overlap_products(
        _stored(spark, data_dir, schemas.TOP_CTR), _stored(spark, data_dir, schemas.TOP_PRODUCT)
    )


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date, dates, rows and advertisers of each stored model."""
    return serving.store_status(
        _stored(spark, data_dir, schemas.TOP_CTR), _stored(spark, data_dir, schemas.TOP_PRODUCT)
    )


def advertiser_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listed advertiser is served by each model on its latest date."""
    return serving.advertiser_exists(
        read_advertiser_ids(spark, data_dir),
        _stored(spark, data_dir, schemas.TOP_CTR),
        _stored(spark, data_dir, schemas.TOP_PRODUCT),
    )


# Exports -------------------------------------------------------------------------


def export_models_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored rankings written as headed CSV and read back."""
    return exports.export_models_csv(
        spark,
        _stored(spark, data_dir, schemas.TOP_CTR),
        _stored(spark, data_dir, schemas.TOP_PRODUCT),
        run_folder(spark, "export_models_csv"),
    )


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored view-ranking row as one compact JSON object."""
    return exports.export_json_records(
        spark, _stored(spark, data_dir, schemas.TOP_PRODUCT), f"{run_folder(spark, 'export_json_records')}/records"
    )


# Reports -------------------------------------------------------------------------


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each log by the first reason the rankings leave them out, or ok."""
    logs = read_logs(spark, data_dir)
    return reports.data_quality_report(logs.ads_views, logs.product_views, logs.advertiser_ids)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and date, rows logged after the daily run that loads the date."""
    return reports.late_arrivals(read_ads_views(spark, data_dir), read_product_views(spark, data_dir))


def inactive_advertiser_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of advertiser ids not on the allow-list."""
    logs = read_logs(spark, data_dir)
    return reports.inactive_advertiser_traffic(logs.ads_views, logs.product_views, logs.advertiser_ids)


def allowlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, stray spaces and matching traffic of each listed value."""
    logs = read_logs(spark, data_dir)
    return reports.allowlist_audit(logs.advertiser_ids, logs.ads_views, logs.product_views)


def advertiser_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, views and products touched per active advertiser and date."""
    logs = read_logs(spark, data_dir)
    return reports.advertiser_daily_activity(logs.ads_views, logs.product_views, logs.advertiser_ids)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, impressions and clicks per active advertiser, product and date."""
    logs = read_logs(spark, data_dir)
    return reports.product_funnel(logs.ads_views, logs.product_views, logs.advertiser_ids)


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats per log and arrival day."""
    return reports.duplicate_event_report(read_ads_views(spark, data_dir), read_product_views(spark, data_dir))


def cut_tie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How CTR ties meet the top-20 cut, per advertiser and date."""
    return reports.cut_tie_report(read_ads_views(spark, data_dir), read_advertiser_ids(spark, data_dir))


def daily_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products entering and leaving each stored list from one day to the next."""
    return reports.daily_list_churn(
        _stored(spark, data_dir, schemas.TOP_CTR), _stored(spark, data_dir, schemas.TOP_PRODUCT)
    )


def store_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lists against what the current logs give for the same dates."""
    logs = read_logs(spark, data_dir)
    return reports.store_model_drift(
        logs.ads_views,
        logs.product_views,
        logs.advertiser_ids,
        _stored(spark, data_dir, schemas.TOP_CTR),
        _stored(spark, data_dir, schemas.TOP_PRODUCT),
    )


def approx_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most viewed products per active advertiser and date, from bounded sketches."""
    return reports.approx_top_product(read_product_views(spark, data_dir), read_advertiser_ids(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products viewed and shown per active advertiser and date."""
    logs = read_logs(spark, data_dir)
    return reports.approx_distinct_products(logs.ads_views, logs.product_views, logs.advertiser_ids)


# Synthetic data ------------------------------------------------------------------


def generate_advertisers(spark: SparkSession, data_dir: str, seed: int = 4) -> DataFrame:
    """As many synthetic active advertisers as the folder's allow-list, plus a quarter inactive."""
    active = read_advertiser_ids(spark, data_dir).select("advertiser_id").distinct().count()
    return synthetic.generate_advertisers(spark, seed, active, max(1, active // 4))


def generate_catalog(spark: SparkSession, data_dir: str, seed: int = 4, size: int = 100) -> DataFrame:
    """A catalogue of ``size`` products for each listed advertiser."""
    return synthetic.generate_catalog(read_advertiser_ids(spark, data_dir), seed, size)


def generate_product_views(spark: SparkSession, data_dir: str, seed: int = 4) -> DataFrame:
    """A synthetic view log as large as the folder's view log, over its advertisers."""
    rows = read_product_views(spark, data_dir).count()
    return synthetic.generate_product_views(spark, read_advertiser_ids(spark, data_dir), rows, seed)


def generate_ads_views(spark: SparkSession, data_dir: str, seed: int = 4) -> DataFrame:
    """A synthetic ad-event log as large as the folder's ad log, over its advertisers."""
    rows = read_ads_views(spark, data_dir).count()
    return synthetic.generate_ads_views(spark, read_advertiser_ids(spark, data_dir), rows, seed)


def generate_lifelike_logs(spark: SparkSession, data_dir: str, seed: int = 4, factor: int = 2) -> DataFrame:
    """Synthetic logs of ``factor`` times the folder's usable rows, with the same skew."""
    return synthetic.generate_lifelike_logs(spark, read_logs(spark, data_dir), factor, seed)
