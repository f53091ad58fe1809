"""The incremental load sequence, reruns, catch-up, resume and reloads."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.plans.refresh import apply_allowlist_change
from adrank.plans.store import ModelStore, incremental_load
from adrank.sources.tables import LogTables


def day(m: int, d: int) -> dt.date:
    return dt.date(2024, m, d)


@pytest.fixture()
def computed(spark):
    # A made-up model with one row on every date from 05-01 to 05-30.
    rows = [(day(5, 1) + dt.timedelta(days=i), "A", "p1", 3) for i in range(30)]
    return spark.createDataFrame(rows, schemas.TOP_PRODUCT_ROWS)


def fresh_store(spark) -> ModelStore:
    folder = tempfile.mkdtemp(prefix="store-", dir=_work(spark))
    return ModelStore(spark, f"{folder}/top_product", schemas.TOP_PRODUCT)


def _work(spark) -> str:
    return spark.conf.get("spark.checkpoint.dir").replace("file:", "")


def stored(df) -> list[dt.date]:
    return sorted({r.date for r in df.select("date").collect()})


def span(a: dt.date, b: dt.date) -> list[dt.date]:
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def test_load_sequence(spark, computed):
    store = fresh_store(spark)
    assert store.mark() == schemas.FLOOR
    assert stored(incremental_load(store, computed, day(5, 10))) == span(day(5, 3), day(5, 9))
    assert stored(incremental_load(store, computed, day(5, 10))) == span(day(5, 3), day(5, 9))
    assert stored(incremental_load(store, computed, day(5, 11))) == span(day(5, 4), day(5, 10))
    assert stored(incremental_load(store, computed, day(5, 14))) == span(day(5, 7), day(5, 13))
    assert stored(incremental_load(store, computed, day(6, 10))) == []


def test_late_event_changes_nothing(spark, computed):
    store = fresh_store(spark)
    incremental_load(store, computed, day(5, 10))
    late = computed.withColumn("count", F.when(F.col("date") == day(5, 9), 99).otherwise(F.col("count")))
    rows = incremental_load(store, late, day(5, 10)).where(F.col("date") == day(5, 9)).collect()
    assert [r["count"] for r in rows] == [3]


def test_daily_runs_equal_one_catch_up(spark, computed):
    daily, once = fresh_store(spark), fresh_store(spark)
    for d in span(day(5, 5), day(5, 12)):
        incremental_load(daily, computed, d)
    incremental_load(once, computed, day(5, 12))
    assert sorted(daily.rows().collect()) == sorted(once.rows().collect())


def test_uncommitted_write_is_invisible_and_resumed(spark, computed):
    stopped, clean = fresh_store(spark), fresh_store(spark)
    incremental_load(stopped, computed, day(5, 10))
    incremental_load(clean, computed, day(5, 10))
    # A run at 05-14 wrote dates 05-10..05-13 and stopped before committing them.
    stopped.write_data(computed.where(F.col("date").between(day(5, 10), day(5, 13))))
    assert stopped.mark() == day(5, 9)
    assert stored(stopped.rows()) == span(day(5, 3), day(5, 9))
    assert sorted(incremental_load(stopped, computed, day(5, 14)).collect()) == sorted(
        incremental_load(clean, computed, day(5, 14)).collect()
    )


def test_reopened_store_reads_the_same_state(spark, computed):
    store = fresh_store(spark)
    incremental_load(store, computed, day(5, 12))
    again = ModelStore(spark, store.path, schemas.TOP_PRODUCT)
    assert again.stored_dates() == store.stored_dates()
    assert sorted(again.rows().collect()) == sorted(store.rows().collect())


def test_replace_dates(spark, computed):
    store = fresh_store(spark)
    incremental_load(store, computed, day(5, 10))
    fixed = computed.withColumn("count", F.lit(7)).where(F.col("date") != day(5, 5))
    store.replace_dates([day(5, 4), day(5, 5)], fixed)
    got = {r.date: r["count"] for r in store.rows().collect()}
    assert got[day(5, 4)] == 7 and day(5, 5) not in got and got[day(5, 6)] == 3
    store.replace_dates([day(5, 4), day(5, 5)], fixed)
    assert {r.date: r["count"] for r in store.rows().collect()} == got


def test_failed_write_raises_before_expiry(spark, computed):
    store = fresh_store(spark)
    incremental_load(store, computed, day(5, 10))
    broken = computed.withColumn("count", F.raise_error(F.lit("write failed")).cast("long"))
    with pytest.raises(Exception):
        incremental_load(store, broken, day(5, 20))
    assert stored(store.rows()) == span(day(5, 3), day(5, 9))


def test_replay_ends_as_one_refresh(spark, sf001):
    from adrank import jobs

    replay = jobs.replay_daily_loads(spark, sf001, "2024-05-04", "2024-05-08").toPandas()
    last = replay[replay.as_of == day(5, 8)].set_index(["model", "date"])["rows"].to_dict()
    once = jobs.daily_refresh(spark, sf001, "2024-05-08").groupBy("model", "date").count().toPandas()
    assert last == once.set_index(["model", "date"])["count"].to_dict()
    assert set(replay.as_of) == set(span(day(5, 4), day(5, 8)))


def test_restore_undoes_a_load_and_its_expiry(spark, computed):
    store = fresh_store(spark)
    incremental_load(store, computed, day(5, 10))
    before, step = store.rows().collect(), store.last_step()
    loaded = incremental_load(store, computed, day(5, 12)).collect()
    assert stored(store.rows(step)) == span(day(5, 3), day(5, 9))
    assert store.restore(step) == [day(5, 3), day(5, 4), day(5, 10), day(5, 11)]
    assert sorted(store.rows().collect()) == sorted(before)
    last = store.last_step()
    assert store.restore(step) == [] and store.last_step() == last
    assert sorted(incremental_load(store, computed, day(5, 12)).collect()) == sorted(loaded)
    # Another reader of the log sees the same dates.
    assert ModelStore(spark, store.path, store.model).stored_dates() == span(day(5, 5), day(5, 11))
    assert fresh_store(spark).restore(0) == []


def test_allowlist_change_writes_only_what_changed(spark, computed):
    ads = spark.createDataFrame([("B", "p7", "click", "2024-05-03", None)] * 2 + [("B", "p7", "click", "2024-06-03", None)], schemas.ADS_VIEWS)
    views = spark.createDataFrame(
        [("B", "p2", "2024-5-4", None)] * 5 + [("A", "p9", "2024-05-05", None), ("C", "p1", "2024-05-05", None)], schemas.PRODUCT_VIEWS
    )
    stores = ModelStore(spark, f"{fresh_store(spark).path}-ctr", schemas.TOP_CTR), fresh_store(spark)
    incremental_load(stores[1], computed, day(5, 10))

    def apply(*ids: str) -> list[tuple]:
        logs = LogTables(spark.createDataFrame([(i,) for i in ids], schemas.ADVERTISER_IDS), ads, views)
        rows = apply_allowlist_change(spark, logs, *stores, f"{fresh_store(spark).path}-staging")
        return sorted((r.date.day, r.advertiser_id, r.product_id, r["count"]) for r in rows.collect())

    kept = [(d, "A", "p1", 3) for d in range(3, 10)]
    assert apply("A", "B", "B") == sorted([*kept, (4, "B", "p2", 5)])
    step = stores[1].last_step()
    assert apply("A", "B") == sorted([*kept, (4, "B", "p2", 5)]) and stores[1].last_step() == step
    assert apply("B") == [(4, "B", "p2", 5)]
    assert stores[0].last_step() == 0  # an empty store stays empty
