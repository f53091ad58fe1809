"""Physical plans: pruning, pushdown, group limits, and no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from adrank import jobs, schemas
from adrank.plans import serving
from adrank.plans.store import ModelStore, incremental_load


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_reads_only_visible_partitions(spark):
    folder = tempfile.mkdtemp(prefix="plan-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))
    store = ModelStore(spark, f"{folder}/top_product", schemas.TOP_PRODUCT)
    # A made-up model with one row a day.
    rows = [(dt.date(2024, 5, 1) + dt.timedelta(days=i), "A", "p1", 1) for i in range(20)]
    incremental_load(store, spark.createDataFrame(rows, schemas.TOP_PRODUCT_ROWS), dt.date(2024, 5, 15))
    plan = plan_of(store.rows())
    assert "PartitionFilters: [" in plan and "run#" in plan
    assert len(store.rows().inputFiles()) <= 7 * spark.sparkContext.defaultParallelism


def test_history_pushes_its_window_into_the_scans(spark, sf001):
    plan = plan_of(jobs.history_all(spark, sf001, as_of="2024-05-04"))
    assert plan.count("PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-04-26)") == 2


def test_latest_date_is_a_scalar_subquery(spark, sf001):
    plan = plan_of(jobs.recommendations_all(spark, sf001))
    assert "Subquery" in plan or "subquery" in plan


@pytest.mark.parametrize(
    "name",
    ["top_ctr", "top_product", "product_funnel", "advertiser_daily_activity", "data_quality_report", "cut_tie_report"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.top_product(spark, sf001))
    assert "ReadSchema: struct<advertiser_id:string,product_id:string,date:string>" in plan


def test_serving_checks_model_names(spark, sf001):
    with pytest.raises(ValueError):
        jobs.recommendations_all(spark, sf001, model="top_clicks")
    with pytest.raises(ValueError):
        serving.model_score("")
