"""Physical-plan checks: filters reach the scan, no cartesian products, no Python evaluation."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st

from shoplake.operators import versions
from shoplake.plans import catalog, retirement, sales, search

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sales.unit_gross_profit, sales.net_margin, sales.trailing_order_counts,
                                 retirement.retire_slow_sellers, retirement.retire_by_net_margin,
                                 search.sale_detail_search_total, catalog.sku_catalog_page])
def test_no_cartesian_product_or_python(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_snapshot_day_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(catalog.aged_skus(spark, sf0001))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt," in plan or "EqualTo(dt" in plan


def test_window_dt_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(sales.avg_monthly_sales(spark, sf0001))
    assert "GreaterThanOrEqual(dt,2020-09-01)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(catalog.skus_with_item_status(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "sku_name" not in scan and "ReadSchema: struct<article_number:string,item_status:int,dt:date>" in scan


ROW = st.tuples(st.integers(0, 3), st.sampled_from(["PAID", "CANCELLED", None]),
                st.integers(0, 2), st.integers(0, 2))


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=12), st.randoms())
def test_version_choice_ignores_row_order_and_repeats(spark, rows, rnd):
    base = dt.datetime(2021, 5, 1)
    data = [(i, "web", s, None, base + dt.timedelta(hours=h), dt.date(2021, 5, 1 + d)) for i, s, h, d in rows]
    shuffled = data + data[: len(data) // 2]
    rnd.shuffle(shuffled)
    schema = ("id bigint, platform string, order_status string, created_date timestamp_ntz, "
              "modified_date timestamp_ntz, dt date")
    a = sorted(versions.latest_version(spark.createDataFrame(data, schema)).collect())
    b = sorted(versions.latest_version(spark.createDataFrame(shuffled, schema)).collect())
    assert a == b
