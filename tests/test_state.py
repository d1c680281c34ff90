import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators import versions
from shoplake.plans import reference_sql, state
from tests.oracle import assert_same

STATE_JOBS = ["customer_orders_current", "order_items_current", "purchase_orders_current",
              "purchase_items_current", "bonus_points_earliest", "orders_as_of", "order_status_history"]


@pytest.mark.parametrize("name", STATE_JOBS)
def test_state_jobs_match_sql(spark, sf001, scratch, name):
    job = getattr(state, name)
    kwargs = {"target": f"{scratch}/{name}"} if name.endswith("_current") else {}
    n = assert_same(job(spark, sf001, **kwargs), reference_sql(name), sf001)
    assert n > 0


def test_odd_rows_match_sql(spark, data_root, scratch):
    odd = data_root.rstrip("/") + "/odd"
    df = state.customer_orders_current(spark, odd, target=f"{scratch}/orders")
    assert_same(df, reference_sql("customer_orders_current"), odd)
    assert_same(state.order_status_history(spark, odd), reference_sql("order_status_history"), odd)


def _orders(spark, rows):
    schema = "id bigint, platform string, order_status string, created_date timestamp_ntz, " \
             "modified_date timestamp_ntz, dt date"
    return spark.createDataFrame(rows, schema)


def test_latest_version_ignores_row_order_and_repeats(spark):
    t = dt.datetime(2021, 5, 1, 10)
    rows = [
        (1, "web", "PAID", t, t, dt.date(2021, 5, 1)),
        (1, "web", "CANCELLED", t, t, dt.date(2021, 5, 1)),  # tie on time and dt: greatest status wins
        (1, "web", "CANCELLED", t, t, dt.date(2021, 5, 1)),
        (2, "app", None, None, t, dt.date(2021, 5, 2)),
        (2, "app", "PAID", None, t, dt.date(2021, 5, 1)),  # later dt wins the tie
    ]
    for ordering in (rows, list(reversed(rows))):
        got = {r.id: r.order_status for r in versions.latest_version(_orders(spark, ordering)).collect()}
        assert got == {1: "PAID", 2: None}


def test_earliest_version_prefers_nulls_lowest(spark):
    t = dt.datetime(2021, 5, 1, 10)
    rows = [(1, "web", "PAID", t, t, dt.date(2021, 5, 1)),
            (1, "web", None, t, t, dt.date(2021, 5, 1))]
    got = versions.earliest_version(_orders(spark, rows)).collect()
    assert [r.order_status for r in got] == [None]


def test_as_of_after_last_change_equals_current(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/customer_order_log.parquet")
    late = versions.as_of(log, dt.datetime(2100, 1, 1))
    assert late.exceptAll(versions.latest_version(log)).count() == 0
    assert versions.latest_version(log).exceptAll(late).count() == 0


def test_version_choice_plans_a_partial_top1_before_the_shuffle(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/order_item_log.parquet")
    plan = versions.latest_version(log)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan
