"""Backtests, stock, joint sales, forecasts and shorter change logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators import planning as operators
from shoplake.operators import rules as R
from shoplake.operators import versions
from shoplake.plans import planning, reference_sql, sales, state
from shoplake.sources.tables import CHANGE_LOGS, Warehouse
from tests.oracle import assert_same

JOBS = [planning.sku_stock_value, planning.skus_bought_together, state.change_log_compaction]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_match_sql(spark, data_root, folder, job):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), reference_sql(job.__name__), root) > 0


def test_shorter_logs_give_the_same_state(spark, data_root, scratch):
    root, keep_from = f"{data_root}/odd", dt.date(2021, 3, 1)
    first = state.change_log_compaction(spark, root, keep_from, f"{scratch}/a")
    assert first.where("rows_after > rows_before").count() == 0
    again = state.change_log_compaction(spark, f"{scratch}/a", keep_from, f"{scratch}/b")
    assert again.where("rows_after != rows_before").count() == 0
    for name in CHANGE_LOGS:
        before, after = (versions.current_state(Warehouse(spark, r).table(name), name) for r in (root, f"{scratch}/a"))
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_forecast_is_close_and_sees_no_later_orders(spark, sf001):
    first = dt.date(2021, 6, 1)
    found = planning.sku_sales_forecast(spark, sf001)
    monthly = sales.sku_monthly_sales(spark, sf001)
    plain = (monthly.where((F.col("month") >= dt.date(2020, 6, 1)) & (F.col("month") < first))
             .groupBy("article_number").agg((F.sum("quantity") / 12).alias("plain")))
    rows = (found.join(plain, "article_number", "left").join(
        monthly.select("article_number", "month", F.col("quantity").alias("sold")), ["article_number", "month"], "left")
        .na.fill(0, ["plain", "sold"]))
    errors = rows.agg(F.sum((F.col("quantity") - F.col("sold")) ** 2), F.sum((F.col("plain") - F.col("sold")) ** 2)).head()
    assert errors[0] <= 1.05 * errors[1]
    known = monthly.where(F.col("month") < first).select("article_number").distinct().count()
    assert found.count() == 3 * known and found.where("quantity IS NULL OR quantity < 0 OR isnan(quantity)").count() == 0


def test_backtest_retires_what_the_rules_retired_then(spark, sf001):
    as_of = dt.date(2021, 3, 1)
    found = planning.retirement_backtest(spark, sf001)
    wh = Warehouse(spark, sf001)
    frames = {name: wh.table(name).where(F.col("dt") <= as_of) for name in CHANGE_LOGS}
    frames["sku_info_daily"] = wh.table("sku_info_daily").where("dt = DATE '2021-09-01'").withColumn("dt", F.lit(as_of))
    expected = set()
    for rule in R.valid_rules(wh.table("sku_rule")):  # one by one
        expected |= {tuple(r) for r in R.run_rules(R.RuleContext(Warehouse(spark, None, frames), as_of), [rule]).collect()}
    rows = found.collect()
    assert {(r.id, r.article_number) for r in rows} == expected and len(rows) == len(expected) > 0
    assert all(r.later_quantity is not None and r.later_grossprofit is not None for r in rows)


def test_pairs_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(operators, "PAIRS_A_TASK", 100)
    when = dt.datetime(2021, 5, 1)
    orders = spark.range(40).select("id", F.lit("PAID").alias("order_status"), F.lit(when).alias("created_date"),
                                    F.lit(when).alias("modified_date"), F.lit(when.date()).alias("dt"))
    lines = spark.range(400).select("id", (F.col("id") % 40).alias("customer_order_id"), F.concat(F.lit("S"), F.expr("id DIV 40")).alias("article_number"),
                                    F.lit(when).alias("modified_date"), F.lit(when.date()).alias("dt"))
    found = operators.bought_together(Warehouse(spark, frames={"customer_order_log": orders, "order_item_log": lines}))
    assert found.rdd.getNumPartitions() == 40 * 45 // 100 + 1  # more than the session's shuffle partitions
    rows = found.collect()
    assert len(rows) == 90 and {(r.orders_together, r.orders, r.share) for r in rows} == {(40, 40, 1.0)}
