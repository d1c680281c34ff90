import pytest
from pyspark.sql import functions as F

from shoplake.plans import reference_sql, sales
from tests.oracle import assert_same, duck_rows

EXACT_JOBS = ["sku_last_order", "avg_monthly_sales", "total_gross_profit", "unit_gross_profit",
              "purchase_order_cost", "profit_and_freight", "net_margin", "sku_monthly_sales",
              "trailing_order_counts"]


def test_sku_topic_build_matches_sql(spark, sf001, scratch):
    df = sales.sku_topic_build(spark, sf001, target=f"{scratch}/topic")
    assert assert_same(df, reference_sql("sku_topic_build"), sf001) > 0


def test_trailing_counts_never_decrease(spark, sf001):
    df = sales.trailing_order_counts(spark, sf001)
    bad = df.where((F.col("order_24H_count") > F.col("order_last_7d_count"))
                   | (F.col("order_last_7d_count") > F.col("order_last_14d_count"))
                   | (F.col("order_last_14d_count") > F.col("order_last_30d_count")))
    assert bad.count() == 0


def test_monthly_sales_sum_to_sku_totals(spark, sf001):
    from shoplake.operators import metrics
    from shoplake.sources.tables import Warehouse
    monthly = (sales.sku_monthly_sales(spark, sf001).groupBy("article_number")
               .agg(F.sum("quantity").alias("q")))
    direct = (metrics.sold_lines(Warehouse(spark, sf001), metrics.DEFAULT_STATUSES)
              .where(F.col("article_number").isNotNull() & F.col("created_date").isNotNull())
              .groupBy("article_number").agg(F.sum("quantity").alias("q")))
    assert monthly.exceptAll(direct).count() == 0 and direct.exceptAll(monthly).count() == 0


def test_approx_distinct_orders_within_tolerance(spark, sf001):
    got = {r.article_number: r.orders for r in sales.distinct_orders_per_sku_approx(spark, sf001).collect()}
    _, rows = duck_rows(reference_sql("distinct_orders_per_sku_exact"), sf001)
    exact = {r[0]: r[1] for r in rows}
    assert set(got) == set(exact)
    within5 = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.15 * v for k, v in exact.items())


def test_unit_profit_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.q: r.value for r in sales.unit_profit_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(reference_sql("unit_gross_profit"), sf001)
    values = sorted(r[3] for r in rows if r[3] is not None)
    n = len(values)
    assert sorted(got) == list(sales.QUANTILES)
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, (q, v)
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
