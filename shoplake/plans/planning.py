"""Jobs that support delisting and buying: backtests, stock, joint sales and forecasts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import date_literal
from shoplake.operators import metrics, planning
from shoplake.operators import rules as R
from shoplake.operators.metrics import DEFAULT_AS_OF, DEFAULT_STATUSES
from shoplake.sources.tables import CHANGE_LOGS, Warehouse


def retirement_backtest(spark: SparkSession, root: str, as_of=_dt.date(2021, 3, 1), end=DEFAULT_AS_OF) -> DataFrame:
    """SKUs that today's valid rules would have retired on ``as_of``, and what they sold until ``end``.

    The rules see only log rows loaded by ``as_of``. Product snapshots are kept for recent days only,
    so that of ``end`` stands in for the one of ``as_of``.
    """
    now = Warehouse(spark, root)
    past = {name: now.table(name).where(F.col("dt") <= date_literal(as_of)) for name in CHANGE_LOGS}
    past["sku_info_daily"] = now.table("sku_info_daily").where(F.col("dt") == date_literal(end)).withColumn("dt", date_literal(as_of))
    retired = R.run_rules(R.RuleContext(Warehouse(spark, root, past), as_of), R.valid_rules(now.table("sku_rule")))
    later = (metrics.sold_lines(now, DEFAULT_STATUSES)
             .where((F.col("order_day") > date_literal(as_of)) & (F.col("order_day") <= date_literal(end)))
             .groupBy("article_number").agg(F.sum("quantity").alias("quantity"), F.sum("grossprofit").alias("grossprofit")))
    return retired.join(later, "article_number", "left").select(
        "id", "article_number", F.coalesce("quantity", F.lit(0).cast("long")).alias("later_quantity"),
        F.coalesce("grossprofit", F.lit(0)).cast("decimal(28,4)").alias("later_grossprofit"))


def sku_stock_value(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unsold units of each purchased SKU and what they cost, before it is delisted."""
    return planning.stock_value(Warehouse(spark, root), as_of)


def skus_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which SKUs sell in the same orders, and in what share of them."""
    return planning.bought_together(Warehouse(spark, root))


def sku_sales_forecast(spark: SparkSession, root: str, first_month=_dt.date(2021, 6, 1)) -> DataFrame:
    """Expected units per SKU for three months, from the sales before them."""
    return planning.sales_forecast(Warehouse(spark, root), first_month)
