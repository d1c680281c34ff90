"""The per-SKU metrics that retirement rules test, for all rules of a run in shared passes.

A metric depends on a list of order statuses and a number of months. The distinct pairs that the
rules of a run ask for form a small table, which is joined to the orders; so each change log is
read and shuffled once, however many rules there are. A list of statuses is named by its
``statuses`` key, the sorted statuses joined by commas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import metrics
from shoplake.sources.tables import Warehouse

Wanted = set[tuple[tuple[str, ...], int]]  # pairs of order statuses and months
KEY = ["statuses", "months", "article_number"]


def statuses_key(statuses: Iterable[str]) -> str:
    return ",".join(sorted(set(statuses)))


def _by_status(wh: Warehouse, wanted: Wanted) -> DataFrame:
    """A row per wanted pair and order status."""
    rows = sorted({(statuses_key(s), months, status) for s, months in wanted for status in s})
    return wh.spark.createDataFrame(rows, "statuses string, months int, order_status string")


def _window_orders(wh: Warehouse, as_of, wanted: Wanted, newest: bool) -> DataFrame:
    orders = metrics.versions_of_windows(wh, "customer_order_log", as_of, {m for _, m in wanted}, newest)
    return (orders.withColumnRenamed("window_months", "months").join(_by_status(wh, wanted), ["months", "order_status"])
            .select(F.col("id").alias("customer_order_id"), "months", "statuses"))


def window_sales(wh: Warehouse, as_of, wanted: Wanted) -> DataFrame:
    """Units and gross profit of each trailing window: ``statuses, months, article_number, quantity, total_profit``."""
    lines = (metrics.versions_of_windows(wh, "order_item_log", as_of, {m for _, m in wanted})
             .withColumnRenamed("window_months", "months").where(F.col("article_number").isNotNull()))
    return (lines.join(_window_orders(wh, as_of, wanted, True), ["customer_order_id", "months"]).groupBy(*KEY)
            .agg(F.sum("quantity").alias("quantity"), F.sum("grossprofit").alias("total_profit")))


def late_profit(wh: Warehouse, wanted: Wanted) -> DataFrame:
    """Gross profit and units over the last months of each SKU: ``..., gross_profit, quantity``."""
    days = (metrics.sold_lines(wh).where(F.col("article_number").isNotNull())
            .groupBy("article_number", "order_status", "order_day")
            .agg(F.sum("grossprofit").alias("gross_profit"), F.sum("quantity").alias("quantity")))
    last = F.col("order_date_last")
    return (days.join(_by_status(wh, wanted), "order_status").join(metrics.sku_last_order(wh), "article_number")
            .where(F.col("order_day").between(F.add_months(last, -F.col("months")), last)).groupBy(*KEY)
            .agg(F.sum("gross_profit").cast("decimal(28,4)").alias("gross_profit"), F.sum("quantity").alias("quantity")))


def window_margins(wh: Warehouse, as_of, wanted: Wanted) -> DataFrame:
    """Profit less freight and purchase cost of each trailing window: ``..., net_margin``."""
    shares = metrics.original_shares(wh).where("weight_share_in_order IS NOT NULL AND article_number IS NOT NULL")
    sums = (shares.join(_window_orders(wh, as_of, wanted, False), "customer_order_id").groupBy(*KEY)
            .agg(F.sum("profit").alias("profit"), F.sum("weight_share_in_order").alias("freight")))
    cost = metrics.purchase_order_cost(wh).select("article_number", "purchase_cost")
    return sums.join(cost, "article_number").select(
        *KEY, (F.col("profit") - F.col("freight") - F.col("purchase_cost")).cast("decimal(38,4)").alias("net_margin"))
