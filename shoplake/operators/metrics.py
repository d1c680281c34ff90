"""Per-SKU sales, profit and purchasing metrics over the change logs.

Every metric starts from version-reduced logs (``operators.versions``) and ends in a
``groupBy`` on the SKU with partial aggregation before the shuffle, so a SKU holding
a large share of all order lines is pre-summed on the map side. Joins to the one-row
per SKU anchor tables are left to Spark: AQE turns them into broadcast joins when the
measured side is under the broadcast threshold and splits skewed partitions
otherwise; nothing is broadcast on an unchecked size.

Money is summed as decimals (``decimal(18,4)`` sums to ``decimal(28,4)``) so results
do not depend on partition order.
"""

from __future__ import annotations

import datetime as _dt
import decimal
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import date_literal, day_of, months_back, ts_literal
from shoplake.operators.versions import current_state, earliest_version, latest_version, versions_per_window
from shoplake.sources.tables import Warehouse

DEFAULT_STATUSES = ("PAID", "SHIPPED", "DELIVERED")
DEFAULT_AS_OF = _dt.date(2021, 9, 1)
PURCHASE_ORDER_FEE = decimal.Decimal("2.2")


def current_orders(wh: Warehouse) -> DataFrame:
    return wh.derived("customer_orders_current", lambda: latest_version(wh.table("customer_order_log")))


def current_lines(wh: Warehouse) -> DataFrame:
    return wh.derived("order_items_current", lambda: latest_version(wh.table("order_item_log")))


def original_shares(wh: Warehouse) -> DataFrame:
    return wh.derived("bonus_points_earliest",
                      lambda: current_state(wh.table("bonus_point_log"), "bonus_point_log"))


def versions_of_windows(wh: Warehouse, table: str, as_of, months: Iterable[int], newest: bool = True) -> DataFrame:
    """Version of each id chosen among the rows loaded since each of several cutoffs, in one pass.

    Adds ``window_months``, the window that a version is for.
    """
    spans = tuple(sorted(set(months)))
    return wh.derived(("windows", table, str(as_of), spans, newest), lambda: versions_per_window(
        wh.table(table), {m: months_back(as_of, m) for m in spans}, newest=newest, label="window_months"))


def window_versions(wh: Warehouse, table: str, as_of, months: int, newest: bool = True) -> DataFrame:
    """Version of each id chosen among the rows of ``table`` loaded since the cutoff."""
    def build():
        recent = wh.table(table).where(F.col("dt") >= months_back(as_of, months))
        return latest_version(recent) if newest else earliest_version(recent)
    return wh.derived(("window", table, str(as_of), int(months), newest), build)


def window_orders(wh: Warehouse, statuses: Sequence[str], as_of, months: int,
                  newest: bool = True) -> DataFrame:
    """Ids of orders whose version chosen among rows loaded since the cutoff has a listed status.

    The ``dt`` filter comes first, then the version choice, then the status test:
    an order paid and later cancelled is judged by its cancelled version.
    """
    chosen = window_versions(wh, "customer_order_log", as_of, months, newest)
    return (chosen.where(F.col("order_status").isin(list(statuses)))
            .select(F.col("id").alias("customer_order_id")))


def window_lines(wh: Warehouse, statuses: Sequence[str], as_of, months: int) -> DataFrame:
    """Newest versions, among rows loaded since the cutoff, of lines of kept orders."""
    lines = window_versions(wh, "order_item_log", as_of, months)
    return lines.join(window_orders(wh, statuses, as_of, months), "customer_order_id", "left_semi")


def window_quantity(wh: Warehouse, statuses: Sequence[str], as_of, months: int) -> DataFrame:
    """Units sold per SKU in the window: ``article_number, quantity``."""
    return (window_lines(wh, statuses, as_of, months)
            .where(F.col("article_number").isNotNull())
            .groupBy("article_number")
            .agg(F.sum("quantity").alias("quantity")))


def avg_monthly_sales(wh: Warehouse, statuses: Sequence[str] = DEFAULT_STATUSES,
                      as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Units per month: summed quantity divided by the window length in months."""
    return window_quantity(wh, statuses, as_of, months).select(
        "article_number",
        (F.col("quantity").cast("double") / F.lit(float(months))).alias("avg_monthly_sales"))


def total_gross_profit(wh: Warehouse, statuses: Sequence[str] = DEFAULT_STATUSES,
                       as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return (window_lines(wh, statuses, as_of, months)
            .where(F.col("article_number").isNotNull())
            .groupBy("article_number")
            .agg(F.sum("grossprofit").alias("total_gross_profit")))


def sold_lines(wh: Warehouse, statuses: Sequence[str] | None = None) -> DataFrame:
    """Newest line versions joined to their order's newest version, over all history.

    Adds the order's ``created_date``, its day ``order_day`` (both null when unknown) and ``order_status``.
    With ``statuses`` only orders whose current status is listed are kept.
    """
    orders = current_orders(wh)
    if statuses is not None:
        orders = orders.where(F.col("order_status").isin(list(statuses)))
    orders = orders.select(F.col("id").alias("customer_order_id"), "created_date", "order_status",
                           day_of("created_date").alias("order_day"))
    return current_lines(wh).join(orders, "customer_order_id")


def sku_last_order(wh: Warehouse) -> DataFrame:
    """Last calendar day each SKU was ordered, any status, all history."""
    return wh.derived("sku_last_order", lambda: (
        sold_lines(wh)
        .where(F.col("article_number").isNotNull() & F.col("order_day").isNotNull())
        .groupBy("article_number")
        .agg(F.max("order_day").alias("order_date_last"))))


def anchored(facts: DataFrame, last_order: DataFrame, day_col: str, months: int) -> DataFrame:
    """Facts dated within the ``months`` ending at each SKU's own last order day, inclusive."""
    anchor = F.col("order_date_last")
    return (facts.join(last_order.select("article_number", "order_date_last"), "article_number")
            .where(F.col(day_col).between(months_back(anchor, months), anchor)))


def unit_gross_profit_parts(wh: Warehouse, statuses: Sequence[str] = DEFAULT_STATUSES,
                            months: int = 6, last_order: DataFrame | None = None) -> DataFrame:
    """``article_number, gross_profit, quantity`` over each SKU's final ``months``."""
    last_order = sku_last_order(wh) if last_order is None else last_order
    # One row per SKU and day before the join on the SKU, so a SKU with very many lines stays small there.
    days = (sold_lines(wh, statuses).where(F.col("article_number").isNotNull())
            .groupBy("article_number", "order_day")
            .agg(F.sum("grossprofit").alias("gross_profit"), F.sum("quantity").alias("quantity")))
    return (anchored(days, last_order, "order_day", months)
            .groupBy("article_number")
            .agg(F.sum("gross_profit").cast("decimal(28,4)").alias("gross_profit"), F.sum("quantity").alias("quantity")))


def unit_gross_profit(wh: Warehouse, statuses: Sequence[str] = DEFAULT_STATUSES,
                      months: int = 6, last_order: DataFrame | None = None) -> DataFrame:
    """Gross profit per unit: a ratio of sums, null when no units were sold."""
    parts = unit_gross_profit_parts(wh, statuses, months, last_order)
    return parts.select(
        "article_number", "gross_profit", "quantity",
        F.try_divide(F.col("gross_profit").cast("double"), F.col("quantity")).alias("unit_gross_profit"))


def purchase_order_cost(wh: Warehouse, months: int = 3, fee: decimal.Decimal = PURCHASE_ORDER_FEE,
                        last_order: DataFrame | None = None) -> DataFrame:
    """Distinct purchase orders placed in the ``months`` up to each SKU's last sale, times a fee."""
    last_order = sku_last_order(wh) if last_order is None else last_order
    lines = (wh.derived("purchase_items_current", lambda: latest_version(wh.table("purchase_item_log")))
             .where(F.col("article_number").isNotNull() & F.col("purchase_order_no").isNotNull())
             .select("purchase_order_no", "article_number"))
    orders = (wh.derived("purchase_orders_current", lambda: latest_version(wh.table("purchase_order_log")))
              .select("purchase_order_no", day_of("purchase_date").alias("purchase_day")))
    placed = lines.join(orders, "purchase_order_no").distinct()
    pairs = anchored(placed, last_order, "purchase_day", months)
    counted = pairs.groupBy("article_number").agg(
        F.count_distinct("purchase_order_no").alias("purchase_orders"))
    return counted.select(
        "article_number", "purchase_orders",
        (F.col("purchase_orders").cast("decimal(20,0)") * F.lit(fee)).cast("decimal(22,1)")
        .alias("purchase_cost"))


def profit_and_freight(wh: Warehouse, statuses: Sequence[str] = DEFAULT_STATUSES,
                       as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Summed profit and freight shares of lines whose order's first in-window version is listed.

    Shares keep their original version (first by order time); orders are judged by
    their earliest version among rows loaded since the cutoff. Shares without a
    freight share are dropped with their profit.
    """
    orders = window_orders(wh, statuses, as_of, months, newest=False)
    shares = (original_shares(wh)
              .where(F.col("weight_share_in_order").isNotNull() & F.col("article_number").isNotNull())
              .join(orders, "customer_order_id", "left_semi"))
    return shares.groupBy("article_number").agg(
        F.sum("profit").alias("profit"), F.sum("weight_share_in_order").alias("freight"))


def net_margin(wh: Warehouse, statuses: Sequence[str] = DEFAULT_STATUSES,
               as_of=DEFAULT_AS_OF, months: int = 12,
               last_order: DataFrame | None = None) -> DataFrame:
    """Profit minus freight minus purchase order cost, for SKUs with both inputs."""
    pf = profit_and_freight(wh, statuses, as_of, months)
    cost = purchase_order_cost(wh, last_order=last_order)
    return pf.join(cost.select("article_number", "purchase_cost"), "article_number").select(
        "article_number", "profit", "freight", "purchase_cost",
        (F.col("profit") - F.col("freight") - F.col("purchase_cost")).cast("decimal(38,4)")
        .alias("net_margin"))


def sku_monthly_sales(wh: Warehouse, statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Units, gross profit, distinct orders and lines per SKU and order month.

    Two-level aggregation: first per (SKU, month, order), then per (SKU, month), which
    counts distinct orders without an expand step and keeps a hot SKU's rows spread
    over the order key in the first shuffle.
    """
    lines = (sold_lines(wh, statuses)
             .where(F.col("article_number").isNotNull() & F.col("created_date").isNotNull())
             .withColumn("month", F.trunc("order_day", "month")))
    per_order = lines.groupBy("article_number", "month", "customer_order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("grossprofit").alias("grossprofit"),
        F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("article_number", "month").agg(
        F.sum("quantity").alias("quantity"), F.sum("grossprofit").cast("decimal(28,4)").alias("grossprofit"),
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"))


def sku_topic(wh: Warehouse, as_of=DEFAULT_AS_OF,
              statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Per-SKU summary: snapshot attributes, first and last order day, lifetime sales."""
    snap = (wh.table("sku_info_daily").where(F.col("dt") == date_literal(as_of))
            .groupBy("article_number")
            .agg(F.max("launch_time").alias("launch_time"), F.max("item_status").alias("item_status")))
    dates = (sold_lines(wh)
             .where(F.col("article_number").isNotNull() & F.col("order_day").isNotNull())
             .groupBy("article_number")
             .agg(F.min("order_day").alias("first_order_date"),
                  F.max("order_day").alias("order_date_last")))
    totals = (sold_lines(wh, statuses).where(F.col("article_number").isNotNull())
              .groupBy("article_number")
              .agg(F.sum("quantity").alias("total_quantity"),
                   F.sum("grossprofit").alias("total_grossprofit")))
    return (snap.join(dates, "article_number", "left").join(totals, "article_number", "left")
            .select("article_number", "launch_time", "item_status", "first_order_date",
                    "order_date_last", "total_quantity", "total_grossprofit"))


def trailing_order_counts(wh: Warehouse, at="2021-09-01 00:00:00") -> DataFrame:
    """Distinct orders per listing created in the 24 hours and 7, 14 and 30 days up to ``at``.

    Windows are half-open, ``(at - w, at]``; orders after ``at`` never count. The
    orders are cut to the 30-day window before the join, and the counts are taken
    in two steps (per listing and order, then per listing) so no distinct-set state
    is held per listing.
    """
    def build():
        end = ts_literal(at)
        created = F.col("created_date")
        orders = (current_orders(wh).where((created > end - F.expr("INTERVAL 30 DAYS")) & (created <= end))
                  .select(F.col("id").alias("customer_order_id"), "created_date"))
        lines = (current_lines(wh).where(F.col("listing_id").isNotNull())
                 .select("listing_id", "customer_order_id"))
        return count_in_windows(lines.join(orders, "customer_order_id"), at)
    return wh.derived(("trailing_order_counts", str(at)), build)


def count_in_windows(lines: DataFrame, at) -> DataFrame:
    """Distinct orders per listing in four windows up to ``at``; ``lines`` hold a listing's lines of 30 days."""
    end = ts_literal(at)
    per_order = lines.groupBy("listing_id", "customer_order_id").agg(F.max("created_date").alias("created_date"))

    def within(interval: str):
        return F.count_if(F.col("created_date") > end - F.expr(f"INTERVAL {interval}"))

    return per_order.groupBy(F.col("listing_id").alias("id")).agg(
        within("24 HOURS").alias("order_24H_count"),
        within("7 DAYS").alias("order_last_7d_count"),
        within("14 DAYS").alias("order_last_14d_count"),
        F.count(F.lit(1)).alias("order_last_30d_count"))
