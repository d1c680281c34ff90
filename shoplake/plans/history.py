"""Histories for trend charts and for looking up a product as it was on a day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import history
from shoplake.operators.metrics import current_lines, current_orders
from shoplake.sources.tables import Warehouse

ATTRIBUTES = ["sku_name", "brand", "category", "launch_time", "item_status"]


def listing_counts_history(spark: SparkSession, root: str, first=_dt.date(2021, 6, 1),
                           last=_dt.date(2021, 9, 1)) -> DataFrame:
    """The trailing order counters of every listing at the start of each day from ``first`` to ``last``.

    All days judge orders and lines by their current versions. A listing has rows for the days on
    which it had an order in the 30 days before.
    """
    wh = Warehouse(spark, root)
    orders = current_orders(wh).where("created_date IS NOT NULL").select(F.col("id").alias("customer_order_id"), "created_date")
    lines = current_lines(wh).where("listing_id IS NOT NULL").select("listing_id", "customer_order_id")
    return history.daily_counts(lines.join(orders, "customer_order_id"), first, last)


def sku_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily product snapshots as periods: one row per SKU and time in which nothing about it changed."""
    return history.attribute_periods(Warehouse(spark, root).table("sku_info_daily"), "article_number", ATTRIBUTES)
