"""Keyword search over sale details: totals, pages, brand facets and daily hit counts.

A sale detail is a current order line with its order's date and its product's title
and brand from the day's snapshot. The keyword test runs on the snapshot (one row
per SKU) before the join, so only lines of matching SKUs are carried into the join
with orders; the lines are never tokenized.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import date_literal
from shoplake.functions.text import matches_keyword
from shoplake.operators.metrics import current_lines, current_orders
from shoplake.operators.paging import page, top_k
from shoplake.session import job_folder
from shoplake.sinks.documents import KEY, DocumentIndex
from shoplake.sources.tables import Warehouse

DEFAULT_DAY = _dt.date(2021, 8, 20)
DEFAULT_KEYWORD = "storage box"
SNAPSHOT_DAY = _dt.date(2021, 9, 1)
DETAILS = ["sale_date", "customer_order_id", "platform", "order_status", "article_number", "listing_id", "quantity",
           "grossprofit", "title", "brand", "category"]


def products(wh: Warehouse, snapshot_day=SNAPSHOT_DAY) -> DataFrame:
    """``article_number, title, brand, category`` from each SKU's greatest snapshot row of the day."""
    rows = wh.table("sku_info_daily").where(F.col("dt") == date_literal(snapshot_day))
    best = rows.groupBy("article_number").agg(F.max(F.struct(*rows.columns)).alias("row"))
    return best.select("article_number", F.col("row.sku_name").alias("title"), "row.brand", "row.category")


def sale_details(wh: Warehouse, keyword: str | None = None, snapshot_day=SNAPSHOT_DAY) -> DataFrame:
    """``id, sale_date, article_number, title, brand`` of current lines with a dated order.

    With ``keyword`` only lines whose product title holds every keyword token remain.
    """
    titles = products(wh, snapshot_day).drop("category")
    lines = current_lines(wh).select("id", "customer_order_id", "article_number")
    if keyword is not None:
        titles = titles.where(matches_keyword("title", keyword))
        lines = lines.join(titles, "article_number")
    else:
        lines = lines.join(titles, "article_number", "left")
    orders = (current_orders(wh).where(F.col("created_date").isNotNull())
              .select(F.col("id").alias("customer_order_id"), F.to_date("created_date").alias("sale_date")))
    return lines.join(orders, "customer_order_id").select("id", "sale_date", "article_number", "title", "brand")


def _matches_on(spark, root, day, keyword, index: str | None = None) -> DataFrame:
    """A day's matching sale lines, from the stored index in folder ``index`` if given."""
    if index:
        details = DocumentIndex(spark, index).current().where(matches_keyword("title", keyword)).withColumnRenamed("_id", "id")
    else:
        details = sale_details(Warehouse(spark, root), keyword)
    return details.where(F.col("sale_date") == date_literal(day)).select("id", "sale_date", "article_number", "title", "brand")


def sale_detail_index_build(spark: SparkSession, root: str, snapshot_day=SNAPSHOT_DAY, index: str | None = None) -> DataFrame:
    """Store one document per current sale line with its order and product; returns the whole index.

    Searches that are given the index's folder read it instead of rebuilding the current state.
    The title, brand and category come from the greatest row of the SKU in the day's snapshot.
    """
    wh = Warehouse(spark, root)
    orders = (current_orders(wh).where("created_date IS NOT NULL")
              .select(F.col("id").alias("customer_order_id"), F.to_date("created_date").alias("sale_date"), "platform", "order_status"))
    lines = current_lines(wh).join(orders, "customer_order_id").join(products(wh, snapshot_day), "article_number", "left")
    target = DocumentIndex(spark, index or job_folder(spark, "sale_details"))
    stored = target.index(lines.select(F.col("id").alias(KEY), *DETAILS))
    return stored.select(F.col(KEY).alias("id"), *DETAILS)


def sale_detail_search_total(spark: SparkSession, root: str, day=DEFAULT_DAY,
                             keyword: str = DEFAULT_KEYWORD, index: str | None = None) -> DataFrame:
    """Number of the day's sale lines whose title holds every keyword token."""
    return _matches_on(spark, root, day, keyword, index).agg(F.count(F.lit(1)).alias("total"))


def sale_detail_search_page(spark: SparkSession, root: str, day=DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
                            page_no: int = 2, size: int = 3, index: str | None = None) -> DataFrame:
    """One page of the day's matching sale lines in id order."""
    return page(_matches_on(spark, root, day, keyword, index), [F.col("id").asc()], page_no, size)


def sale_detail_search_facets(spark: SparkSession, root: str, day=DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
                              field: str = "brand", k: int = 5, index: str | None = None) -> DataFrame:
    """The ``k`` most frequent values of ``field`` among the day's matching sale lines."""
    hits = (_matches_on(spark, root, day, keyword, index).where(F.col(field).isNotNull())
            .groupBy(field).agg(F.count(F.lit(1)).alias("hits")))
    return top_k(hits, [F.col("hits").desc(), F.col(field).asc()], k)


def keyword_match_sales(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matching sale lines per day, over all days."""
    return (sale_details(Warehouse(spark, root), keyword)
            .groupBy("sale_date").agg(F.count(F.lit(1)).alias("hits")))
