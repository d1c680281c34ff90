"""Product snapshot jobs: one day's snapshot, previews, pages, facets and SKU filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import date_literal, months_back
from shoplake.operators import metrics
from shoplake.operators.metrics import DEFAULT_AS_OF
from shoplake.operators.paging import page, top_k
from shoplake.sources.tables import Warehouse

SNAPSHOT_COLUMNS = ["article_number", "sku_name", "brand", "category", "launch_time", "item_status", "dt"]


def snapshot_rows(spark: SparkSession, root: str, day=DEFAULT_AS_OF) -> DataFrame:
    """All rows of one snapshot day (the ``dt`` filter prunes to that partition)."""
    return Warehouse(spark, root).table("sku_info_daily").where(F.col("dt") == date_literal(day))


def sku_snapshot_on_day(spark: SparkSession, root: str, day=DEFAULT_AS_OF) -> DataFrame:
    """One day's snapshot without repeated rows; no fallback to other days."""
    return snapshot_rows(spark, root, day).distinct()


def sku_snapshot_preview(spark: SparkSession, root: str, day=DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a day's snapshot, ordered by every column (a top-k, not a sort)."""
    rows = snapshot_rows(spark, root, day)
    return top_k(rows, [F.col(c).asc_nulls_first() for c in rows.columns], n)


def sku_catalog_page(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, page_no: int = 3,
                     size: int = 50) -> DataFrame:
    """One page of the day's distinct snapshot rows in article number order, with ranks."""
    rows = snapshot_rows(spark, root, as_of).distinct().drop("dt")
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    return page(rows, order, page_no, size, rank_col="rank")


def facet_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` brands with the most distinct SKUs in the day's snapshot."""
    rows = snapshot_rows(spark, root, as_of).where(F.col("brand").isNotNull())
    counts = (rows.select("brand", "article_number").distinct()
              .groupBy("brand").agg(F.count(F.lit(1)).alias("skus")))
    return top_k(counts, [F.col("skus").desc(), F.col("brand").asc()], k)


def aged_skus(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """SKUs of the day's snapshot launched strictly before the cutoff."""
    return (snapshot_rows(spark, root, as_of)
            .where(F.col("launch_time") < months_back(as_of, months))
            .select("article_number").distinct())


def dormant_skus(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """SKUs whose last order day is strictly before the cutoff."""
    last = metrics.sku_last_order(Warehouse(spark, root))
    return last.where(F.col("order_date_last") < months_back(as_of, months))


def active_skus(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """SKUs whose last order day is strictly after the cutoff (no upper bound)."""
    last = metrics.sku_last_order(Warehouse(spark, root))
    return last.where(F.col("order_date_last") > months_back(as_of, months))


def skus_with_item_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, status: int = 1) -> DataFrame:
    """SKUs with a snapshot row on ``as_of`` carrying ``status``."""
    return (snapshot_rows(spark, root, as_of).where(F.col("item_status") == F.lit(status))
            .select("article_number").distinct())
