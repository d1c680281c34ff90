"""Data-quality jobs over the change logs, current lines and snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.operators.metrics import current_lines
from shoplake.operators.versions import latest_version
from shoplake.session import warehouse_folder
from shoplake.sinks.tables import overwrite_table
from shoplake.sources.tables import CHANGE_LOGS, Warehouse

TIE_TABLES = ("customer_order_log", "order_item_log", "purchase_order_log", "purchase_item_log")


def change_log_quality(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Row, duplicate, id, late-load and tie counts of the five change logs, stored as a report."""
    report = quality.change_log_quality(Warehouse(spark, root), CHANGE_LOGS)
    return overwrite_table(report, target or f"{warehouse_folder(spark)}/change_log_quality")


def version_ties(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose newest version is ambiguous on change time, per change log."""
    wh = Warehouse(spark, root)
    return reduce(DataFrame.unionByName, [quality.version_ties(wh.table(t), t) for t in TIE_TABLES])


def late_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row counts by change log and load delay in days."""
    wh = Warehouse(spark, root)
    return reduce(DataFrame.unionByName, [quality.late_rows(wh.table(t), t) for t in CHANGE_LOGS])


def orphan_order_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quarantine current order lines whose order id never appears in the order log."""
    wh = Warehouse(spark, root)
    known = wh.table("customer_order_log").select(F.col("id").alias("customer_order_id"))
    orphans = current_lines(wh).join(known, "customer_order_id", "left_anti")
    orphans = orphans.select(*wh.table("order_item_log").columns)
    return overwrite_table(orphans, target or f"{warehouse_folder(spark)}/order_items_quarantine")


def unknown_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKU codes on current lines matching no snapshot SKU, and whether trim + upper-case would."""
    wh = Warehouse(spark, root)
    known = wh.table("sku_info_daily").select("article_number").distinct()
    codes = (current_lines(wh).where(F.col("article_number").isNotNull())
             .groupBy("article_number").agg(F.count(F.lit(1)).alias("lines"))
             .join(known, "article_number", "left_anti"))
    fixed = F.upper(F.regexp_replace("article_number", r"(?U)^\s+|\s+$", ""))
    hints = known.select(F.col("article_number").alias("fixed"), F.lit(True).alias("hit"))
    return (codes.withColumn("fixed", fixed).join(hints, "fixed", "left")
            .select("article_number", "lines", F.coalesce(F.col("hit"), F.lit(False)).alias("fixable")))


def duplicate_purchase_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Purchase order numbers held by two or more current purchase orders, with their ids."""
    current = latest_version(Warehouse(spark, root).table("purchase_order_log"))
    return (current.groupBy("purchase_order_no")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n") >= 2).select("purchase_order_no", "ids"))


def snapshot_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot (day, SKU) keys appearing more than once, repeats told from conflicts."""
    return quality.snapshot_key_conflicts(Warehouse(spark, root).table("sku_info_daily"))
