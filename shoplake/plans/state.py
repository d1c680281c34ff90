"""Current state of the change logs, point-in-time views and status histories."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import versions
from shoplake.session import job_folder, warehouse_folder
from shoplake.sinks.tables import overwrite_table
from shoplake.sources.tables import CHANGE_LOGS, Warehouse, read_table, table_path


def _store(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    return overwrite_table(df, target or f"{warehouse_folder(spark)}/{name}")


def customer_orders_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the current-order table with the newest version of every order."""
    log = Warehouse(spark, root).table("customer_order_log")
    return _store(spark, versions.latest_version(log), "customer_orders_current", target)


def order_items_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the current order-line table with the newest version of every line."""
    log = Warehouse(spark, root).table("order_item_log")
    return _store(spark, versions.latest_version(log), "order_items_current", target)


def purchase_orders_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the current purchase-order table."""
    log = Warehouse(spark, root).table("purchase_order_log")
    return _store(spark, versions.latest_version(log), "purchase_orders_current", target)


def purchase_items_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the current purchase-line table."""
    log = Warehouse(spark, root).table("purchase_item_log")
    return _store(spark, versions.latest_version(log), "purchase_items_current", target)


def bonus_points_earliest(spark: SparkSession, root: str) -> DataFrame:
    """The original version of each profit share: first by order time, then change time."""
    log = Warehouse(spark, root).table("bonus_point_log")
    return versions.current_state(log, "bonus_point_log")


def orders_as_of(spark: SparkSession, root: str,
                 moment=_dt.datetime(2021, 6, 1)) -> DataFrame:
    """Each order as it was known at ``moment``: newest version changed at or before it."""
    log = Warehouse(spark, root).table("customer_order_log")
    return versions.as_of(log, moment)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Per order: versions, first and current status, first and last change, all statuses.

    One aggregation after removing exact duplicates: the first and current versions
    are the min and max of a struct of the tie-order columns (nulls compare lowest),
    so no per-order window or self-join is needed.
    """
    log = Warehouse(spark, root).table("customer_order_log").dropDuplicates()
    ranked = versions.version_struct(log)
    summary = log.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(ranked).alias("first"),
        F.max(ranked).alias("last"),
        F.array_sort(F.collect_set("order_status")).alias("statuses"))
    return summary.select(
        "id", "versions",
        F.col("first.order_status").alias("first_status"),
        F.col("last.order_status").alias("current_status"),
        F.col("first.modified_date").alias("first_modified"),
        F.col("last.modified_date").alias("last_modified"),
        "statuses")


def change_log_compaction(spark: SparkSession, root: str, keep_from=_dt.date(2020, 8, 1), target: str | None = None) -> DataFrame:
    """Write shorter copies of the five change logs, and count each load day's rows before and after.

    The copies go to a new folder, laid out like ``root``, so readers of the original logs are not
    disturbed; they can move to ``target`` when this job has ended.
    """
    target = target or job_folder(spark, "compacted-logs")
    counts = []
    for name in CHANGE_LOGS:
        log = read_table(spark, root, name)
        versions.compacted(log, name, keep_from).write.parquet(table_path(target, name))
        rows = log.select("dt", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
            read_table(spark, target, name).select("dt", F.lit(0).alias("before"), F.lit(1).alias("after")))
        counts.append(rows.groupBy(F.lit(name).alias("table_name"), "dt")
                      .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after")))
    return reduce(DataFrame.unionByName, counts)
