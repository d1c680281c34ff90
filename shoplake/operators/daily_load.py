"""Upkeep of stored current-state and summary tables from newly loaded log rows.

A load folds the new rows into the current orders and lines and finds out which lines now
count differently: those with new rows, and those of orders whose order time became known or
changed. What they added to the summaries before is taken back and what they add now is put
in, so a line that moves to another SKU or order corrects both. No log history is read again.

Stored tables, all in one version that appears at once:

* orders, lines: current state, keyed by id
* sku_days: lines per SKU and order day; sku_last_order: each SKU's last such day
* listing_orders: lines per listing and order of the last 30 days; listing_counts: the trailing
  order counts per listing
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import as_date, day_of, ts_literal
from shoplake.operators.metrics import count_in_windows
from shoplake.operators.versions import newest
from shoplake.sinks.tables import TableVersions, matched, staged
from shoplake.sources.tables import Warehouse

LOADED = "loaded_until"
COUNTED = ["article_number", "listing_id", "customer_order_id"]


def summed(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Line counts after some changes; what no line is left for disappears."""
    rows = changes if stored is None else stored.unionByName(changes)
    keys = [c for c in rows.columns if c != "lines"]
    return rows.groupBy(*keys).agg(F.sum("lines").alias("lines")).where("lines > 0")


def redated_orders(old: DataFrame, new: DataFrame) -> DataFrame:
    """Orders whose order time became known or changed, given the old and new versions of some orders."""
    known = old.select("id", F.col("created_date").alias("was"))
    return (new.join(known, "id", "left")
            .where(~F.col("created_date").eqNullSafe(F.col("was"))).select(F.col("id").alias("customer_order_id")))


def recounted_lines(table: DataFrame, lines: DataFrame, redated: DataFrame) -> DataFrame:
    """Lines that stay as they are but may count differently: those of redated orders without a new version."""
    return matched(matched(table, redated, ["customer_order_id"]), lines, ["id"], "left_anti").select(*COUNTED)


def line_counts(orders: DataFrame, lines: DataFrame, sign: int = 1) -> DataFrame:
    """Dated lines per SKU, listing and order, times ``sign``."""
    orders = orders.where("created_date IS NOT NULL").select(F.col("id").alias("customer_order_id"), "created_date")
    return (lines.join(orders, "customer_order_id")
            .groupBy("article_number", "listing_id", "customer_order_id", "created_date")
            .agg((F.count("*") * sign).alias("lines")))


def last_days(sku_days: DataFrame) -> DataFrame:
    return sku_days.groupBy("article_number").agg(F.max("order_day").alias("order_date_last"))


def load(tables: TableVersions, orders: DataFrame, lines: DataFrame, until) -> None:
    """Bring the stored tables up to date with newly loaded rows of both logs, ``until`` being their last day.

    Loading rows again, or versions older than the stored ones, changes nothing. The listing counts
    are those at midnight as ``until`` begins; after an earlier day is repeated they stay at the last one.
    """
    before, after = tables.draft(), tables.draft()
    first = "orders" not in before.tables
    if first:
        after.replace(newest(None, orders), "id", "orders")
        after.replace(newest(None, lines), "id", "lines")
        changes = line_counts(after.table("orders"), after.table("lines"))
    else:
        orders, lines = staged(orders, "new-orders"), staged(lines, "new-lines")
        # The large tables are read for the few rows that the new ones touch; the steps after that work on those.
        old_lines = staged(matched(before.table("lines"), lines, ["id"]), "old-lines")
        touched = reduce(DataFrame.union, [orders.select("id"), lines.select("customer_order_id"), old_lines.select("customer_order_id")])
        known_orders = staged(matched(before.table("orders"), touched, ["id"]), "known-orders")
        old_orders = matched(known_orders, orders, ["id"])
        new_orders, new_lines = newest(old_orders, orders), newest(old_lines, lines)
        after.amend(orders, ["id"], lambda *_: new_orders, "orders")
        after.amend(lines, ["id"], lambda *_: new_lines, "lines")
        redated = staged(redated_orders(old_orders, new_orders), "redated")
        recounted = staged(recounted_lines(before.table("lines"), lines, redated), "recounted")
        orders_now = matched(known_orders, orders, ["id"], "left_anti").unionByName(new_orders)
        changes = summed_changes(line_counts(known_orders, old_lines.select(*COUNTED).unionByName(recounted), -1)
                                 .unionByName(line_counts(orders_now, new_lines.select(*COUNTED).unionByName(recounted))))
    changes = staged(changes, "changes")

    by_day = summed_changes(changes.where("article_number IS NOT NULL").withColumn("order_day", day_of("created_date"))
                            .select("article_number", "order_day", "lines"))
    if first:
        after.replace(by_day, "article_number", "sku_days")
        after.replace(last_days(after.table("sku_days")), "article_number", "sku_last_order")
    else:
        after.amend(by_day, ["article_number", "order_day"], summed, "sku_days")
        after.amend(by_day, ["article_number"], lambda old, new: last_days(
            matched(after.table("sku_days"), new, ["article_number"])), "sku_last_order")

    until = max(as_date(until).isoformat(), after.notes.get(LOADED, ""))
    at = _dt.datetime.fromisoformat(until)
    recent = F.col("created_date") > ts_literal(at) - F.expr("INTERVAL 30 DAYS")
    after.merge(summed_changes(changes.where(recent & F.col("listing_id").isNotNull()).drop("article_number")),
                "listing_id", lambda old, new: summed(old, new).where(recent), "listing_orders")
    counted = after.table("listing_orders").where(recent & (F.col("created_date") <= ts_literal(at)))
    after.replace(count_in_windows(counted, at), "id", "listing_counts")
    after.notes[LOADED] = until
    after.commit()


def summed_changes(changes: DataFrame) -> DataFrame:
    """Changes of line counts added up; those that cancel out are left out."""
    keys = [c for c in changes.columns if c != "lines"]
    return changes.groupBy(*keys).agg(F.sum("lines").alias("lines")).where("lines != 0")


def loaded_warehouse(tables: TableVersions, root: str | None = None, frames: dict[str, DataFrame] | None = None) -> Warehouse:
    """A warehouse whose metrics, rules and listing counts start from the stored tables, not from the logs."""
    state = tables.draft()
    at = _dt.datetime.fromisoformat(state.notes[LOADED])
    return Warehouse(tables.spark, root, frames, derived={
        "customer_orders_current": state.table("orders"),
        "order_items_current": state.table("lines"),
        "sku_last_order": state.table("sku_last_order"),
        ("trailing_order_counts", str(at)): state.table("listing_counts"),
    })
