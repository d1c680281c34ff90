"""The nightly load: stored current state and summaries, kept up to date day by day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import as_date, date_literal
from shoplake.operators.daily_load import LOADED, load
from shoplake.session import job_folder
from shoplake.sinks.tables import TableVersions, staged
from shoplake.sources.tables import Warehouse


def warehouse_day_load(spark: SparkSession, root: str, first=_dt.date(2021, 8, 26), last=_dt.date(2021, 9, 1),
                       folder: str | None = None, days_per_run: int = 1, parts: int = 8) -> DataFrame:
    """Load the order and line logs day by day into stored tables; returns the last order day per SKU.

    New tables start from all rows loaded before ``first``. Each run then reads only the rows of
    its own load days. ``folder`` holds the tables of earlier nights, to go on from them; other
    jobs take it as their ``stored`` argument. ``parts`` should grow with the tables, so that a part stays
    small enough for one task.
    """
    tables = TableVersions(spark, folder or job_folder(spark, "warehouse"), parts)
    logs = [Warehouse(spark, root).table(name) for name in ("customer_order_log", "order_item_log")]
    start, end = as_date(first), as_date(last)
    if LOADED not in tables.draft().notes:
        load(tables, *[log.where(F.col("dt") < date_literal(start)) for log in logs], start - _dt.timedelta(days=1))
    if start + _dt.timedelta(days=days_per_run) <= end:
        # Several runs: the logs are read once for all of them.
        logs = [staged(log.where(F.col("dt").between(date_literal(start), date_literal(end))), "new-days", by="dt") for log in logs]
    while start <= end:
        until = min(start + _dt.timedelta(days=days_per_run - 1), end)
        load(tables, *[log.where(F.col("dt").between(date_literal(start), date_literal(until))) for log in logs], until)
        start = until + _dt.timedelta(days=1)
    return tables.current(name="sku_last_order")
