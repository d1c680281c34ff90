"""Streaming jobs run over warehouse tables read as file streams.

Each function starts its stream over the input table(s) with a fresh checkpoint
(or the one given), drains what is available, and returns the resulting table. With
``trigger="3 seconds"`` and a landing folder as the source the same functions run
continuously; rerunning with the same checkpoint resumes without loss or double
counting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.documents import COUNTERS
from shoplake.session import job_folder
from shoplake.sinks.documents import KEY, DocumentIndex
from shoplake.sinks.tables import TableVersions
from shoplake.sources.tables import Warehouse, stream_table
from shoplake.streaming import jobs
from shoplake.streaming.common import drain

# Every batch stores its table anew, so a backlog of many files should take few batches.
FILES_PER_BATCH = 100


def _folder(spark: SparkSession, name: str, folder: str | None) -> str:
    return folder or job_folder(spark, name)


def stream_lines_ingest(spark: SparkSession, root: str, folder: str | None = None,
                        trigger: str | None = "available-now",
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Land the line feed into a warehouse table, each row exactly once."""
    folder = _folder(spark, "lines_ingest", folder)
    source = stream_table(spark, root, "feed_lines", max_files_per_trigger=files_per_batch)
    drain(jobs.ingest_lines(source, f"{folder}/table", f"{folder}/checkpoint", trigger))
    return spark.read.schema(source.schema).parquet(f"{folder}/table")


def order_log_stream_merge(spark: SparkSession, root: str, folder: str | None = None,
                           trigger: str | None = "available-now",
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the current-order table up to date from the order change log as a stream."""
    folder = _folder(spark, "order_merge", folder)
    source = stream_table(spark, root, "customer_order_log", max_files_per_trigger=files_per_batch)
    drain(jobs.merge_order_log(source, f"{folder}/table", f"{folder}/checkpoint", trigger))
    return TableVersions(spark, f"{folder}/table").current(schema=source.schema)


def stream_word_count(spark: SparkSession, root: str, folder: str | None = None,
                      trigger: str | None = "available-now",
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running word counts over the line feed."""
    folder = _folder(spark, "word_count_stream", folder)
    source = stream_table(spark, root, "feed_lines", max_files_per_trigger=files_per_batch)
    drain(jobs.running_word_count(source, f"{folder}/table", f"{folder}/checkpoint", trigger=trigger))
    current = TableVersions(spark, f"{folder}/table").current(schema="word string, count bigint")
    return current if current is not None else spark.createDataFrame([], "word string, count bigint")


def stream_watchlist_match(spark: SparkSession, root: str, folder: str | None = None,
                           trigger: str | None = "available-now",
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per batch, the distinct feed lines in the watchlist (re-read every batch); returns
    the distinct values of all batches' matches."""
    folder = _folder(spark, "watchlist_match", folder)
    source = stream_table(spark, root, "feed_lines", max_files_per_trigger=files_per_batch)
    wh = Warehouse(spark, root)
    drain(jobs.watchlist_matches(source, lambda: wh.table("watch_list"), f"{folder}/matches",
                                 f"{folder}/checkpoint", trigger))
    try:
        return spark.read.parquet(f"{folder}/matches").select("value").distinct()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], "value string")
        raise


def stream_watchlist_hits(spark: SparkSession, root: str, folder: str | None = None,
                          trigger: str | None = "available-now",
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per watched value: matching feed lines, first and last arrival."""
    folder = _folder(spark, "watchlist_hits", folder)
    source = stream_table(spark, root, "feed_lines", max_files_per_trigger=files_per_batch)
    watch = Warehouse(spark, root).table("watch_list")
    drain(jobs.watchlist_hits(source, watch, f"{folder}/table", f"{folder}/checkpoint", trigger))
    schema = "value string, hits bigint, first_arrived timestamp_ntz, last_arrived timestamp_ntz"
    current = TableVersions(spark, f"{folder}/table").current(schema=schema)
    return current if current is not None else spark.createDataFrame([], schema)


def listing_counts_stream(spark: SparkSession, root: str, folder: str | None = None,
                          at=_dt.datetime(2021, 9, 1), index: str | None = None,
                          trigger: str | None = "available-now",
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Order counters of a listing index, kept current from the order and line logs read as streams.

    ``index`` is the listing index to update; by default a new one is made. Returns the listings
    with an order in the last 30 days.
    """
    folder = _folder(spark, "listing_counts_stream", folder)
    orders = stream_table(spark, root, "customer_order_log", max_files_per_trigger=files_per_batch)
    lines = stream_table(spark, root, "order_item_log", max_files_per_trigger=files_per_batch)
    listings = DocumentIndex(spark, index or f"{folder}/listing_index")
    drain(jobs.listing_counters(orders, lines, listings, folder, f"{folder}/checkpoint", at, trigger))
    current = listings.current()
    if current is None:
        return spark.createDataFrame([], ", ".join(["id string", *[f"{c} bigint" for c in COUNTERS]]))
    return current.where("order_last_30d_count > 0").select(F.col(KEY).alias("id"), *COUNTERS)
