"""Listing counter jobs: publish trailing order counts onto listing documents and zero stale ones."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.json import json_object, scrub_line_breaks
from shoplake.operators import documents as D
from shoplake.operators.daily_load import loaded_warehouse
from shoplake.operators.metrics import DEFAULT_AS_OF, trailing_order_counts
from shoplake.plans.retirement import rule_batch
from shoplake.session import job_folder
from shoplake.sinks.documents import KEY, DocumentIndex
from shoplake.sinks.tables import TableVersions
from shoplake.sources.documents import document_scan
from shoplake.sources.tables import Warehouse

DEFAULT_AT = _dt.datetime(2021, 9, 1)
OUTPUT = ["id", "title", *D.COUNTERS]


def listing_index(spark: SparkSession, root: str, index: str | None = None) -> DocumentIndex:
    """A listing index; a new one is created from the loaded listing documents when missing.

    Documents are kept with every top-level field as a column (schema inferred from
    all documents), so an upsert can replace some fields and keep the others.
    """
    target = DocumentIndex(spark, index or job_folder(spark, "listing_index"))
    if target.current() is None:
        docs = D.loaded(document_scan(spark, root, "listing_source"))
        target.index(D.parse_with(docs, D.infer_schema(spark, docs), keep_corrupt=False))
    return target


def counter_updates(spark: SparkSession, root: str, at=DEFAULT_AT, stored: str | None = None) -> DataFrame:
    """Fresh counters by document id; from the tables of the nightly load in ``stored``, if given."""
    wh = loaded_warehouse(TableVersions(spark, stored), root) if stored else Warehouse(spark, root)
    counts = trailing_order_counts(wh, at)
    return counts.select(F.col("id").alias(KEY), *D.COUNTERS)


def publish(target: DocumentIndex, updates: DataFrame) -> DataFrame:
    """Upsert the four counters by id, keeping every other field; unknown ids become documents."""
    return target.upsert(updates)


def reset_stale(target: DocumentIndex, updates: DataFrame) -> DataFrame:
    """Zero the counters of documents whose id has no fresh count; create nothing."""
    current = target.current()
    stale = current.select(KEY).join(updates.select(KEY), KEY, "left_anti")
    zeros = stale.select(KEY, *[F.lit(0).cast("bigint").alias(c) for c in D.COUNTERS])
    return target.upsert(zeros)


def _view(docs: DataFrame) -> DataFrame:
    cols = {c: F.col(f"`{c}`") for c in docs.columns}
    return docs.select(F.col(KEY).alias("id"),
                       *[(cols[c] if c in cols else F.lit(None)).cast("string" if c == "title" else "bigint").alias(c)
                         for c in OUTPUT[1:]])


def listing_counts_publish(spark: SparkSession, root: str, at=DEFAULT_AT, index: str | None = None,
                           stored: str | None = None) -> DataFrame:
    """Publish trailing order counters onto the listing index; returns the documents after it."""
    target = listing_index(spark, root, index)
    return _view(publish(target, counter_updates(spark, root, at, stored)))


def listing_counts_reset(spark: SparkSession, root: str, at=DEFAULT_AT, index: str | None = None,
                         stored: str | None = None) -> DataFrame:
    """Zero the counters of listings without an order in the last 30 days."""
    target = listing_index(spark, root, index)
    return _view(reset_stale(target, counter_updates(spark, root, at, stored)))


def listing_counts_refresh(spark: SparkSession, root: str, at=DEFAULT_AT, index: str | None = None,
                           stored: str | None = None) -> DataFrame:
    """The daily counter job: publish fresh counts, then zero the stale listings."""
    target = listing_index(spark, root, index)
    updates = counter_updates(spark, root, at, stored)
    publish(target, updates)
    return _view(reset_stale(target, updates))


def listing_index_audit(spark: SparkSession, root: str, at=DEFAULT_AT) -> DataFrame:
    """Listings whose indexed document is missing, invalid or has stale order counters."""
    documents = D.checked_counters(document_scan(spark, root, "listing_source"))
    return D.counter_findings(documents, trailing_order_counts(Warehouse(spark, root), at))


def retired_listings(spark: SparkSession, root: str, day=DEFAULT_AS_OF, at=DEFAULT_AT) -> DataFrame:
    """Listings to take down after a day's retirement run, with the rules behind it and recent orders."""
    wh = Warehouse(spark, root)
    retired = rule_batch(wh, day, day).groupBy("article_number").agg(F.array_sort(F.collect_set("id")).alias("rules"))
    document = F.col("document")
    sku = F.try_variant_get(document, "$.seller_sku", "variant")
    listings = (document_scan(spark, root, "listing_source")
                .select("_id", json_object(scrub_line_breaks("source")).alias("document"))
                .where(F.schema_of_variant(sku) == "STRING")
                .select(F.col("_id").alias("id"), F.try_variant_get(document, "$.seller_sku", "string").alias("article_number"),
                        F.try_variant_get(document, "$.title", "string").alias("title")))
    recent = trailing_order_counts(wh, at).select("id", "order_last_30d_count")
    return listings.join(retired, "article_number").join(recent, "id", "left").select(
        "id", "article_number", "title", "rules", F.coalesce("order_last_30d_count", F.lit(0)).alias("order_last_30d_count"))
