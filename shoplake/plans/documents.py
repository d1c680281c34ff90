"""Search-index jobs: loading documents into the warehouse and exporting tables as documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import date_literal
from shoplake.operators import documents as D
from shoplake.operators.metrics import DEFAULT_AS_OF
from shoplake.session import job_folder, warehouse_folder
from shoplake.sinks.documents import DocumentIndex
from shoplake.sinks.tables import insert_overwrite_by_name, overwrite_table
from shoplake.sources.documents import document_scan

log = logging.getLogger(__name__)

LISTING_INDEX = "listing_source"
DEFAULT_STATEMENT = "SELECT id, seller_sku, title, currency FROM {docs}"


def scrub_line_breaks(spark: SparkSession, root: str, index: str = LISTING_INDEX) -> DataFrame:
    """Every document with escaped line breaks replaced by spaces."""
    return D.scrub(document_scan(spark, root, index))


def document_count(spark: SparkSession, root: str, index: str = LISTING_INDEX) -> DataFrame:
    """Documents scanned, loaded and rejected by an index load."""
    return D.load_counts(document_scan(spark, root, index))


def document_parse_inferred(spark: SparkSession, root: str, index: str = LISTING_INDEX) -> DataFrame:
    """All scrubbed documents under one inferred schema, malformed ones in ``_corrupt_record``."""
    docs = D.scrub(document_scan(spark, root, index))
    return D.parse_with(docs, D.infer_schema(spark, docs))


def document_parse_drop_malformed(spark: SparkSession, root: str, index: str = LISTING_INDEX) -> DataFrame:
    """Listing documents under the fixed listing schema; malformed ones dropped."""
    return D.parse_listings(document_scan(spark, root, index))


def load_documents(spark: SparkSession, root: str, index: str = LISTING_INDEX) -> DataFrame:
    """Loaded documents (scrubbed, valid) parsed under the schema inferred from all of them."""
    docs = D.loaded(document_scan(spark, root, index))
    return D.parse_with(docs, D.infer_schema(spark, docs), keep_corrupt=False)


def document_sql_transform(spark: SparkSession, root: str, index: str = LISTING_INDEX,
                           statement: str = DEFAULT_STATEMENT, args: dict | None = None) -> DataFrame:
    """Run the caller's statement over the loaded documents, exposed as ``{docs}``.

    Named parameters (``:name``) in the statement take their values from ``args``.
    """
    docs = load_documents(spark, root, index)
    return spark.sql(statement, args=args, docs=docs)


def index_to_warehouse(spark: SparkSession, root: str, index: str = LISTING_INDEX,
                       statement: str = DEFAULT_STATEMENT, target: str | None = None,
                       table: str | None = None) -> DataFrame:
    """Load an index into a warehouse table: scrub, drop and count malformed documents,
    run the caller's statement over the loaded documents and overwrite the target.

    ``table`` names a catalog table, whose columns are matched by name. Without it the
    Parquet folder ``target`` is replaced, by default one in the session's warehouse.
    """
    scanned = document_scan(spark, root, index)
    counts = D.load_counts(scanned).first()
    log.info("index %s: %d documents, %d loaded, %d rejected", index,
             counts["documents"], counts["loaded"], counts["rejected"])
    docs = D.loaded(scanned)
    if counts["loaded"] == 0:
        parsed = spark.createDataFrame([], "_id string, id string, seller_sku string, title string, currency string")
    else:
        parsed = D.parse_with(docs, D.infer_schema(spark, docs), keep_corrupt=False)
    result = spark.sql(statement, docs=parsed)
    if not result.columns:
        # A command (for example an INSERT into a catalog table) has already run.
        return result
    if table:
        insert_overwrite_by_name(result, table)
        return spark.table(table)
    return overwrite_table(result, target or f"{warehouse_folder(spark)}/listing_documents")


def listing_tag_facets(spark: SparkSession, root: str, index: str = LISTING_INDEX) -> DataFrame:
    """Number of loaded listing documents carrying each tag."""
    return D.tag_facets(document_scan(spark, root, index))


def sku_documents(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One document per SKU of the day's snapshot, from its greatest row (table order)."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/sku_info_daily.parquet").where(
        F.col("dt") == date_literal(as_of))
    fields = ["sku_name", "brand", "category", "launch_time", "item_status"]
    best = rows.groupBy("article_number").agg(F.max(F.struct(*rows.columns)).alias("row"))
    return best.select(F.col("article_number").alias("_id"), *[F.col(f"row.{f}").alias(f) for f in fields])


def table_to_index(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, index: str | None = None) -> DataFrame:
    """Export the day's snapshot into a SKU index keyed by article number, whole documents."""
    target = DocumentIndex(spark, index or job_folder(spark, "sku_index"))
    return target.index(sku_documents(spark, root, as_of))
