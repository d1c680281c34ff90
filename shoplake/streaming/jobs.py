"""The streaming jobs: line ingest, order-log merge, word counts, watchlist matching and hits,
and listing counters from two change-log streams."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import text as T
from shoplake.operators.documents import COUNTERS
from shoplake.operators.metrics import trailing_order_counts
from shoplake.operators.versions import newest
from shoplake.sinks.documents import KEY, DocumentIndex
from shoplake.sinks.tables import TableVersions
from shoplake.sources.tables import Warehouse
from shoplake.streaming.common import batch_name, start_batches, with_trigger


def ingest_lines(stream: DataFrame, target: str, checkpoint: str,
                 trigger: str | None = "3 seconds") -> StreamingQuery:
    """Append every incoming row to a Parquet table, exactly once across restarts.

    The file sink records each committed batch in its own log next to the data, so a
    replayed batch is not written twice and readers see only committed files.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start(target)


def merge_order_log(stream: DataFrame, target: str, checkpoint: str,
                    trigger: str | None = None) -> StreamingQuery:
    """Keep a current-order table up to date from the order change log read as a stream."""
    table = TableVersions(stream.sparkSession, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        draft = table.draft()
        draft.merge(batch, "id", newest)
        draft.commit()

    return start_batches(stream, handle, checkpoint, trigger)


def upsert_rows(target: TableVersions, updates: DataFrame, key: str) -> None:
    """Replace stored rows by key with the update's rows; other rows stay."""
    draft = target.draft()
    draft.merge(updates, key, lambda old, new: new if old is None else (
        old.join(new.select(key), key, "left_anti").unionByName(new)))
    draft.commit()


def running_word_count(stream: DataFrame, target: str, checkpoint: str, line_col: str = "value",
                       trigger: str | None = None) -> StreamingQuery:
    """Running word counts; the counts live in the checkpoint's state store.

    Each batch emits only the words whose count changed (update mode) with their new
    totals, which replace the stored rows, so a replayed batch writes the same values.
    """
    counts = T.word_count(T.tokens(stream, line_col))
    table = TableVersions(stream.sparkSession, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(table, batch, "word")

    return start_batches(counts, handle, checkpoint, trigger, output_mode="update")


def watchlist_matches(stream: DataFrame, watchlist, target: str, checkpoint: str,
                      trigger: str | None = "3 seconds") -> StreamingQuery:
    """For each batch, the distinct incoming values present in the watchlist.

    ``watchlist`` is a function returning the watchlist DataFrame; it is called for
    every batch, so entries added later match later batches. A batch's matches are
    written under ``batch_id=<n>``, replacing that folder when a batch is replayed.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        watched = watchlist().select("value")
        hits = batch.select("value").distinct().join(watched, "value", "left_semi")
        hits.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return start_batches(stream.select("value"), handle, checkpoint, trigger)


def watchlist_hits(stream: DataFrame, watchlist: DataFrame, target: str, checkpoint: str,
                   trigger: str | None = None) -> StreamingQuery:
    """Per watched value: matching lines so far, first and last arrival (state in the checkpoint)."""
    watched = watchlist.select("value").distinct()
    hits = (stream.join(watched, "value")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("hits"), F.min("arrived_at").alias("first_arrived"),
                 F.max("arrived_at").alias("last_arrived")))
    table = TableVersions(stream.sparkSession, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(table, batch, "value")

    return start_batches(hits, handle, checkpoint, trigger, output_mode="update")


def counter_changes(index: DocumentIndex, touched: DataFrame, fresh: DataFrame) -> DataFrame:
    """Counters to upsert for the touched listings: fresh ones, and zeros where no order is left.

    Zeros go only to listings the index holds; they create no documents.
    """
    changes = (touched.select(F.col("listing_id").alias(KEY)).join(fresh.withColumnRenamed("id", KEY), KEY, "left")
               .fillna(0, COUNTERS))
    counted = F.col("order_last_30d_count") > 0
    stored = index.current()
    if stored is None:
        return changes.where(counted)
    held = stored.select(KEY, F.lit(True).alias("held"))
    return changes.join(held, KEY, "left").where(counted | F.col("held")).drop("held")


def listing_counters(orders: DataFrame, lines: DataFrame, index: DocumentIndex, folder: str, checkpoint: str,
                     at=_dt.datetime(2021, 9, 1), trigger: str | None = None) -> StreamingQuery:
    """Keep the order counters of a listing index current from the order and line change logs.

    Both streams run as one query (a union of two nullable structs), so one
    checkpoint tracks both sources. Each batch folds its versions into the current
    order and line tables, finds the listings it can affect (those its lines had before
    and have now, and those of lines of its orders), recounts only those and upserts their
    counters. A replayed batch starts from the tables as they were before its first
    attempt, so it finds the same listings and writes the same counters again.
    """
    spark = orders.sparkSession
    order_type = orders.schema
    line_type = lines.schema
    both = (orders.select(F.struct(*orders.columns).alias("o"), F.lit(None).cast(line_type).alias("l"))
            .unionByName(lines.select(F.lit(None).cast(order_type).alias("o"),
                                      F.struct(*lines.columns).alias("l"))))
    state = TableVersions(spark, f"{folder}/current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_orders = batch.where(F.col("o").isNotNull()).select("o.*")
        new_lines = batch.where(F.col("l").isNotNull()).select("l.*")
        draft = state.draft(batch_name(spark, checkpoint, batch_id))
        lines_before = draft.table("lines")
        draft.merge(new_orders, "id", newest, "orders")
        draft.merge(new_lines, "id", newest, "lines")
        draft.commit()
        orders_now, lines_now = draft.table("orders"), draft.table("lines")
        either = lines_now if lines_before is None else lines_now.unionByName(lines_before)
        touched = (either.join(new_lines.select("id"), "id", "left_semi").select("listing_id")
                   .unionByName(lines_now.join(new_orders.select(F.col("id").alias("customer_order_id")),
                                               "customer_order_id", "left_semi").select("listing_id"))
                   .where(F.col("listing_id").isNotNull()).distinct().persist())
        wh = Warehouse(spark, frames={
            "customer_order_log": orders_now,
            "order_item_log": lines_now.join(touched, "listing_id", "left_semi"),
        })
        index.upsert(counter_changes(index, touched, trailing_order_counts(wh, at)))
        touched.unpersist()
        batch.unpersist()

    return start_batches(both, handle, checkpoint, trigger)
