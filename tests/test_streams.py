import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.operators import text as T
from shoplake.operators.versions import latest_version
from shoplake.plans import streams
from shoplake.sinks.documents import DocumentIndex
from shoplake.sinks.tables import TableVersions
from shoplake.streaming import jobs
from shoplake.streaming.common import drain
from tests.oracle import assert_same

JOBS = ["stream_lines_ingest", "order_log_stream_merge", "stream_word_count", "stream_watchlist_match",
        "stream_watchlist_hits", "listing_counts_stream"]


def _land(table_path, folder, pieces, order=None):
    """Split a table into ``pieces`` files of a landing folder, in the given piece order."""
    table = pq.read_table(table_path)
    n = table.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in (order or range(pieces)):
        name = f"{folder}/part-{len(names):03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), name)
        names.append(name)
    return names


def test_word_count_survives_restart(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    table = pq.read_table(f"{sf001}/feed_lines.parquet")
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half // 2), f"{landing}/a.parquet")
    pq.write_table(table.slice(half // 2, half - half // 2), f"{landing}/b.parquet")
    schema = spark.read.parquet(f"{sf001}/feed_lines.parquet").schema

    def run():
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        drain(jobs.running_word_count(source, f"{scratch}/counts", f"{scratch}/ck"))

    run()
    pq.write_table(table.slice(half, table.num_rows - half), f"{landing}/c.parquet")
    run()
    run()
    got = TableVersions(spark, f"{scratch}/counts").current()
    expected = T.word_count(T.tokens(spark.read.parquet(f"{sf001}/feed_lines.parquet")))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_order_merge_is_independent_of_batch_order(spark, sf001, scratch):
    landing = f"{scratch}/orders"
    _land(f"{sf001}/customer_order_log.parquet", landing, 4, order=[3, 1, 0, 2])
    schema = spark.read.parquet(f"{sf001}/customer_order_log.parquet").schema
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    drain(jobs.merge_order_log(source, f"{scratch}/current", f"{scratch}/ck"))
    got = TableVersions(spark, f"{scratch}/current").current()
    expected = latest_version(spark.read.parquet(f"{sf001}/customer_order_log.parquet"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_watchlist_is_reread_for_every_batch(spark, scratch):
    landing, watch = f"{scratch}/feed", f"{scratch}/watch"
    spark.createDataFrame([("a",), ("b",)], "value string").write.parquet(watch)
    spark.createDataFrame([("a",), ("a",), ("q",)], "value string").coalesce(1).write.parquet(f"{landing}/1")
    source = (spark.readStream.schema("value string").option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(landing))

    def run():
        drain(jobs.watchlist_matches(source, lambda: spark.read.parquet(watch), f"{scratch}/out",
                                     f"{scratch}/ck", trigger=None))

    run()
    spark.createDataFrame([("q",)], "value string").write.mode("append").parquet(watch)
    spark.createDataFrame([("a",), ("b",), ("q",)], "value string").coalesce(1).write.parquet(f"{landing}/2")
    run()
    out = spark.read.parquet(f"{scratch}/out")
    by_batch = {}
    for r in out.collect():
        by_batch.setdefault(r.batch_id, set()).add(r.value)
    assert list(sorted(by_batch.items())) == [(0, {"a"}), (1, {"a", "b", "q"})]


def test_listing_counters_survive_a_crash_while_a_line_moves(spark, sf001, scratch, monkeypatch):
    """Several batches; one fails after the line table is stored, and is replayed."""
    day = datetime.datetime(2021, 8, 31, 12)
    logs = {"customer_order_log": "id, created_date, modified_date", "order_item_log": "id, customer_order_id, listing_id, modified_date"}
    schemas = {name: spark.read.parquet(f"{sf001}/{name}.parquet").schema for name in logs}

    def land(name, file, *rows):
        fields = logs[name].split(", ")
        given = [tuple(dict(zip(fields, row)).get(c) for c in schemas[name].names) for row in rows]
        os.makedirs(f"{scratch}/{name}.parquet", exist_ok=True)
        frame = spark.createDataFrame(given, schemas[name]).toArrow()
        pq.write_table(frame, f"{scratch}/{name}.parquet/{file}.parquet")

    def run():
        counters = streams.listing_counts_stream(spark, scratch, folder=f"{scratch}/job", files_per_batch=1)
        return {r.id: r.order_24H_count for r in counters.collect()}

    land("customer_order_log", "a", (1, day, day), (2, day, day))
    land("order_item_log", "a", (10, 1, "LA", day), (11, 2, "LA", day), (12, 2, "LC", day))
    land("order_item_log", "b", (13, 3, "LD", day))
    assert run() == {"LA": 2, "LC": 1}

    later = day + datetime.timedelta(hours=1)
    land("order_item_log", "c", (10, 1, "LB", later), (12, 2, "LB", later))
    land("customer_order_log", "c", (3, day, day))
    with monkeypatch.context() as broken:
        broken.setattr(DocumentIndex, "upsert", lambda self, updates: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    assert run() == {"LA": 1, "LB": 2, "LD": 1}
    assert run() == {"LA": 1, "LB": 2, "LD": 1}
    stored = {r._id: r.order_last_30d_count for r in DocumentIndex(spark, f"{scratch}/job/listing_index").current().collect()}
    assert stored == {"LA": 1, "LB": 2, "LC": 0, "LD": 1}
