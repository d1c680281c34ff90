"""The nightly load equals a rebuild from all rows loaded so far, whatever came in between."""

import datetime as dt

import pytest

from shoplake.operators import daily_load as operators
from shoplake.operators import metrics
from shoplake.operators.daily_load import load, loaded_warehouse, summed
from shoplake.operators.rules import limit_to_loaded
from shoplake.plans import daily_load, listings, reference_sql, retirement
from shoplake.sinks.tables import TableVersions, staged
from shoplake.sources.tables import Warehouse
from tests.oracle import assert_same

ORDERS = "id bigint, order_status string, created_date timestamp_ntz, modified_date timestamp_ntz, dt date"
LINES = "id bigint, customer_order_id bigint, article_number string, listing_id string, modified_date timestamp_ntz, dt date"


def same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run"))
    return folder, daily_load.warehouse_day_load(spark, sf001, folder=folder)


def test_stored_tables_equal_a_rebuild_however_days_are_grouped(spark, sf001, loaded, scratch):
    folder, last_days = loaded
    assert assert_same(last_days, reference_sql("warehouse_day_load"), sf001) > 0
    grouped = daily_load.warehouse_day_load(spark, sf001, folder=scratch, days_per_run=5, parts=3)
    same(last_days, grouped)
    rebuilt = limit_to_loaded(Warehouse(spark, sf001), dt.date(2021, 9, 1))
    stored = TableVersions(spark, folder).draft()
    same(stored.table("orders"), metrics.current_orders(rebuilt))
    same(stored.table("lines"), metrics.current_lines(rebuilt))
    same(stored.table("listing_counts"), metrics.trailing_order_counts(rebuilt))


def test_rule_and_listing_jobs_start_from_the_stored_tables(spark, sf001, loaded, scratch):
    folder, _ = loaded
    wh = Warehouse(spark, sf001)
    limited = limit_to_loaded(wh, dt.date(2021, 9, 1))
    # Only the metrics over all history come from the stored tables, so the logs are cut to the same days.
    stored = loaded_warehouse(TableVersions(spark, folder), sf001, limited.frames)
    day = metrics.DEFAULT_AS_OF
    same(retirement.rule_batch(stored, day, day), retirement.rule_batch(limited, day, day))
    assert retirement.daily_rule_batch(spark, sf001, results=f"{scratch}/results", stored=folder).count() > 0
    updates = listings.counter_updates(spark, sf001, stored=folder)
    same(updates.withColumnRenamed("_id", "id"), metrics.trailing_order_counts(limited))
    assert "order_item_log" not in updates._jdf.queryExecution().optimizedPlan().toString()


def test_corrections_late_rows_and_reruns(spark, scratch):
    tables = TableVersions(spark, scratch, parts=4)
    t = [dt.datetime(2021, 8, d, 12) for d in range(1, 32)]
    seen = [[], []]

    def run(day, orders, lines):
        rows = [[(i, "PAID", created, changed, changed.date()) for i, created, changed in orders],
                [(i, order, sku, listing, changed, changed.date()) for i, order, sku, listing, changed in lines]]
        for old, new in zip(seen, rows):
            old += new
        load(tables, spark.createDataFrame(rows[0], ORDERS), spark.createDataFrame(rows[1], LINES), dt.date(2021, 8, day))
        logs = {"customer_order_log": spark.createDataFrame(seen[0], ORDERS), "order_item_log": spark.createDataFrame(seen[1], LINES)}
        rebuilt = Warehouse(spark, frames=logs)
        last = max(day, int(tables.draft().notes["loaded_until"][-2:]))
        same(tables.current(name="sku_last_order"), metrics.sku_last_order(rebuilt))
        same(tables.current(name="listing_counts"), metrics.trailing_order_counts(rebuilt, dt.datetime(2021, 8, last)))
        return {r.article_number: r.order_date_last.day for r in tables.current(name="sku_last_order").collect()}

    assert run(10, [(1, t[1], t[5]), (2, t[3], t[5])], [(10, 1, "A", "L", t[5]), (11, 2, "A", "L", t[5]), (12, 3, "C", "M", t[5])]) == {"A": 4}
    # A line moves to another SKU, another to another order, and a line's order becomes known.
    assert run(11, [(3, t[7], t[9])], [(11, 2, "B", None, t[9])]) == {"A": 2, "B": 4, "C": 8}
    assert run(12, [], [(10, 3, "A", "M", t[11])]) == {"A": 8, "B": 4, "C": 8}
    assert run(12, [], [(10, 1, "A", "L", t[4])]) == {"A": 8, "B": 4, "C": 8}  # an older version comes late
    assert run(11, [(3, t[7], t[9])], [(11, 2, "B", None, t[9])]) == {"A": 8, "B": 4, "C": 8}  # a day is run again
    # An order's time changes, another's is withdrawn, and a SKU is left without dated lines.
    assert run(13, [(3, t[8], t[12]), (2, None, t[12])], []) == {"A": 9, "C": 9}
    assert run(14, [], []) == {"A": 9, "C": 9}
    # Rows without an id count as versions of one order or line, and repeated rows count once.
    assert run(15, [(None, t[3], t[14]), *[(4, t[13], t[14])] * 2], [(None, 4, "D", "N", t[14]), *[(13, 4, None, "N", t[14])] * 2, (14, None, "E", "N", t[14])]) == {"A": 9, "C": 9, "D": 14}
    assert run(16, [(None, t[4], t[15]), (4, t[12], t[15])], [(None, 4, "E", None, t[15])]) == {"A": 9, "C": 9, "E": 13}


def test_a_load_reads_the_large_tables_only_for_touched_rows(spark, scratch, monkeypatch):
    tables, day = TableVersions(spark, scratch, parts=2), dt.datetime(2021, 8, 10)
    read = {}

    def watched(rows, name):
        read[name] = {f.split("/rows/")[1].split("-")[0] for f in rows.inputFiles() if "/rows/" in f}
        return staged(rows, name)

    monkeypatch.setattr(operators, "staged", watched)
    for n in (1, 2):
        load(tables, spark.createDataFrame([(n, "PAID", day, day, day.date())], ORDERS),
             spark.createDataFrame([(n, n, "A", "L", day, day.date())], LINES), dt.date(2021, 8, 10 + n))
    assert sorted(sum(([*tables] for tables in read.values()), [])) == ["lines", "lines", "orders"]
    assert read["changes"] == set()


def test_a_range_of_days_reads_the_logs_once(spark, sf001, scratch, monkeypatch):
    runs = []
    monkeypatch.setattr(daily_load, "load", lambda tables, *args: runs.append(args))
    daily_load.warehouse_day_load(spark, sf001, dt.date(2021, 8, 30), dt.date(2021, 9, 1), folder=scratch)
    assert len(runs) == 4
    for orders, lines, until in runs[1:]:
        for rows, name in ((orders, "customer_order_log"), (lines, "order_item_log")):
            log = Warehouse(spark, sf001).table(name)
            assert not any(name in f for f in rows.inputFiles()) and rows.columns == log.columns
            same(rows, log.where(log.dt == until))


def test_small_updates_leave_other_parts_alone(spark, scratch):
    tables = TableVersions(spark, scratch, parts=16)
    first = tables.draft()
    first.replace(spark.range(1000).selectExpr("id", "id AS n"), "id")
    first.commit()
    draft = tables.draft("job")
    parts = draft.merge(spark.createDataFrame([(5, -1)], "id bigint, n bigint"), "id",
                        lambda old, new: old.join(new, "id", "left_anti").unionByName(new))
    assert len(parts) == 1 and tables.current().where("n = -1").count() == 0  # not visible before the commit
    draft.commit()
    old, new = first.tables["rows"]["folders"], tables.draft().tables["rows"]["folders"]
    assert {p for p in old if old[p] != new[p]} == {str(parts[0])}
    assert tables.current().count() == 1000 and tables.current().where("n = -1").count() == 1
    assert tables.draft("job").table().where("n = -1").count() == 0  # a repeated job starts before its own version


def test_few_changed_rows_are_stored_beside_the_table(spark, scratch):
    tables = TableVersions(spark, scratch, parts=4)
    first = tables.draft()
    first.replace(spark.range(50_000).selectExpr("id", "id AS lines").unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) id, 1L lines")), "id")
    first.commit()

    def amended(rows):
        draft = tables.draft()
        draft.amend(spark.createDataFrame(rows, "id bigint, lines bigint"), ["id"], summed)
        draft.commit()
        return draft

    amended([(5, 1), (6, -6), (None, 1)])
    draft = amended([(5, 1), (7, -7), (60_000, 3)])
    assert draft.tables["rows"]["folders"] == first.tables["rows"]["folders"]
    rows = {r.id: r.lines for r in tables.current().where("id IS NULL OR id BETWEEN 4 AND 8 OR id > 49999").collect()}
    assert rows == {None: 2, 4: 4, 5: 7, 8: 8, 60_000: 3} and tables.current().count() == 50_000
    # Many changes are taken into the parts, and so are those that a merge finds.
    draft.merge(spark.createDataFrame([(5, 1)], "id bigint, lines bigint"), "id", summed)
    assert "changes" not in draft.tables["rows"] and draft.table().where("id = 5").head().lines == 8
    draft.amend(spark.range(30_000).selectExpr("id", "1L AS lines"), ["id"], summed)
    assert "changes" not in draft.tables["rows"] and draft.table().where("id = 5").head().lines == 9
