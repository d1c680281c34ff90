"""Histories, rule changes, the index audit and the stored search index."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators import documents as D
from shoplake.operators import history, metrics
from shoplake.operators import rules as R
from shoplake.plans import history as H
from shoplake.plans import listings, reference_sql, rule_changes, search
from shoplake.sinks.documents import DocumentIndex
from shoplake.sources.tables import Warehouse
from tests.oracle import assert_same

JOBS = [H.listing_counts_history, H.sku_dimension_history, rule_changes.rule_changes_audit, listings.listing_index_audit,
        search.sale_detail_index_build]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_match_sql(spark, data_root, folder, job):
    root = f"{data_root}/{folder}"
    rows = assert_same(job(spark, root), reference_sql(job.__name__), root)
    assert rows > 0 or folder == "odd"


def test_count_history_does_not_depend_on_the_range(spark, sf001):
    long = H.listing_counts_history(spark, sf001)
    short = H.listing_counts_history(spark, sf001, dt.date(2021, 8, 20), dt.date(2021, 9, 1))
    assert short.exceptAll(long).count() == 0
    assert short.count() == long.where("day >= DATE '2021-08-20'").count()
    last = long.where("day = DATE '2021-09-01'").drop("day")
    today = metrics.trailing_order_counts(Warehouse(spark, sf001))
    assert last.exceptAll(today).count() == 0 and last.count() == today.count()


def test_periods_end_at_gaps_and_changes(spark):
    day = [dt.date(2021, 8, d) for d in (1, 2, 5, 6)]  # no snapshot on the 3rd and 4th
    rows = [("A", "x", day[0]), ("A", "x", day[1]), ("A", "x", day[1]), ("A", "x", day[2]), ("A", None, day[3]),
            ("B", None, day[0]), ("B", None, day[1]), ("B", None, day[3]), ("B", "a", day[2]), ("B", "b", day[2])]
    found = history.attribute_periods(spark.createDataFrame(rows, "sku string, brand string, dt date"), "sku", ["brand"])
    assert sorted((r.sku, r.valid_from.day, r.valid_to.day, r.is_current, r.brand) for r in found.collect()) == [
        ("A", 1, 5, False, "x"), ("A", 6, 6, True, None), ("B", 1, 2, False, None), ("B", 5, 5, False, "b"), ("B", 6, 6, True, None)]


def test_rule_changes_compare_two_lists(spark, sf001):
    day = (rule_changes.OLD_DAY, rule_changes.NEW_DAY)
    assert rule_changes.rule_changes_audit(spark, sf001, day[1], day[1]).count() == 0
    wh = Warehouse(spark, sf001)
    lists = []
    for load in day:
        rules = [R.Rule.from_row(r) for r in R.load_rules(rule_changes.rules_of_load(wh, load)).where("valid").collect()]
        lists.append({tuple(r) for rule in rules for r in R.run_rules(R.RuleContext(wh, metrics.DEFAULT_AS_OF), [rule]).collect()})
    expected = {(*r, "enters") for r in lists[1] - lists[0]} | {(*r, "leaves") for r in lists[0] - lists[1]}
    assert expected and {tuple(r) for r in rule_changes.rule_change_impact(spark, sf001).collect()} == expected
    swapped = {tuple(r) for r in rule_changes.rule_change_impact(spark, sf001, day[1], day[0]).collect()}
    assert swapped == {(i, sku, {"enters": "leaves", "leaves": "enters"}[change]) for i, sku, change in expected}


def test_more_rules_add_no_scan_or_shuffle(spark, sf0001):
    rules = [r for r in R.valid_rules(Warehouse(spark, sf0001).table("sku_rule")) if r.kind != "unknown"]
    twice = rules + [R.dataclasses.replace(r, id=f"{r.id}b") for r in rules]

    def nodes(some):
        plan = R.run_rules(R.RuleContext(Warehouse(spark, sf0001), metrics.DEFAULT_AS_OF), some)._jdf.queryExecution()
        text = plan.executedPlan().toString()
        return text.count("FileScan"), text.count("Exchange hashpartitioning")

    assert nodes(rules) == nodes(twice)


def test_nothing_is_stale_after_a_refresh(spark, sf0001, scratch):
    listings.listing_counts_refresh(spark, sf0001, index=scratch)
    stored = DocumentIndex(spark, scratch).current().withColumn("valid", F.lit(True))
    assert D.counter_findings(stored, metrics.trailing_order_counts(Warehouse(spark, sf0001))).count() == 0


def test_searches_answer_from_the_stored_index(spark, sf001, scratch):
    search.sale_detail_index_build(spark, sf001, index=scratch)
    again = search.sale_detail_index_build(spark, sf001, index=scratch)
    assert_same(again, reference_sql("sale_detail_index_build"), sf001)
    for job in (search.sale_detail_search_total, search.sale_detail_search_page, search.sale_detail_search_facets):
        assert job(spark, sf001, index=scratch).collect() == job(spark, sf001).collect()
