"""Results that must hold on awkward input: large documents, repeated updates, reruns, hot keys."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from shoplake.functions.json import is_json_object
from shoplake.functions.text import matches_keyword
from shoplake.plans import retirement, sales
from shoplake.sinks.documents import DocumentIndex


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_valid_json_objects_of_any_size(spark):
    # Made-up documents, some of them broken on purpose.
    good = ['{"id":"a"}', ' {"a":[1,{"b":null}]}\n', '{"t":"' + "x" * 21_000_000 + '"}', '{"a":' * 1100 + "1" + "}" * 1100, "{}"]
    bad = ['{"id":"a"} xyz', '{"id":"a"}{"id":"b"}', '{"a":1},"end"', '{"a":1},{"b":2}', "[1]", '"x"', '{"a":', "", '{"a":01}', None]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "n int, source string")
    valid = {r.n for r in rows.where(is_json_object("source")).select("n").collect()}
    assert valid == set(range(len(good)))


def test_repeated_updates_leave_one_document(spark, scratch):
    index = DocumentIndex(spark, f"{scratch}/index")
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", 1, "y")], "_id string, n int, t string")
    assert sorted(map(tuple, index.upsert(rows).collect())) == [("a", 2, None), ("b", 1, "y")]
    assert sorted(map(tuple, index.upsert(rows.withColumn("n", F.col("n") + 5)).collect())) == [("a", 7, None), ("b", 6, "y")]


def test_titles_split_at_any_white_space(spark):
    titles = spark.createDataFrame([("Red Lamp",), ("red　lamp shade",), ("redlamp",)], "title string")
    assert titles.where(matches_keyword("title", "red lamp")).count() == 2


def test_backfill_rerun_replaces_a_day_that_now_has_no_rows(spark, sf001, scratch):
    day, before, target = dt.date(2021, 9, 1), dt.date(2021, 8, 31), f"{scratch}/backfill"
    first = retirement.retirement_backfill(spark, sf001, before, day, target=target).collect()
    assert any(r.run_day == day for r in first)
    root = f"{scratch}/warehouse"
    os.makedirs(root)
    for path in glob.glob(f"{sf001}/*.parquet"):
        if os.path.basename(path) != "sku_rule.parquet":
            os.symlink(path, f"{root}/{os.path.basename(path)}")
    spark.read.parquet(f"{sf001}/sku_rule.parquet").limit(0).write.parquet(f"{root}/sku_rule.parquet")
    assert retirement.retirement_backfill(spark, root, day, day, target=target).count() == 0
    left = spark.read.parquet(target).collect()
    assert len(left) == sum(r.run_day == before for r in first)


def test_rule_jobs_read_only_the_load_days_they_need(spark, sf001):
    plan = plan_of(retirement.retire_by_status_profit(spark, sf001))
    assert plan.count("(dt#") >= 2 and plan.count(">= 2020-09-01)") >= 2


def test_hot_sku_is_summed_before_its_join(spark, sf001):
    lines = plan_of(sales.unit_gross_profit(spark, sf001)).split("\n")
    join = next(k for k, line in enumerate(lines) if "Join Inner" in line and line.count("article_number") >= 2)
    assert any("Aggregate [article_number" in line and "order_day" in line for line in lines[join:])


def test_sums_keep_their_declared_type(spark, sf001):
    assert dict(sales.sku_monthly_sales(spark, sf001).dtypes)["grossprofit"] == "decimal(28,4)"
    assert dict(sales.unit_gross_profit(spark, sf001).dtypes)["gross_profit"] == "decimal(28,4)"
