"""Hand-built cases for the rule metrics and rule kinds (all rows are made up for the tests)."""

import dataclasses
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.bands import ratio_in_band
from shoplake.functions.dates import months_back
from shoplake.operators import metrics, rules as R
from shoplake.sinks.tables import append_new_keys
from shoplake.sources.tables import Warehouse

D = decimal.Decimal
AS_OF = dt.date(2021, 9, 1)
TABLES = ["customer_order_log", "order_item_log", "bonus_point_log", "purchase_order_log",
          "purchase_item_log", "sku_info_daily", "sku_rule"]


@pytest.fixture(scope="module")
def schemas(spark, sf0001):
    return {t: spark.read.parquet(f"{sf0001}/{t}.parquet").schema for t in TABLES}


def ts(day, hour=10):
    return dt.datetime.combine(dt.date.fromisoformat(day), dt.time(hour))


def order(i, status, day, modified=None, load=None):
    m = modified or ts(day)
    return (i, "web", status, ts(day), m, load or m.date())


def line(i, order_id, sku, qty, profit, day, listing="L1"):
    t = ts(day)
    return (i, order_id, sku, listing, qty, D(profit), t, t.date())


def snap(sku, launch, status=1, day=AS_OF):
    return (sku, "box", "b", "home/kitchen", dt.date.fromisoformat(launch), status, day)


def warehouse(spark, schemas, **rows):
    frames = {t: spark.createDataFrame(rows.get(t, []), schemas[t]) for t in TABLES}
    return Warehouse(spark, frames=frames)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_paid_then_cancelled_is_excluded_but_first_version_counts(spark, schemas):
    wh = warehouse(spark, schemas,
                   customer_order_log=[order(1, "PAID", "2021-08-01"),
                                       order(1, "CANCELLED", "2021-08-01", modified=ts("2021-08-03"))],
                   order_item_log=[line(10, 1, "SKA", 3, "1.0", "2021-08-01")],
                   bonus_point_log=[(20, 1, "SKA", D("5"), D("1"), ts("2021-08-01"), ts("2021-08-01"),
                                     dt.date(2021, 8, 1))])
    assert metrics.avg_monthly_sales(wh, ["PAID"], AS_OF, 3).count() == 0
    assert collect(metrics.profit_and_freight(wh, ["PAID"], AS_OF, 3), "article_number", "profit") == [
        ("SKA", D("5.0000"))]


def test_average_divides_by_window_and_unit_profit_is_ratio_of_sums(spark, schemas):
    wh = warehouse(spark, schemas,
                   customer_order_log=[order(1, "PAID", "2021-08-01"), order(2, "PAID", "2021-08-02")],
                   order_item_log=[line(10, 1, "SKA", 1, "10", "2021-08-01"),
                                   line(11, 2, "SKA", 9, "10", "2021-08-02"),
                                   line(12, 2, "SKB", 6, "0", "2021-08-02")])
    sales = dict(collect(metrics.avg_monthly_sales(wh, ["PAID"], AS_OF, 3), "article_number", "avg_monthly_sales"))
    assert sales == {"SKA": 10 / 3, "SKB": 2.0}
    unit = dict(collect(metrics.unit_gross_profit(wh, ["PAID"], 6), "article_number", "unit_gross_profit"))
    assert unit["SKA"] == 2.0


def test_zero_units_give_null_ratio_and_fail_every_band(spark, schemas):
    wh = warehouse(spark, schemas,
                   customer_order_log=[order(1, "PAID", "2021-08-01")],
                   order_item_log=[line(10, 1, "SKA", 1, "5", "2021-08-01"),
                                   line(11, 1, "SKA", -1, "5", "2021-08-01")],
                   sku_info_daily=[snap("SKA", "2019-01-01")])
    unit = collect(metrics.unit_gross_profit(wh, ["PAID"], 6), "article_number", "unit_gross_profit")
    assert unit == [("SKA", None)]
    band = R.Band(D("-1000"), ">=", D("1000"), "<")
    parts = metrics.unit_gross_profit_parts(wh, ["PAID"], 6)
    assert parts.where(ratio_in_band(F.col("gross_profit"), F.col("quantity"), band)).count() == 0


def test_anchor_window_is_inclusive_and_compared_as_dates(spark, schemas):
    wh = warehouse(spark, schemas,
                   customer_order_log=[order(1, "PAID", "2021-02-14"), order(2, "PAID", "2021-02-15"),
                                       order(3, "PAID", "2021-05-15")],
                   order_item_log=[line(10, 1, "SKA", 1, "1", "2021-02-14"),
                                   line(11, 2, "SKA", 1, "1", "2021-02-15"),
                                   line(12, 3, "SKA", 1, "1", "2021-05-15")])
    parts = collect(metrics.unit_gross_profit_parts(wh, ["PAID"], 3), "article_number", "quantity")
    assert parts == [("SKA", 2)]


def test_purchase_cost_counts_distinct_orders_and_freight_needs_a_share(spark, schemas):
    po = [(1, "PO1", "S", ts("2021-07-01"), ts("2021-07-01"), dt.date(2021, 7, 1)),
          (2, "PO2", "S", ts("2021-07-02"), ts("2021-07-02"), dt.date(2021, 7, 2))]
    pi = [(i, no, "SKA", 1, D("1"), ts("2021-07-01"), dt.date(2021, 7, 1))
          for i, no in [(1, "PO1"), (2, "PO1"), (3, "PO2")]]
    shares = [(20, 1, "SKA", D("100"), None, ts("2021-08-01"), ts("2021-08-01"), dt.date(2021, 8, 1)),
              (21, 1, "SKA", D("10"), D("3"), ts("2021-08-01"), ts("2021-08-01"), dt.date(2021, 8, 1))]
    wh = warehouse(spark, schemas, purchase_order_log=po, purchase_item_log=pi, bonus_point_log=shares,
                   customer_order_log=[order(1, "PAID", "2021-08-01")],
                   order_item_log=[line(10, 1, "SKA", 1, "1", "2021-08-01")])
    cost = collect(metrics.purchase_order_cost(wh), "article_number", "purchase_orders", "purchase_cost")
    assert cost == [("SKA", 2, D("4.4"))]
    pf = collect(metrics.profit_and_freight(wh, ["PAID"], AS_OF, 12), "article_number", "profit", "freight")
    assert pf == [("SKA", D("10.0000"), D("3.0000"))]


def _rule(schemas, spark, **values):
    base = {f.name: None for f in schemas["sku_rule"].fields}
    base.update(create_at=ts("2021-09-01"), rule_name="r")
    base.update(values)
    return spark.createDataFrame([tuple(base[f.name] for f in schemas["sku_rule"].fields)], schemas["sku_rule"])


def test_rule_validation(spark, schemas):
    good = _rule(schemas, spark, id="1", rule_type=1, order_status=" PAID , SHIPPED,", created_date_ago=12,
                 def_month_last=3, is_sale=0, last_date_months_ago=6, gross_profit_first_sign=">=",
                 gross_profit_avg_def_min=D("0"), gross_profit_second_sign="<", gross_profit_avg_def_max=D("50"))
    bad_op = good.withColumn("id", F.lit("2")).withColumn("gross_profit_first_sign", F.lit("> 0 or 1"))
    bad_sale = good.withColumn("id", F.lit("3")).withColumn("is_sale", F.lit(2))
    unknown = good.withColumn("id", F.lit("4")).withColumn("rule_type", F.lit(5))
    loaded = {r.id: r for r in R.load_rules(good.union(bad_op).union(bad_sale).union(unknown)).collect()}
    assert loaded["1"].valid and loaded["1"].order_statuses == ["PAID", "SHIPPED"]
    assert [loaded[i].valid for i in "234"] == [False, False, False]
    assert all(loaded[i].error for i in "234") and loaded["1"].error is None


def test_never_sold_sku_is_not_retired_and_two_rules_give_two_rows(spark, schemas):
    wh = warehouse(spark, schemas,
                   customer_order_log=[order(1, "PAID", "2021-01-10")],
                   order_item_log=[line(10, 1, "SKA", 1, "1", "2021-01-10")],
                   sku_info_daily=[snap("SKA", "2019-01-01"), snap("SKN", "2019-01-01")])
    band = R.Band(D("-100"), ">=", D("100"), "<")
    dormant = R.Rule(id="7", rule_type=1, order_statuses=("PAID",), window_months=3, min_age_months=12,
                     is_sale=0, profit_months=6, unit_profit=band)
    twin = R.Rule(id="8", rule_type=1, order_statuses=("PAID",), window_months=3, min_age_months=12,
                  is_sale=0, profit_months=6, unit_profit=band)
    got = collect(R.run_rules(R.RuleContext(wh, AS_OF), [dormant, twin]), "id", "article_number")
    assert got == [("7", "SKA"), ("8", "SKA")]


def test_cutoff_day_is_neither_dormant_nor_active(spark, schemas):
    wh = warehouse(spark, schemas,
                   customer_order_log=[order(1, "PAID", "2021-06-01")],
                   order_item_log=[line(10, 1, "SKA", 1, "1", "2021-06-01")],
                   sku_info_daily=[snap("SKA", "2021-06-01")])
    ctx = R.RuleContext(wh, AS_OF)
    assert ctx.dormant(3).count() == 0 and ctx.active(3).count() == 0
    assert ctx.aged(3).count() == 0
    assert metrics.window_lines(wh, ["PAID"], AS_OF, 3).count() == 1


def test_no_snapshot_on_the_day_gives_nothing(spark, schemas):
    wh = warehouse(spark, schemas, sku_info_daily=[snap("SKA", "2019-01-01", day=dt.date(2021, 8, 31))])
    assert R.RuleContext(wh, AS_OF).aged(12).count() == 0


def test_month_shift_clips_or_snaps(spark):
    row = spark.range(1).select(months_back(dt.date(2021, 2, 28), 1).alias("a"),
                                months_back(dt.date(2021, 2, 28), 1, snap_month_end=True).alias("b")).first()
    assert row.a == dt.date(2021, 1, 28) and row.b == dt.date(2021, 1, 31)


def test_rule_metrics_plan_each_metric_once(spark, sf0001, monkeypatch):
    from shoplake.plans import retirement
    planned = []
    for name in ("window_sales", "late_profit", "window_margins"):
        build = getattr(R.M, name)
        monkeypatch.setattr(R.M, name, lambda *args, name=name, build=build: planned.append(name) or build(*args))
    retirement.rule_sku_metrics(spark, sf0001)
    assert sorted(planned) == ["late_profit", "window_margins", "window_sales"]


def test_rule_metrics_of_rules_that_share_or_lack_an_id(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    sku = wh.table("sku_info_daily").where(F.col("dt") == AS_OF)
    wh = wh.with_frames(sku_info_daily=sku.unionByName(sku.limit(1).withColumn("article_number", F.lit(None).cast("string"))))
    ctx, kinds = R.RuleContext(wh, AS_OF), {r.kind: r for r in R.valid_rules(wh.table("sku_rule"))}
    rules = [dataclasses.replace(kinds[kind], id=i) for kind, i in
             (("slow_sellers", "1"), ("net_margin", "1"), ("status_dormant", "1"), ("status_dormant", None))]
    rows = R.rule_metrics(ctx, rules).collect()
    hits = {tuple(r) for r in R.run_rules(ctx, rules).collect() if r.id is not None}
    assert hits and all(r.retired == ((r.id, r.article_number) in hits) for r in rows)
    alone = [r for rule in rules for r in R.rule_metrics(ctx, [rule]).collect()]
    assert sorted(map(str, (r[:-1] for r in rows))) == sorted(map(str, (r[:-1] for r in alone)))
    assert sum(r.article_number is None for r in rows) == len(rules)


def test_daily_batch_appends_and_matches_sql(spark, sf001, scratch):
    from shoplake.plans import reference_sql, retirement
    from tests.oracle import assert_same
    rows = retirement.daily_rule_batch(spark, sf001, results=f"{scratch}/results")
    assert_same(rows, reference_sql("daily_rule_batch"), sf001)
    again = retirement.retirement_append_dedup(spark, sf001, results=f"{scratch}/dedup")
    assert_same(again, reference_sql("daily_rule_batch"), sf001)


def test_repeated_appends_share_one_evaluation_of_the_rules(spark, sf001, scratch, monkeypatch):
    from shoplake.plans import retirement
    appended = []

    def append(rows, target, key):
        appended.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return append_new_keys(rows, target, key)

    monkeypatch.setattr(retirement, "append_new_keys", append)
    once = retirement.retirement_append_dedup(spark, sf001, results=f"{scratch}/once", runs=1).collect()
    thrice = retirement.retirement_append_dedup(spark, sf001, results=f"{scratch}/thrice", runs=3).collect()
    assert once and sorted(once) == sorted(thrice)
    assert len(appended) == 4 and not any("order_status" in plan or "Join" in plan for plan in appended)


def test_append_without_changed_rules_keeps_what_is_stored(spark, sf001, scratch):
    from shoplake.plans import retirement
    spark.createDataFrame([("1", "a"), ("1", None)], R.RESULT_SCHEMA).write.parquet(f"{scratch}/kept")
    kept = retirement.retirement_append_dedup(spark, sf001, changed_on=dt.date(1990, 1, 1), results=f"{scratch}/kept")
    assert {tuple(r) for r in kept.collect()} == {("1", "a"), ("1", None)}


def test_backfill_day_equals_batch_on_data_loaded_by_then(spark, sf001, scratch):
    from shoplake.plans import retirement
    days = retirement.retirement_backfill(spark, sf001, start=dt.date(2021, 8, 31), target=f"{scratch}/bf")
    for day in (dt.date(2021, 8, 31), dt.date(2021, 9, 1)):
        got = days.where(F.col("run_day") == day).select("id", "article_number")
        loaded = R.limit_to_loaded(Warehouse(spark, sf001), day)
        batch = retirement.rule_batch(loaded, day, day)
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_backfill_rerun_replaces_its_day(spark, sf001, scratch):
    from shoplake.plans import retirement
    first = sorted(retirement.retirement_backfill(
        spark, sf001, start=dt.date(2021, 9, 1), target=f"{scratch}/bf").collect())
    again = retirement.retirement_backfill(spark, sf001, start=dt.date(2021, 9, 1), target=f"{scratch}/bf")
    assert first == sorted(again.collect())
