"""Retirement rules: typed loading, validation and evaluation.

Rules are rows of a small operations table. ``load_rules`` turns them into typed
parameters with a Spark ``select`` and marks invalid rows with a reason. The valid
rules of a run are then collected (the table is a handful of configuration rows,
never fact data) to learn which metrics they need. Those are computed once for all
rules (``rule_metrics``), and the rules' thresholds are joined to them as rows, so
more rules on the same metrics add no scan or shuffle.

Rule kinds, by ``rule_type`` and ``is_sale``:
  1/1 slow sellers      old SKUs whose monthly sales and late unit profit are in band
  1/0 dormant           old SKUs unsold since the window start, late unit profit in band
  2   net margin        old SKUs still selling whose net margin is in band
  8/1 status profit     SKUs with an item status whose total profit is in band
  8/2 status dormant    SKUs with an item status unsold since the window start
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.bands import COMPARATORS, Band, in_column_band
from shoplake.functions.dates import as_date, date_literal, months_back
from shoplake.operators import metrics
from shoplake.operators import rule_metrics as M
from shoplake.sources.tables import Warehouse

MONEY = "decimal(18,4)"
BAND_TYPE = f"struct<lo:{MONEY},lo_op:string,hi:{MONEY},hi_op:string>"
RESULT_SCHEMA = "id string, article_number string"
METRIC_TYPES = {"monthly_sales": "double", "unit_profit": "double", "net_margin": "decimal(38,4)",
                "total_profit": "decimal(28,4)", "order_date_last": "date"}


def _band(lo: str, lo_op: Column, hi: str, hi_op: Column) -> Column:
    return F.struct(F.col(lo).cast(MONEY).alias("lo"), lo_op.alias("lo_op"),
                    F.col(hi).cast(MONEY).alias("hi"), hi_op.alias("hi_op"))


def _mirrored(op: Column) -> Column:
    """The comparator seen from the other side (bound on the left becomes metric on the left)."""
    return (F.when(op == "<", ">").when(op == ">", "<")
            .when(op == "<=", ">=").when(op == ">=", "<=").otherwise(op))


def changed_on_day(rules: DataFrame, day) -> DataFrame:
    """Rule rows created or updated on a calendar day (a null update never matches)."""
    d = date_literal(day)
    return rules.where((F.to_date("create_at") == d) | F.coalesce(F.to_date("update_at") == d, F.lit(False)))


def load_rules(rules: DataFrame) -> DataFrame:
    """Typed rule parameters with ``valid`` and ``error``; fields a rule does not use are null."""
    rt, sale = F.col("rule_type"), F.col("is_sale")
    t1, t2, t8 = rt == 1, rt == 2, rt == 8
    known = t1 | t2 | t8
    sells1, sells8 = t1 & (sale == 1), t8 & (sale == 1)
    statuses = F.filter(F.transform(F.split("order_status", ","), lambda s: F.trim(s)),
                        lambda s: s != F.lit(""))

    def ops_ok(*names):
        return reduce(lambda a, b: a & b, [F.coalesce(F.col(n).isin(list(COMPARATORS)), F.lit(False))
                                           for n in names])

    def present(*names):
        return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])

    bad_ops = (
        (sells1 & ~ops_ok("order_num_first_sign", "order_num_second_sign"))
        | (t1 & ~ops_ok("gross_profit_first_sign", "gross_profit_second_sign"))
        | (t2 & ~ops_ok("sales_put_freight_begin_symbol", "sales_put_freight_end_symbol"))
        | (sells8 & ~ops_ok("total_gross_first_sign", "total_gross_second_sign")))
    missing = (
        (t1 & ~present("created_date_ago", "def_month_last", "last_date_months_ago",
                       "gross_profit_avg_def_min", "gross_profit_avg_def_max"))
        | (sells1 & ~present("order_num_avg_def_min", "order_num_avg_def_max"))
        | (t2 & ~present("created_date_ago", "def_month_last", "sales_put_freight_begin",
                         "sales_put_freight_end"))
        | (t8 & ~present("def_month_last", "item_status"))
        | (sells8 & ~present("total_gross_def_min", "total_gross_def_max")))
    error = (F.when(~known | rt.isNull(), F.lit("unknown rule type"))
             .when(t1 & ~F.coalesce(sale.isin(0, 1), F.lit(False)), F.lit("type 1 needs is_sale 0 or 1"))
             .when(t8 & ~F.coalesce(sale.isin(1, 2), F.lit(False)), F.lit("type 8 needs is_sale 1 or 2"))
             .when(F.coalesce(F.size(statuses), F.lit(-1)) <= 0, F.lit("no order statuses"))
             .when(bad_ops, F.lit("invalid comparator"))
             .when(missing, F.lit("missing value")))
    return rules.select(
        "id", "rule_type",
        F.when(known, statuses).alias("order_statuses"),
        F.when(t1 | t2, F.col("created_date_ago")).alias("min_age_months"),
        F.when(known, F.col("def_month_last")).alias("window_months"),
        F.when(t1 | t8, sale).alias("is_sale"),
        F.when(t1, F.col("last_date_months_ago")).alias("profit_months"),
        F.when(t8, F.col("item_status")).alias("item_status"),
        F.when(sells1, _band("order_num_avg_def_min", F.col("order_num_first_sign"),
                             "order_num_avg_def_max", F.col("order_num_second_sign")))
        .cast(BAND_TYPE).alias("monthly_sales"),
        F.when(t1, _band("gross_profit_avg_def_min", F.col("gross_profit_first_sign"),
                         "gross_profit_avg_def_max", F.col("gross_profit_second_sign")))
        .cast(BAND_TYPE).alias("unit_profit"),
        F.when(t2, _band("sales_put_freight_begin", _mirrored(F.col("sales_put_freight_begin_symbol")),
                         "sales_put_freight_end", F.col("sales_put_freight_end_symbol")))
        .cast(BAND_TYPE).alias("net_margin"),
        F.when(sells8, _band("total_gross_def_min", F.col("total_gross_first_sign"),
                             "total_gross_def_max", F.col("total_gross_second_sign")))
        .cast(BAND_TYPE).alias("total_profit"),
        error.isNull().alias("valid"),
        error.alias("error"))


@dataclasses.dataclass(frozen=True)
class Rule:
    """One valid rule's parameters, as loaded by ``load_rules``."""

    id: str
    rule_type: int
    order_statuses: tuple[str, ...]
    window_months: int
    min_age_months: int | None = None
    is_sale: int | None = None
    profit_months: int | None = None
    item_status: int | None = None
    monthly_sales: Band | None = None
    unit_profit: Band | None = None
    net_margin: Band | None = None
    total_profit: Band | None = None

    @classmethod
    def from_row(cls, row) -> "Rule":
        return cls(
            id=row["id"], rule_type=row["rule_type"],
            order_statuses=tuple(row["order_statuses"] or ()),
            window_months=row["window_months"], min_age_months=row["min_age_months"],
            is_sale=row["is_sale"], profit_months=row["profit_months"], item_status=row["item_status"],
            monthly_sales=Band.from_row(row["monthly_sales"]), unit_profit=Band.from_row(row["unit_profit"]),
            net_margin=Band.from_row(row["net_margin"]), total_profit=Band.from_row(row["total_profit"]))

    @property
    def kind(self) -> str:
        return {(1, 1): "slow_sellers", (1, 0): "dormant", (8, 1): "status_profit",
                (8, 2): "status_dormant"}.get((self.rule_type, self.is_sale),
                                              "net_margin" if self.rule_type == 2 else "unknown")


def valid_rules(rules: DataFrame) -> list[Rule]:
    """Collect the valid rules of a (small) rule table."""
    loaded = load_rules(rules).where("valid")
    return [Rule.from_row(r) for r in loaded.collect()]


class RuleContext:
    """Shared inputs for evaluating rules on one warehouse at one ``as_of`` day."""

    def __init__(self, wh: Warehouse, as_of):
        self.wh = wh
        self.as_of = as_of

    def snapshot(self) -> DataFrame:
        return self.wh.table("sku_info_daily").where(F.col("dt") == date_literal(self.as_of))

    def aged(self, months: int) -> DataFrame:
        return (self.snapshot().where(F.col("launch_time") < months_back(self.as_of, months))
                .select("article_number").distinct())

    def snapshot_skus(self) -> DataFrame:
        return self.snapshot().select("article_number").distinct()

    def last_order(self) -> DataFrame:
        return metrics.sku_last_order(self.wh)

    def dormant(self, months) -> DataFrame:
        return self.last_order().where(F.col("order_date_last") < months_back(self.as_of, months))

    def active(self, months) -> DataFrame:
        return self.last_order().where(F.col("order_date_last") > months_back(self.as_of, months))


def tests_of(rule: Rule) -> list[tuple[str, int, Band]]:
    """The bands that a rule tests, each with its metric and the months that the metric covers."""
    return {"slow_sellers": [("monthly_sales", rule.window_months, rule.monthly_sales),
                             ("unit_profit", rule.profit_months, rule.unit_profit)],
            "dormant": [("unit_profit", rule.profit_months, rule.unit_profit)],
            "net_margin": [("net_margin", rule.window_months, rule.net_margin)],
            "status_profit": [("total_profit", rule.window_months, rule.total_profit)]}.get(rule.kind, [])


def wanted(rules: Sequence[Rule], *names: str) -> M.Wanted:
    """The order statuses and months for which some metrics are needed."""
    return {(r.order_statuses, months) for r in rules for name, months, _ in tests_of(r) if name in names}


def metric_ratios(ctx: RuleContext, rules: Sequence[Rule]) -> DataFrame | None:
    """Every metric the rules test as a ratio of two numbers: ``metric``, its key, ``numerator, denominator``."""
    frames = []

    def add(source: DataFrame, name: str, numerator: str, denominator: Column) -> None:
        frames.append(source.select(F.lit(name).alias("metric"), *M.KEY, F.col(numerator).cast("decimal(38,4)").alias("numerator"),
                                    denominator.cast("decimal(38,4)").alias("denominator")))

    sales = wanted(rules, "monthly_sales", "total_profit")
    if sales:
        both = M.window_sales(ctx.wh, ctx.as_of, sales)
        ratios = F.explode(F.array(
            F.struct(F.lit("monthly_sales").alias("metric"), F.col("quantity").cast("decimal(38,4)").alias("numerator"),
                     F.col("months").cast("decimal(38,4)").alias("denominator")),
            F.struct(F.lit("total_profit").alias("metric"), F.col("total_profit").cast("decimal(38,4)").alias("numerator"),
                     F.lit(1).cast("decimal(38,4)").alias("denominator"))))
        frames.append(both.select(*M.KEY, ratios.alias("r")).select("r.metric", *M.KEY, "r.numerator", "r.denominator"))
    late = wanted(rules, "unit_profit")
    if late:
        add(M.late_profit(ctx.wh, late), "unit_profit", "gross_profit", F.col("quantity"))
    margins = wanted(rules, "net_margin")
    if margins:
        add(M.window_margins(ctx.wh, ctx.as_of, margins), "net_margin", "net_margin", F.lit(1))
    return reduce(DataFrame.unionByName, frames) if frames else None


def run_rules(ctx: RuleContext, rules: Sequence[Rule], ratios: DataFrame | None = None) -> DataFrame:
    """The distinct ``id, article_number`` rows of all rules; empty when no rule is given.

    A SKU must pass every band of a rule, have its item status and be in the snapshot; then its
    age and last order day decide. A plan that also uses the rules' ``metric_ratios`` elsewhere passes
    them as ``ratios``, so that Spark can work them out once.
    """
    spark, rules = ctx.wh.spark, [r for r in rules if r.kind != "unknown"]
    if not rules:
        return spark.createDataFrame([], RESULT_SCHEMA)
    bands = [(k, metric, M.statuses_key(rule.order_statuses), months, dataclasses.astuple(band))
             for k, rule in enumerate(rules) for metric, months, band in tests_of(rule)]
    passed = []
    if bands:
        tests = spark.createDataFrame(bands, f"rule int, metric string, statuses string, months int, band {BAND_TYPE}")
        ratios = metric_ratios(ctx, rules) if ratios is None else ratios
        passed.append(ratios.join(tests, ["metric", "statuses", "months"])
                      .where(in_column_band(F.col("numerator"), F.col("denominator"), F.col("band")))
                      .select("rule", "article_number"))
    statuses = [(k, rule.item_status) for k, rule in enumerate(rules) if rule.item_status is not None]
    if statuses:
        passed.append(ctx.snapshot().join(spark.createDataFrame(statuses, "rule int, item_status int"), "item_status")
                      .select("rule", "article_number").distinct())
    terms = spark.createDataFrame(
        [(k, r.id, r.kind, r.min_age_months, r.window_months, len(tests_of(r)) + (r.item_status is not None))
         for k, r in enumerate(rules)],
        "rule int, id string, kind string, min_age int, window int, tests int")
    launched = ctx.snapshot().groupBy("article_number").agg(F.min("launch_time").alias("launch_time"))
    day, kind, last = date_literal(ctx.as_of), F.col("kind"), F.col("order_date_last")
    old_enough = F.col("min_age").isNull() | (F.col("launch_time") < F.add_months(day, -F.col("min_age")))
    cutoff = F.add_months(day, -F.col("window"))
    in_time = (F.when(kind.isin("dormant", "status_dormant"), last < cutoff).when(kind == "net_margin", last > cutoff)
               .otherwise(F.lit(True)))
    found = (reduce(DataFrame.unionByName, passed).groupBy("rule", "article_number").agg(F.count("*").alias("n"))
             .join(terms, "rule").where("n = tests").join(launched, "article_number").where(old_enough))
    if any(r.kind in ("dormant", "status_dormant", "net_margin") for r in rules):
        found = found.join(ctx.last_order(), "article_number", "left").where(in_time)
    return found.select("id", "article_number").distinct()


def rule_metrics(ctx: RuleContext, rules: Sequence[Rule]) -> DataFrame:
    """Per rule and snapshot SKU: the metric values the rule tests (else null) and whether it is retired.

    The values are gathered to one row per rule and SKU first, so the many pairs of a rule and a
    SKU are shuffled once and not for each metric.
    """
    spark, pair = ctx.wh.spark, ["rule", "article_number"]
    terms = F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(r.id).alias("id"), F.lit(r.kind).alias("kind"))
                                for k, r in enumerate(rules)]))
    rows = (ctx.snapshot_skus().join(ctx.last_order(), "article_number", "left")
            .select("article_number", "order_date_last", terms.alias("terms")).select("article_number", "order_date_last", "terms.*"))
    values = {name: F.lit(None) for name in METRIC_TYPES}
    values["order_date_last"] = F.when(F.col("kind").isin("dormant", "net_margin", "status_dormant"), F.col("order_date_last"))
    tests = [(k, metric, M.statuses_key(rule.order_statuses), months)
             for k, rule in enumerate(rules) for metric, months, _ in tests_of(rule)]
    ratios = metric_ratios(ctx, rules)
    if ratios is not None:
        top, units = F.col("numerator"), F.col("denominator").cast("double")
        found = {"monthly_sales": top.cast("double") / units, "unit_profit": F.try_divide(top.cast("double"), units),
                 "net_margin": top, "total_profit": top}
        tested = ratios.join(spark.createDataFrame(tests, "rule int, metric string, statuses string, months int"),
                             ["metric", "statuses", "months"])
        rows = rows.join(tested.groupBy(*pair).agg(*[F.max(F.when(F.col("metric") == name, value)).alias(name)
                                                     for name, value in found.items()]), pair, "left")
        values |= {name: F.col(name) for name in found}
    ids = spark.createDataFrame([(k, r.id) for k, r in enumerate(rules)], "rule int, id string")
    hits = run_rules(ctx, rules, ratios).join(ids, "id").select(*pair, F.lit(True).alias("hit"))
    return rows.join(hits, pair, "left").select(
        "id", "article_number", *[values[name].cast(kind_of).alias(name) for name, kind_of in METRIC_TYPES.items()],
        F.coalesce("hit", F.lit(False)).alias("retired"))


def limit_to_loaded(wh: Warehouse, day) -> Warehouse:
    """The warehouse as loaded by the end of ``day``: rows with ``dt <= day``, rules created by then."""
    d = date_literal(day)
    frames = {name: wh.table(name).where(F.col("dt") <= d)
              for name in ("customer_order_log", "order_item_log", "bonus_point_log",
                           "purchase_order_log", "purchase_item_log", "sku_info_daily")}
    end = F.lit(_dt.datetime.combine(as_date(day) + _dt.timedelta(days=1), _dt.time()).isoformat(" "))
    frames["sku_rule"] = wh.table("sku_rule").where(F.col("create_at") < end.cast("timestamp_ntz"))
    return Warehouse(wh.spark, wh.root, {**wh.frames, **frames}, wh.materialize)

