"""Retirement rule jobs: load and validate rules, run one rule, the daily batch and backfills."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import as_date
from shoplake.operators import rules as R
from shoplake.operators.daily_load import loaded_warehouse
from shoplake.operators.metrics import DEFAULT_AS_OF
from shoplake.session import job_folder, shared_folder, warehouse_folder
from shoplake.sinks.tables import TableVersions, append_new_keys, replace_partition, read_or_none, staged
from shoplake.sources.tables import Warehouse

log = logging.getLogger(__name__)


def rule_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Stored rule rows as typed parameters, each marked valid or invalid with a reason."""
    return R.load_rules(Warehouse(spark, root).table("sku_rule"))


def changed_rules_on_day(spark: SparkSession, root: str, day=DEFAULT_AS_OF) -> DataFrame:
    """Rule rows created or updated on ``day``, all columns as stored."""
    return R.changed_on_day(Warehouse(spark, root).table("sku_rule"), day)


def _one_rule(spark: SparkSession, root: str, rule_id: str, kind: str, as_of) -> DataFrame:
    wh = Warehouse(spark, root)
    chosen = [r for r in R.valid_rules(wh.table("sku_rule").where(F.col("id") == rule_id))
              if r.kind == kind]
    return R.run_rules(R.RuleContext(wh, as_of), chosen)


def retire_slow_sellers(spark: SparkSession, root: str, rule_id: str = "101",
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule type 1, is_sale 1: old SKUs with monthly sales and late unit profit in band."""
    return _one_rule(spark, root, rule_id, "slow_sellers", as_of)


def retire_dormant(spark: SparkSession, root: str, rule_id: str = "102", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule type 1, is_sale 0: old SKUs unsold since the window start, late unit profit in band."""
    return _one_rule(spark, root, rule_id, "dormant", as_of)


def retire_by_net_margin(spark: SparkSession, root: str, rule_id: str = "201",
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule type 2: old, still-selling SKUs whose net margin is in band."""
    return _one_rule(spark, root, rule_id, "net_margin", as_of)


def retire_by_status_profit(spark: SparkSession, root: str, rule_id: str = "801",
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule type 8, is_sale 1: SKUs with the rule's item status and total profit in band."""
    return _one_rule(spark, root, rule_id, "status_profit", as_of)


def retire_by_status_dormant(spark: SparkSession, root: str, rule_id: str = "802",
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule type 8, is_sale 2: SKUs with the rule's item status unsold since the window start."""
    return _one_rule(spark, root, rule_id, "status_dormant", as_of)


def rule_batch(wh: Warehouse, changed_on, as_of, rules: DataFrame | None = None) -> DataFrame:
    """Distinct ``(id, article_number)`` rows of every valid rule changed on ``changed_on``.

    ``rules`` is the rule table as read from the operations database (for example
    with ``sources.jdbc.jdbc_read``); by default the warehouse's ``sku_rule`` table.
    Invalid rules and unknown types are reported in the log and skipped.
    """
    table = wh.table("sku_rule") if rules is None else rules
    loaded = R.load_rules(R.changed_on_day(table, changed_on))
    rows = loaded.collect()
    for row in rows:
        if not row["valid"]:
            log.warning("rule %s skipped: %s", row["id"], row["error"])
    chosen = [R.Rule.from_row(r) for r in rows if r["valid"]]
    return R.run_rules(R.RuleContext(wh, as_of), chosen)


def daily_rule_batch(spark: SparkSession, root: str, changed_on=DEFAULT_AS_OF, as_of=DEFAULT_AS_OF,
                     results: str | None = None, materialize: bool = False,
                     rules: DataFrame | None = None, stored: str | None = None) -> DataFrame:
    """Run the day's changed rules and append their candidates to the results table.

    ``rules`` is the rule table as read from the operations database; by default the
    warehouse's copy. ``stored`` is the folder of the nightly load, whose current-state tables and
    last order days then replace those derived from the logs.

    All rules form one plan in which shared subplans (current-state tables, the
    windowed version choices of every window, the last order day) run once. With
    ``materialize`` those shared frames are instead written once to the shared
    folder and read back, which pays off for large rule sets. The run's rows are
    checkpointed once so the append and the returned frame do not recompute them.
    """
    shared_folder(spark)
    wh = loaded_warehouse(TableVersions(spark, stored), root) if stored else Warehouse(spark, root, materialize=materialize)
    rows = rule_batch(wh, changed_on, as_of, rules).checkpoint(eager=True)
    rows.write.mode("append").parquet(results or f"{warehouse_folder(spark)}/retirements")
    return rows


def retirement_append_dedup(spark: SparkSession, root: str, changed_on=DEFAULT_AS_OF,
                            as_of=DEFAULT_AS_OF, results: str | None = None, runs: int = 2,
                            materialize: bool = False) -> DataFrame:
    """Append a run's candidates twice to a results table, skipping pairs already stored.

    The candidates are stored once, so that a repeated append does not work them out from the logs again.
    """
    target = results or job_folder(spark, "retirements")
    stored = None
    rows = staged(rule_batch(Warehouse(spark, root, materialize=materialize), changed_on, as_of), "candidates")
    for _ in range(runs):
        stored = append_new_keys(rows, target, ["id", "article_number"])
    return stored


def retirement_backfill(spark: SparkSession, root: str, start=_dt.date(2021, 8, 25),
                        end=_dt.date(2021, 9, 1), target: str | None = None,
                        materialize: bool = False) -> DataFrame:
    """Rerun the daily batch for each day, on the data loaded by that day.

    Each day's rows replace that day's ``run_day`` partition of the target table.
    """
    target = target or f"{warehouse_folder(spark)}/retirement_backfill"
    wh = Warehouse(spark, root, materialize=materialize)
    day = as_date(start)
    last = as_date(end)
    days = []
    while day <= last:
        rows = rule_batch(R.limit_to_loaded(wh, day), day, day)
        out = rows.select(F.lit(day).alias("run_day"), "id", "article_number")
        replace_partition(out, target, "run_day", day)
        days.append(day)
        day += _dt.timedelta(days=1)
    schema = "id string, article_number string, run_day date"
    stored = read_or_none(spark, target, spark.createDataFrame([], schema))
    if stored is None:
        return spark.createDataFrame([], "run_day date, id string, article_number string")
    return stored.where(F.col("run_day").isin(days)).select("run_day", "id", "article_number")


def rule_sku_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, materialize: bool = False) -> DataFrame:
    """For every valid rule and snapshot SKU: the metrics the rule tests and whether it retires the SKU."""
    wh = Warehouse(spark, root, materialize=materialize)
    chosen = [r for r in R.valid_rules(wh.table("sku_rule")) if r.kind != "unknown"]
    if not chosen:
        metrics = ", ".join(f"{name} {kind}" for name, kind in R.METRIC_TYPES.items())
        return spark.createDataFrame([], f"{R.RESULT_SCHEMA}, {metrics}, retired boolean")
    return R.rule_metrics(R.RuleContext(wh, as_of), chosen)


KIND_NAMES = {"slow_sellers": "slow", "dormant": "dormant", "net_margin": "margin",
              "status_profit": "sprofit", "status_dormant": "sdormant"}


def retirement_rule_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per valid rule: how many of the day's snapshot SKUs it would retire, and what share.

    Lets operations review a rule's reach before its candidates are acted on.
    ``kind`` is a short code: slow, dormant, margin, sprofit or sdormant.
    """
    wh = Warehouse(spark, root)
    ctx = R.RuleContext(wh, as_of)
    chosen = [r for r in R.valid_rules(wh.table("sku_rule")) if r.kind != "unknown"]
    total = ctx.snapshot_skus().count()
    rules = spark.createDataFrame([(r.id, KIND_NAMES[r.kind]) for r in chosen], "id string, kind string")
    counts = R.run_rules(ctx, chosen).groupBy("id").agg(F.count("*").alias("n"))
    return rules.join(counts, "id", "left").select(
        "id", "kind", F.coalesce("n", F.lit(0).cast("bigint")).alias("retired_skus"),
        F.lit(total).cast("bigint").alias("snapshot_skus"),
        F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.lit(float(total))).alias("retired_share"))
