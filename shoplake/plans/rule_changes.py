"""What edits of the retirement rules changed: the parameters, and the SKUs on the retirement list."""

from __future__ import annotations

import dataclasses
import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from shoplake.functions.dates import date_literal
from shoplake.operators import rules as R
from shoplake.operators.metrics import DEFAULT_AS_OF
from shoplake.operators.versions import latest_version
from shoplake.sources.tables import Warehouse

log = logging.getLogger(__name__)
OLD_DAY, NEW_DAY = _dt.date(2021, 8, 31), _dt.date(2021, 9, 1)
NO_PARAMETERS = ("id", "create_at", "update_at", "dt")


def rules_of_load(wh: Warehouse, day) -> DataFrame:
    """The rule table as loaded on a day, one row per id: the one updated last, then created last."""
    return latest_version(wh.table("sku_rule_load").where(F.col("dt") == date_literal(day)), "id", ("update_at", "create_at"))


def _text(column: Column, kind: DataType) -> Column:
    return (column.cast("decimal(18,4)") if isinstance(kind, DecimalType) else column).cast("string")


def rule_changes_audit(spark: SparkSession, root: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """Rule parameters that differ between two loads, with their old and new values as text.

    ``change`` says whether the whole rule was added, removed or changed.
    """
    wh = Warehouse(spark, root)
    old, new = rules_of_load(wh, old_day).alias("old"), rules_of_load(wh, new_day).alias("new")
    values = F.array(*[F.struct(
        F.lit(f.name).alias("parameter"), _text(F.col(f"old.{f.name}"), f.dataType).alias("old_value"),
        _text(F.col(f"new.{f.name}"), f.dataType).alias("new_value"))
        for f in wh.table("sku_rule_load").schema if f.name not in NO_PARAMETERS])
    change = (F.when(F.col("old.id").isNull(), "added").when(F.col("new.id").isNull(), "removed").otherwise("changed"))
    return (old.join(new, F.col("old.id") == F.col("new.id"), "full")
            .select(F.coalesce("old.id", "new.id").alias("id"), change.alias("change"), F.explode(values).alias("value"))
            .where(~F.col("value.old_value").eqNullSafe(F.col("value.new_value")))
            .select("id", "value.parameter", "change", "value.old_value", "value.new_value"))


def _valid(rows: DataFrame, name: str) -> dict[str, R.Rule]:
    loaded = R.load_rules(rows).collect()
    for row in loaded:
        if not row["valid"]:
            log.warning("%s version of rule %s retires nothing: %s", name, row["id"], row["error"])
    return {row["id"]: R.Rule.from_row(row) for row in loaded if row["valid"]}


def rule_change_impact(spark: SparkSession, root: str, old_day=OLD_DAY, new_day=NEW_DAY, as_of=DEFAULT_AS_OF) -> DataFrame:
    """SKUs that enter or leave the retirement list because rules changed between two loads.

    Both versions of every changed rule run on the same facts, in one pass. Versions that are
    missing or invalid retire nothing; the log names the invalid ones.
    """
    wh = Warehouse(spark, root)
    old, new = _valid(rules_of_load(wh, old_day), "old"), _valid(rules_of_load(wh, new_day), "new")
    changed = [i for i in old.keys() | new.keys() if old.get(i) != new.get(i)]
    versions = [dataclasses.replace(rules[i], id=f"{change} {i}")
                for change, rules in (("leaves", old), ("enters", new)) for i in changed if i in rules]
    found = R.run_rules(R.RuleContext(wh, as_of), versions)
    change, rule = F.substring_index("id", " ", 1), F.expr("substring(id, instr(id, ' ') + 1)")
    return (found.select(rule.alias("id"), "article_number", change.alias("change"))
            .groupBy("id", "article_number").agg(F.count("*").alias("n"), F.first("change").alias("change"))
            .where("n = 1").select("id", "article_number", "change"))
