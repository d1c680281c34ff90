"""Data-quality checks on the change logs and snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.versions import CURRENT_RULE, current_state
from shoplake.sources.tables import Warehouse


def _delay(df: DataFrame):
    return F.datediff(F.col("dt"), F.to_date("modified_date"))


def log_quality(df: DataFrame, table: str) -> DataFrame:
    """One row of counts for a change log, from one chain of partial-aggregating group-bys.

    Rows are first grouped by all columns (one group per distinct row, carrying its
    copy count and load delay), then per (id, version time), then per id, then
    globally; no group is ever collected.
    """
    key, leading, newest = CURRENT_RULE[table]
    t = leading[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "delay", _delay(df))
    per_time = per_row.groupBy(key, t).agg(
        F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies"),
        F.sum(F.when(F.col("delay") > 0, F.col("copies")).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("delay") < 0, F.col("copies")).otherwise(0)).alias("early"))
    pick = F.max_by if newest else F.min_by
    per_id = per_time.groupBy(key).agg(
        F.sum("n").alias("n"), F.sum("copies").alias("copies"), F.sum("late").alias("late"),
        F.sum("early").alias("early"), pick("n", t).alias("at_pick"))
    totals = per_id.agg(
        F.sum("copies").alias("rows"), F.sum("n").alias("distinct_rows"), F.count(F.lit(1)).alias("ids"),
        F.sum("late").alias("late_rows"), F.sum("early").alias("early_rows"),
        F.count_if(F.col("at_pick") >= 2).alias("tied_ids"))
    return totals.select(
        F.lit(table).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "distinct_rows", "ids", "late_rows", "early_rows", "tied_ids")])


def change_log_quality(wh: Warehouse, tables=tuple(CURRENT_RULE)) -> DataFrame:
    return reduce(DataFrame.unionByName, [log_quality(wh.table(t), t) for t in tables])


def version_ties(df: DataFrame, table: str) -> DataFrame:
    """Ids whose newest change time is held by two or more distinct rows, with the winner's dt."""
    distinct = df.distinct()
    per_time = distinct.groupBy("id", "modified_date").agg(F.count(F.lit(1)).alias("tied_rows"))
    newest = (per_time.groupBy("id")
              .agg(F.max("modified_date").alias("modified_date"),
                   F.max_by("tied_rows", "modified_date").alias("tied_rows"))
              .where(F.col("tied_rows") >= 2))
    winners = current_state(df, table).select("id", F.col("dt").alias("winner_dt"))
    return newest.join(winners, "id").select(
        F.lit(table).alias("table_name"), "id", "modified_date", "tied_rows", "winner_dt")


def late_rows(df: DataFrame, table: str) -> DataFrame:
    """Row counts per load delay in days (``dt`` minus the change date), zero delays left out."""
    delayed = df.select(_delay(df).cast("int").alias("delay_days")).where(F.col("delay_days") != 0)
    return delayed.groupBy("delay_days").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "delay_days", "rows")


def snapshot_key_conflicts(snapshots: DataFrame) -> DataFrame:
    """(dt, SKU) keys with two or more rows; ``conflict`` when the rows differ."""
    per_row = snapshots.groupBy(*snapshots.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("dt", "article_number")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select("dt", "article_number", "rows", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflict")))
