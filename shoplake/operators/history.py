"""Histories: counters per day over a range of days, and periods in which attributes stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import date_literal
from shoplake.operators.documents import COUNTERS

# Whole days that the windows of the four counters span.
WINDOW_DAYS = dict(zip(COUNTERS, (1, 7, 14, 30)))


def daily_counts(lines: DataFrame, first, last) -> DataFrame:
    """Trailing order counters of each listing at the midnight that begins each day of a range.

    ``lines`` hold ``listing_id, customer_order_id, created_date``. An order enters all windows at the
    first midnight not before its creation and leaves each after as many midnights as the window has
    days. So orders are reduced to changes per listing and day, and running sums over those give the
    counters; the days between two changes repeat them. Days with four zeros have no row.
    """
    created, start, end = F.col("created_date"), date_literal(first), date_literal(last)
    midnight = F.to_date(created)
    enters = F.when(created > midnight.cast("timestamp_ntz"), F.date_add(midnight, 1)).otherwise(midnight)
    entered = (lines.groupBy("listing_id", "customer_order_id").agg(F.max("created_date").alias("created_date"))
               .select(F.col("listing_id").alias("id"), enters.alias("day"))
               .where(F.col("day").between(F.date_sub(start, max(WINDOW_DAYS.values())), end))
               .groupBy("id", "day").agg(F.count("*").alias("n")))
    changes = [F.struct(F.col("day"), *[F.col("n").alias(c) for c in COUNTERS])]
    changes += [F.struct(F.date_add("day", days).alias("day"),
                         *[(F.col("n") * (-1 if c == name else 0)).alias(c) for c in COUNTERS])
                for name, days in WINDOW_DAYS.items()]
    daily = (entered.select("id", F.explode(F.array(*changes)).alias("change")).select("id", "change.*")
             .groupBy("id", "day").agg(*[F.sum(c).alias(c) for c in COUNTERS]))
    by_day = Window.partitionBy("id").orderBy("day")
    spans = daily.select("id", F.greatest("day", start).alias("begins"),
                         F.least(F.date_sub(F.lead("day").over(by_day), 1), end).alias("ends"),
                         *[F.sum(c).over(by_day).alias(c) for c in COUNTERS])
    return (spans.where((F.col(COUNTERS[-1]) > 0) & (F.col("begins") <= F.col("ends")))
            .select(F.explode(F.sequence("begins", "ends")).alias("day"), "id", *COUNTERS))


def attribute_periods(snapshots: DataFrame, key: str, attributes: list[str], day: str = "dt") -> DataFrame:
    """One row per key and longest run of successive snapshot days with equal attributes.

    Snapshot days are the distinct days of the table, so a day on which no snapshot was taken
    interrupts nothing, but a snapshot without the key does. Of several rows of a key and day the
    greatest counts, comparing columns in table order, null lowest. Null equals null.
    """
    days = snapshots.select(day).distinct()
    days = days.select(day, F.row_number().over(Window.orderBy(day)).alias("number"))  # a row per day
    best = snapshots.groupBy(key, day).agg(F.max(F.struct(*snapshots.columns)).alias("row"))
    rows = best.select(key, day, F.struct(*[F.col(f"row.{a}").alias(a) for a in attributes]).alias("now")).join(days, day)
    by_day = Window.partitionBy(key).orderBy("number")
    goes_on = (F.lag("number").over(by_day) == F.col("number") - 1) & F.lag("now").over(by_day).eqNullSafe(F.col("now"))
    periods = (rows.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
               .withColumn("period", F.sum("new").over(by_day))
               .groupBy(key, "period").agg(F.min(day).alias("valid_from"), F.max(day).alias("valid_to"), F.first("now").alias("now")))
    newest = snapshots.agg(F.max(day).alias("newest"))
    return (periods.join(newest, F.col("valid_to") == F.col("newest"), "left")
            .select(key, "valid_from", "valid_to", F.col("newest").isNotNull().alias("is_current"), "now.*"))
