"""Figures for planning what to delist and what to buy: stock, joint sales and a sales forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import as_date, date_literal, day_of, months_back
from shoplake.operators import metrics
from shoplake.operators.metrics import DEFAULT_STATUSES
from shoplake.operators.versions import latest_version
from shoplake.sinks.tables import staged
from shoplake.sources.tables import Warehouse

PAIRS_A_TASK = 500_000
FORECAST_MONTHS = 3
HISTORY_MONTHS = 12


def dated_purchases(wh: Warehouse, as_of) -> DataFrame:
    """Purchase lines with units, at the earliest date that their purchase number has, up to ``as_of``."""
    lines = (wh.derived("purchase_items_current", lambda: latest_version(wh.table("purchase_item_log")))
             .where((F.col("quantity") > 0) & F.col("article_number").isNotNull()))
    dates = (wh.derived("purchase_orders_current", lambda: latest_version(wh.table("purchase_order_log")))
             .groupBy("purchase_order_no").agg(F.min("purchase_date").alias("purchase_date")))
    return (lines.join(dates, "purchase_order_no").withColumn("day", day_of("purchase_date"))
            .where(F.col("day") <= date_literal(as_of))
            .select("article_number", "day", "purchase_date", "id", "quantity", F.coalesce("unit_cost", F.lit(0)).alias("unit_cost")))


def stock_value(wh: Warehouse, as_of) -> DataFrame:
    """Units bought, sold and left per SKU, and the cost of those left when the oldest are sold first.

    Purchases are summed by day first. Only the day on which the remaining stock runs out is
    looked at line by line, so a SKU with very many purchases is never sorted as a whole.
    """
    bought = dated_purchases(wh, as_of)
    newest_day = Window.partitionBy("article_number").orderBy(F.desc("day"))
    whole = Window.partitionBy("article_number")
    sold = (metrics.sold_lines(wh, DEFAULT_STATUSES).where(F.col("order_day") <= date_literal(as_of))
            .groupBy("article_number").agg(F.sum("quantity").alias("sold")))
    days = (bought.groupBy("article_number", "day")
            .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"))
            .withColumn("purchased", F.sum("units").over(whole))
            .withColumn("later", F.sum("units").over(newest_day) - F.col("units"))
            .join(sold, "article_number", "left")
            .withColumn("sold", F.greatest("sold", F.lit(0)))
            .withColumn("in_stock", F.greatest(F.col("purchased") - F.col("sold"), F.lit(0)))
            .withColumn("left", F.col("in_stock") - F.col("later")))
    totals = days.groupBy("article_number").agg(
        F.max("purchased").alias("purchased"), F.max("sold").alias("sold"), F.max("in_stock").alias("in_stock"),
        F.sum(F.when(F.col("left") >= F.col("units"), F.col("cost"))).alias("whole_days"))
    newest_line = Window.partitionBy("article_number", "day").orderBy(F.desc("purchase_date"), F.desc("id"))
    broken = days.where("left > 0 AND left < units").select("article_number", "day", "left")
    units = F.least("quantity", F.greatest(F.col("left") - F.col("before"), F.lit(0)))
    part = (bought.join(broken, ["article_number", "day"])
            .withColumn("before", F.sum("quantity").over(newest_line) - F.col("quantity"))
            .groupBy("article_number").agg(F.sum(units * F.col("unit_cost")).alias("part_day")))
    value = F.coalesce("whole_days", F.lit(0)) + F.coalesce("part_day", F.lit(0))
    return totals.join(part, "article_number", "left").select(
        "article_number", "purchased", "sold", "in_stock", value.cast("decimal(28,4)").alias("stock_value"))


def bought_together(wh: Warehouse) -> DataFrame:
    """For each SKU and each other SKU in its orders: the number and share of orders with both.

    Orders hold many more pairs than lines, so the pairs are counted first and then dealt to as many
    tasks as they need, whatever the size of the logs.
    """
    baskets = staged(metrics.sold_lines(wh, DEFAULT_STATUSES)
                     .where(F.col("article_number").isNotNull() & F.col("created_date").isNotNull())
                     .groupBy("customer_order_id").agg(F.array_sort(F.collect_set("article_number")).alias("skus")), "baskets")
    size = F.size("skus").cast("long")
    tasks = (baskets.agg(F.sum(size * (size - 1))).head()[0] or 0) // (2 * PAIRS_A_TASK) + 1
    # Each pair is counted in one direction, in text order, and then given in both.
    pairs = (baskets.repartition(tasks).select("skus", F.posexplode("skus").alias("at", "first"))
             .select("first", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("second"))
             .repartition(tasks, "first", "second").groupBy("first", "second").agg(F.count("*").alias("orders_together")))
    both = F.explode(F.array(F.struct(F.col("first").alias("article_number"), F.col("second").alias("other_article_number")),
                             F.struct(F.col("second").alias("article_number"), F.col("first").alias("other_article_number"))))
    orders = baskets.select(F.explode("skus").alias("article_number")).groupBy("article_number").agg(F.count("*").alias("orders"))
    return (pairs.select(both.alias("pair"), "orders_together").select("pair.*", "orders_together")
            .repartition(tasks, "article_number").join(orders, "article_number").select(
                "article_number", "other_article_number", "orders_together", "orders",
                (F.col("orders_together") / F.col("orders")).alias("share")))


def sales_forecast(wh: Warehouse, first_month) -> DataFrame:
    """Expected units per SKU in each of the three months from ``first_month`` on.

    A SKU's average over its last twelve months (fewer if it is younger) is drawn towards the
    average of all SKUs, the more so the fewer months it has and the more its sales vary from month
    to month compared with the differences between SKUs. SKUs without sales in those months expect none.
    """
    first = as_date(first_month).replace(day=1)
    start = date_literal(first)
    history = metrics.sku_monthly_sales(wh).where(F.col("month") < start)
    recent = F.when(F.col("month") >= months_back(first, HISTORY_MONTHS), F.coalesce("quantity", F.lit(0)).cast("double"))
    skus = (history.groupBy("article_number")
            .agg(F.min("month").alias("seen"), F.coalesce(F.sum(recent), F.lit(0.0)).alias("units"),
                 F.coalesce(F.sum(recent * recent), F.lit(0.0)).alias("squares"), F.count(recent).alias("active"))
            .withColumn("months", F.least(F.months_between(start, "seen"), F.lit(HISTORY_MONTHS)).cast("double"))
            .withColumn("mean", F.col("units") / F.col("months")))
    selling = skus.where("active > 0")
    overall = selling.agg(
        F.avg("mean").alias("mean"), F.var_samp("mean").alias("spread"), F.avg(1 / F.col("months")).alias("inverse"),
        F.try_divide(F.sum(F.col("squares") - F.col("units") * F.col("mean")), F.sum(F.col("months") - 1)).alias("noise")).head()
    noise, between = overall.noise or 0.0, (overall.spread or 0.0) - (overall.noise or 0.0) * (overall.inverse or 0.0)
    # The share of a SKU's own average: one if months don't vary, none if SKUs don't differ.
    own = F.col("months") * max(between, 0.0) / (F.col("months") * max(between, 0.0) + noise) if noise > 0 else F.lit(1.0)
    expected = F.when(F.col("active") == 0, 0.0).otherwise(own * F.col("mean") + (1 - own) * (overall["mean"] or 0.0))
    months = F.explode(F.sequence(start, F.add_months(start, FORECAST_MONTHS - 1), F.expr("INTERVAL 1 MONTH")))
    return skus.select("article_number", months.alias("month"), F.greatest(expected, F.lit(0.0)).alias("quantity"))
