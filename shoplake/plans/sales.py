"""Per-SKU sales, profit and purchasing jobs over the warehouse change logs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import metrics
from shoplake.operators.metrics import DEFAULT_AS_OF, DEFAULT_STATUSES
from shoplake.session import warehouse_folder
from shoplake.sinks.tables import overwrite_table
from shoplake.sources.tables import Warehouse

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def sku_last_order(spark: SparkSession, root: str) -> DataFrame:
    """Last day each SKU was ordered, over all history and statuses."""
    return metrics.sku_last_order(Warehouse(spark, root))


def avg_monthly_sales(spark: SparkSession, root: str, statuses: Sequence[str] = DEFAULT_STATUSES,
                      as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Average monthly units per SKU over a trailing window of orders in ``statuses``."""
    return metrics.avg_monthly_sales(Warehouse(spark, root), statuses, as_of, months)


def unit_gross_profit(spark: SparkSession, root: str, statuses: Sequence[str] = DEFAULT_STATUSES,
                      months: int = 6) -> DataFrame:
    """Gross profit per unit over the months ending at each SKU's last order day."""
    return metrics.unit_gross_profit(Warehouse(spark, root), statuses, months)


def purchase_order_cost(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Distinct purchase orders in the months up to each SKU's last sale, at 2.2 each."""
    return metrics.purchase_order_cost(Warehouse(spark, root), months)


def profit_and_freight(spark: SparkSession, root: str, statuses: Sequence[str] = DEFAULT_STATUSES,
                       as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Profit and freight shares per SKU for orders first recorded in a listed status."""
    return metrics.profit_and_freight(Warehouse(spark, root), statuses, as_of, months)


def total_gross_profit(spark: SparkSession, root: str, statuses: Sequence[str] = DEFAULT_STATUSES,
                       as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Total gross profit per SKU over a trailing window."""
    return metrics.total_gross_profit(Warehouse(spark, root), statuses, as_of, months)


def net_margin(spark: SparkSession, root: str, statuses: Sequence[str] = DEFAULT_STATUSES,
               as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Profit minus freight minus purchase order cost per SKU."""
    return metrics.net_margin(Warehouse(spark, root), statuses, as_of, months)


def sku_monthly_sales(spark: SparkSession, root: str,
                      statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Units, gross profit, orders and lines per SKU and order month."""
    return metrics.sku_monthly_sales(Warehouse(spark, root), statuses)


def sku_topic_build(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    statuses: Sequence[str] = DEFAULT_STATUSES, target: str | None = None) -> DataFrame:
    """Overwrite the per-SKU summary table and return it."""
    topic = metrics.sku_topic(Warehouse(spark, root), as_of, statuses)
    return overwrite_table(topic, target or f"{warehouse_folder(spark)}/sku_topic")


def unit_profit_quantiles(spark: SparkSession, root: str, probabilities: Sequence[float] = QUANTILES,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of unit gross profit across SKUs.

    ``percentile_approx`` keeps a bounded summary per partition and merges them, so
    the rank error is at most 1/``accuracy`` of the SKU count without a global sort.
    """
    ratios = (metrics.unit_gross_profit(Warehouse(spark, root))
              .where(F.col("unit_gross_profit").isNotNull()))
    summary = ratios.agg(F.percentile_approx("unit_gross_profit", list(probabilities), accuracy)
                         .alias("values"))
    return summary.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))


def distinct_orders_per_sku_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per SKU, for dashboards.

    Counted exactly: most SKUs have a few dozen orders, for which a sketch is both larger and
    less accurate than the distinct pairs.
    """
    lines = metrics.current_lines(Warehouse(spark, root)).where(F.col("article_number").isNotNull())
    pairs = lines.select("article_number", "customer_order_id").distinct()
    return pairs.groupBy("article_number").agg(F.count("customer_order_id").alias("orders"))


def trailing_order_counts(spark: SparkSession, root: str,
                          at=_dt.datetime(2021, 9, 1)) -> DataFrame:
    """Orders per listing in the trailing 24 hours and 7, 14 and 30 days before ``at``."""
    return metrics.trailing_order_counts(Warehouse(spark, root), at)
