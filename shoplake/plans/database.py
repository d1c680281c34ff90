"""Copying operations-database tables into the warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.sinks.tables import overwrite_table
from shoplake.sources.jdbc import jdbc_read, key_range


def database_table_copy(spark: SparkSession, url: str, table: str, target: str,
                        properties: dict | None = None, split_column: str | None = None,
                        num_partitions: int = 8) -> DataFrame:
    """Copy a whole database table into a warehouse table, unchanged.

    With ``split_column`` (numeric, date or timestamp) the read is split into
    ``num_partitions`` key ranges between the column's min and max, each read by its
    own task; rows outside the ranges (including nulls) still land in the first and
    last ranges, so nothing is lost. Returns a reader over the stored table.
    """
    if split_column:
        lo, hi = key_range(spark, url, table, split_column, properties)
        if lo is None:
            rows = jdbc_read(spark, url, table, properties)
        else:
            rows = jdbc_read(spark, url, table, properties, split_column, lo, hi, num_partitions)
    else:
        rows = jdbc_read(spark, url, table, properties)
    return overwrite_table(rows, target)


def read_rules(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The retirement rule table as served by the operations database (a small table, one task)."""
    return jdbc_read(spark, url, table, properties)
