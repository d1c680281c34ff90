"""Operations-database tables over JDBC, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole database table.

    With ``partition_column`` (a numeric, date or timestamp column) and its bounds the
    read is split into ``num_partitions`` range queries run by separate tasks; the
    bounds only shape the ranges, no row is filtered out. Connection settings come
    from the caller, never from code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def key_range(spark: SparkSession, url: str, table: str, column: str,
              properties: dict | None = None) -> tuple:
    """Min and max of a key, pushed to the database as one aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = jdbc_read(spark, url, query, properties).first()
    return row["lo"], row["hi"]
