"""Running a caller's SQL statement over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_transform(spark: SparkSession, statement: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``statement`` with each DataFrame in ``frames`` bound to ``{name}``.

    ``args`` fills named parameters (``:name``) safely, never by string pasting. A
    command such as ``INSERT INTO t SELECT ... FROM {docs}`` runs at once and returns
    an empty frame; a query returns its rows lazily.
    """
    return spark.sql(statement, args=args, **frames)
