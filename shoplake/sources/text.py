"""Text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, in a ``value`` column."""
    return spark.read.text(path)
