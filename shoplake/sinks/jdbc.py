"""Appending results to a database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplake.sources.jdbc import jdbc_read


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                skip_existing: list[str] | None = None) -> None:
    """Append rows to a database table; each task writes its partition in batches.

    With ``skip_existing`` (key columns) rows whose key the table already holds are
    left out, so rerunning a day appends nothing new; the stored keys are read once
    and anti-joined in Spark.
    """
    rows = df.dropDuplicates(skip_existing) if skip_existing else df
    if skip_existing:
        stored = jdbc_read(df.sparkSession, url, table, properties).select(*skip_existing)
        rows = rows.join(stored, skip_existing, "left_anti")
    writer = rows.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
