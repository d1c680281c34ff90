"""Text folders: one line per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, line: Column | str | None = None) -> None:
    """Write one line per row: the single string column, or the ``line`` expression."""
    if line is not None:
        df = df.select((F.col(line) if isinstance(line, str) else line).alias("value"))
    df.write.text(path)
