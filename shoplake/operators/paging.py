"""Top-k, previews and pages.

``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: every partition
keeps its own k best rows and only those reach the final merge, so no global sort
or single-task shuffle of the input happens. A page is the top ``page * size`` rows
with the first ``(page - 1) * size`` dropped; deep pages cost more, as in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def page(df: DataFrame, order: list[Column], page_no: int, size: int,
         rank_col: str | None = None) -> DataFrame:
    """Rows ranked ``(page_no - 1) * size + 1`` to ``page_no * size`` under a total order."""
    if page_no < 1 or size < 1:
        raise ValueError("pages and sizes start at 1")
    first = (page_no - 1) * size
    best = df.orderBy(*order).limit(page_no * size)
    # The top rows are few (at most page_no * size); rank them in one ordered window.
    ranked = best.withColumn("__rank", F.row_number().over(Window.orderBy(*order)))
    out = ranked.where(F.col("__rank") > first).orderBy("__rank")
    if rank_col:
        out = out.withColumn(rank_col, F.col("__rank").cast("bigint"))
        return out.select(rank_col, *[c for c in df.columns])
    return out.drop("__rank")
