"""Word counts, tokenization and line matching over text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import text as T
from shoplake.operators.paging import top_k
from shoplake.session import job_folder, shared_folder
from shoplake.sources.tables import Warehouse


def word_count(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Count space-separated words over every line of every document and save them as text.

    The counts are checkpointed once, then written as ``(word,count)`` lines to
    ``output`` (by default a new folder under the shared folder) and returned.
    """
    shared_folder(spark)
    docs = Warehouse(spark, root).table("documents")
    counts = T.word_count(T.text_tokens(docs)).checkpoint(eager=True)
    T.count_lines_as_text(counts).write.text(output or job_folder(spark, "word_count"))
    return counts


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token with its document, line index and position."""
    return T.positioned_tokens(Warehouse(spark, root).table("documents"))


def word_count_top_approx(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words.

    Counts are exact: a distributed count (partial per partition, then a shuffle by
    word) keeps each task's memory bounded by its share of distinct words, and the
    top-k keeps only k rows per partition. Exact counts meet any error bound.
    """
    docs = Warehouse(spark, root).table("documents")
    counts = T.word_count(T.text_tokens(docs))
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)


def distinct_line_intersection(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines found both in the feed and in the watchlist (exact text)."""
    wh = Warehouse(spark, root)
    return wh.table("feed_lines").select("value").intersect(wh.table("watch_list").select("value"))
