"""Lines, tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import lines_of, space_tokens


def tokens(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """One row per space-separated token of each line, in a ``word`` column."""
    return lines.select(F.explode(space_tokens(line_col)).alias("word"))


def text_tokens(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokens of every line of every text."""
    lines = texts.select(F.explode(lines_of(text_col)).alias("line"))
    return tokens(lines, "line")


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences per distinct token (partial counts per partition, then one shuffle)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def positioned_tokens(texts: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, line_no, pos, token``: 0-based line index in the text and token index in the line."""
    lines = texts.select(key, F.posexplode(lines_of(text_col)).alias("line_no", "line"))
    return lines.select(key, F.col("line_no").cast("int").alias("line_no"),
                        F.posexplode(space_tokens("line")).alias("pos", "token")).select(
        key, "line_no", F.col("pos").cast("int").alias("pos"), "token")


def count_lines_as_text(counts: DataFrame) -> DataFrame:
    """Word counts as ``(word,count)`` text lines."""
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))
