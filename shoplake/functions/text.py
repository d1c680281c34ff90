"""Tokenizing and keyword matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lines_of(text) -> Column:
    """The lines of a text, split at each newline; carriage returns stay in the line."""
    col = text if isinstance(text, Column) else F.col(text)
    return F.split(col, "\n", -1)


def space_tokens(line) -> Column:
    """Pieces between single spaces, trailing empty pieces dropped.

    An empty line gives one empty token, an all-space line none, and ``' a  b  '``
    gives ``'', 'a', '', 'b'``. Only U+0020 separates; tabs stay inside tokens.
    """
    col = line if isinstance(line, Column) else F.col(line)
    trimmed = F.rtrim(col)
    return (F.when((col != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def word_tokens(text) -> Column:
    """Lower-cased tokens split on white space, empty tokens dropped."""
    col = text if isinstance(text, Column) else F.col(text)
    return F.filter(F.split(F.lower(col), r"(?U)\s+", -1), lambda t: t != F.lit(""))


def keyword_tokens(keyword: str) -> list[str]:
    return [t for t in keyword.lower().split() if t]


def matches_keyword(title, keyword: str) -> Column:
    """True when every lower-cased keyword token is a token of the lower-cased title."""
    tokens = word_tokens(title)
    wanted = keyword_tokens(keyword)
    test = F.lit(True)
    for token in wanted:
        test = test & F.array_contains(tokens, F.lit(token))
    col = title if isinstance(title, Column) else F.col(title)
    return F.coalesce(col.isNotNull() & test, F.lit(False))
