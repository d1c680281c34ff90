"""Helpers the corpus operators share."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import job_folder

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"\x20\x09-\x0D"
BROADCAST_ROWS = 200_000
T = TypeVar("T")
_HELD: dict[Hashable, object] = {}


def kept_in_worker(key: Hashable, build: Callable[[], T]) -> T:
    """A large object that a Python worker keeps for its next tasks.

    A worker holds one at a time: when a job asks for another, the last job's goes first.
    """
    if key not in _HELD:
        _HELD.clear()
        gc.collect()
        _HELD[key] = build()
    return _HELD[key]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder in the cluster's shared folder and read it back.

    Steps that are used more than once, or that end an iteration, go through here: the plan
    stays short and a lost executor costs a re-read of files that every machine can see.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame for broadcast if it has at most ``limit`` rows.

    A larger one is returned as it is, for Spark to join by a shuffle.
    """
    return F.broadcast(df) if df.count() <= limit else df


def with_value(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to a value that is computed once."""
    return F.transform(F.array(value), then)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of integers, such as sums or maxima.

    Growing an array copies it, so totals are first taken in blocks of about the square root of
    the array's length, and then the total of the blocks before is added to each.
    """
    after = lambda before, x: F.coalesce(combine(before, x), x)
    last = lambda a: F.get(a, F.size(a) - 1)

    def totals(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(after(last(done), x))))

    def joined(blocks: Column) -> Column:
        return with_value(totals(F.transform(blocks, last)), lambda ends: F.flatten(
            F.transform(blocks, lambda b, k: F.transform(b, lambda x: after(F.get(ends, k - 1), x)))))

    def whole(v: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(v))).cast("int")
        starts = F.sequence(F.lit(1), F.size(v), width)
        return F.when(F.size(v) > 0, with_value(F.transform(starts, lambda s: totals(F.slice(v, s, width))), joined)).otherwise(v)

    return with_value(values, whole)


def with_columns_replaced(row: str, df: DataFrame, names: list[str], **added: Column) -> DataFrame:
    """Unpack the struct column ``row`` and add columns; an added name replaces an input one."""
    kept = [F.col(row).getField(n).alias(n) for n in names if n not in added]
    return df.select(*kept, *[c.alias(n) for n, c in added.items()])


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
