"""Importance resampling: draw documents so that the sample resembles a target text collection.

Words fall into a fixed number of hash buckets. A bucket gains by how much more frequent it is in
the target than in the corpus, a document's weight is the sum of the gains of its words, and
Gumbel noise on the weights turns "the highest scores" into a draw in proportion to the weights.
The score of the last document drawn is found exactly without sorting the corpus: every partition
names the median of the scores that are still in question, and the median of those medians,
weighted by how many scores each stands for, rules out at least a quarter of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.common import documents, stored

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Every ASCII character but digits and letters parts words; A-Z are lower-cased, others stay.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
# Keys are pairs (negative score, doc_id), so that the best document has the lowest key.
BEFORE_ALL, AFTER_ALL = (-1 << 63, -1 << 63), ((1 << 63) - 1, (1 << 63) - 1)
# Keys in question are written anew once they are this small a part of the rows read.
REWRITE_SHARE = 1 / 8


def buckets(text: str | None, longest: int, count: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to ``longest`` words."""
    words = (text or "").encode().translate(LETTERS).split()
    runs = [words] + [[b" ".join(words[k:k + n]) for k in range(len(words) - n + 1)] for n in range(2, longest + 1)]
    return len(words), np.concatenate([np.fromiter(map(crc32, run), np.int64, len(run)) for run in runs]) % count


def bucket_counts(texts: DataFrame, longest: int = 1, count: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number per bucket reaches the driver."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(buckets(text.as_py(), longest, count)[1], minlength=count)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(count, np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, rounded down."""
    more_target, more_corpus = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    return np.array([math.floor(1000 * math.log((t + 1) * more_corpus / ((s + 1) * more_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def scored(docs: DataFrame, gain: np.ndarray, longest: int = 1, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, words, n_features, weight and score, which is the weight plus noise of its doc_id."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words, found = buckets(text.as_py(), longest, len(gain))
                rows.append((words, len(found), int(gain[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "words", "n_features", "weight"])

    weights = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def weighted_median(keys: list[tuple[int, int]], sizes: list[int]) -> tuple[int, int]:
    """The first key in order at which half of all sizes is reached."""
    total, seen = sum(sizes), 0
    for key, size in sorted(zip(keys, sizes)):
        seen += size
        if 2 * seen >= total:
            return key
    raise ValueError("no keys")


def split_by(keys: DataFrame, low: tuple[int, int], pivot: tuple[int, int], high: tuple[int, int]) -> list:
    """Per partition, of its keys between low and high: how many stand before, at and after the pivot,
    and the medians of those before and of those after."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            place, doc = (batch.column(k).to_numpy() for k in range(2))
            inside = ((place > low[0]) | (place == low[0]) & (doc > low[1])) & (
                (place < high[0]) | (place == high[0]) & (doc < high[1]))
            parts.append(np.stack([place[inside], doc[inside]]))
        place, doc = np.concatenate([np.empty((2, 0), np.int64), *parts], axis=1)
        order = np.lexsort((doc, place))
        place, doc = place[order], doc[order]
        before = int(((place < pivot[0]) | (place == pivot[0]) & (doc < pivot[1])).sum())
        after = int(((place > pivot[0]) | (place == pivot[0]) & (doc > pivot[1])).sum())
        middles = [before // 2, len(place) - 1 - after // 2]
        medians = [[int(column[m]) if len(place) else 0 for column in (place, doc)] for m in middles]
        yield pa.RecordBatch.from_pylist([{
            "before": before, "same": len(place) - before - after, "after": after,
            "before_median": medians[0], "after_median": medians[1]}])

    return keys.mapInArrow(summarise, "before long, same long, after long, before_median array<long>, "
                                      "after_median array<long>").collect()


def constant(key: tuple[int, int]) -> Column:
    return F.struct(*[F.lit(part).cast("long") for part in key])


def key_at(keys: DataFrame, position: int) -> tuple[int, int]:
    """The key at a position (from 1) in ascending order, of stored keys (place, doc); one job a round."""
    low, pivot, high = BEFORE_ALL, AFTER_ALL, AFTER_ALL
    held = None
    while True:
        parts = split_by(keys, low, pivot, high)
        before, same = sum(p.before for p in parts), sum(p.same for p in parts)
        if before < position <= before + same:
            return pivot
        side = "before" if position <= before else "after"
        if side == "before":
            high = pivot
        else:
            low, position = pivot, position - before - same
        left = [p for p in parts if p[side]]
        sizes = [p[side] for p in left]
        pivot = weighted_median([tuple(p[f"{side}_median"]) for p in left], sizes)
        held = held or sum(sizes)
        if sum(sizes) < held * REWRITE_SHARE:
            key = F.struct("place", "doc")
            keys = stored(keys.filter((key > constant(low)) & (key < constant(high))), "keys")
            held = sum(sizes)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, the place (from 1) of each row in ascending order of some columns.

    The rows are dealt to tasks by ranges of the order and counted there, so no task sees them all.
    """
    numbered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("number", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("number", 33)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("start"))  # a row per task
    within = F.col("number").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (numbered.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("start") + within).drop("part", "start", "number"))


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, count: int = BUCKETS,
             least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score all documents (doc_id, text) by likeness to the target texts and rank those drawn.

    Features are runs of 1 to ``longest`` words. Of the documents with at least ``least_words``
    words, ``percent`` in a hundred (rounded down) are drawn, the highest scores first, ties to the
    smaller doc_id. Returns doc_id, n_features, weight, score and rank, null if not drawn, one row
    per input row. Null texts count as empty; repeated rows are drawn one by one; a null doc_id
    comes last in ties. Empty tables give an empty result or gains by the corpus alone.
    """
    gain = gains(bucket_counts(docs, longest, count), bucket_counts(target, longest, count))
    keyed = stored(scored(docs, gain, longest, seed).withColumns(
        {"place": -F.col("score"), "doc": F.coalesce("doc_id", F.lit(AFTER_ALL[1]))}), "scores")
    eligible = keyed.filter(F.col("words") >= least_words)
    drawn = eligible.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return keyed.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = key_at(eligible.select("place", "doc"), drawn)
    wins = (F.col("words") >= least_words) & (F.struct("place", "doc") <= constant(last))
    # Copies of the last key may go beyond the number drawn.
    winners = ranked(keyed.filter(wins), "place", "doc").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return winners.select(*columns, "rank").unionByName(
        keyed.filter(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents by likeness to the benchmark's texts."""
    return resample(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
