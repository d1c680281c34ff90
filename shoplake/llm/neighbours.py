"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the order of its nearest pivots. Each pivot has an inverted file
of the vectors that count it among their nearest, with its place in their order. A query walks
the files of its own nearest pivots and adds up how far the places are apart (Spearman's
footrule); the vectors with the smallest distance are then compared exactly. To index them, vectors
get one more component that makes all of them equally long, so the largest inner product is the
smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIVOTS = 256
CANDIDATES_PER_PIVOT = 16
PREFIX = 64
RERANK_SHARE = 0.15
NEIGHBOURS = 20
BLOCK_VECTORS = 32_768


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with finite components that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.filter(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def equally_long(vectors: np.ndarray, square: float) -> np.ndarray:
    """Append a component to each vector that brings its squared length to ``square``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(square - (vectors ** 2).sum(axis=1), 0))])


def choose_pivots(vectors: DataFrame, square: float, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` distinct vectors that point far apart, made equally long and scaled to length one.

    Each is the candidate farthest from those before it, so a large group of near copies gets few
    pivots. The candidates are the vectors with the lowest hash.
    """
    rows = (vectors.select("embedding").distinct().orderBy(F.xxhash64("embedding"), "embedding")
            .limit(CANDIDATES_PER_PIVOT * count).collect())
    candidates = equally_long(np.array([r.embedding for r in rows], np.float64), square)
    candidates /= np.linalg.norm(candidates, axis=1, keepdims=True)
    chosen, nearest_cosine = [0], np.full(len(candidates), -np.inf)
    while len(chosen) < min(count, len(candidates)):
        nearest_cosine = np.maximum(nearest_cosine, candidates @ candidates[chosen[-1]])
        nearest_cosine[chosen[-1]] = np.inf
        chosen.append(int(nearest_cosine.argmin()))
    return candidates[chosen]


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


def packed_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Pack vectors into ``parts`` blocks by a hash of their id: (block, ids, vectors), ids ascending."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        return pd.DataFrame({"block": rows["block"][:1], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.stack(rows["embedding"]).astype(np.float64).tobytes()]})

    return (vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("block"), "vec_id", "embedding")
            .groupBy("block").applyInPandas(pack, "block int, ids binary, vectors binary"))


def inverted_files(order: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of all postings, pivot after pivot, how far from the end of its prefix each stands, and the files' starts."""
    flat = order.ravel()
    by_pivot = np.argsort(flat, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(flat, minlength=pivots))]
    return by_pivot // order.shape[1], (order.shape[1] - by_pivot % order.shape[1]).astype(np.int32), starts


def search_block(ids: np.ndarray, vectors: np.ndarray, files: tuple, query_ids: np.ndarray, queries: np.ndarray,
                 order: np.ndarray, k: int, share: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its k nearest vectors in a block: (query ids, vector ids, scores).

    A pivot that only one of two orders holds counts as one place behind the other's last. For a
    shared pivot the footrule falls by twice the distance of its later place from there, so
    walking the files adds up half of what the shared pivots save.
    """
    rows, left, starts = files
    prefix = order.shape[1]
    wanted = min(len(ids), max(10 * k, int(np.ceil(share * len(ids)))))
    for query_id, query, own in zip(query_ids.tolist(), queries, order.tolist()):
        saved = np.zeros(len(ids), np.int32)
        for place, pivot in enumerate(own):
            at = slice(starts[pivot], starts[pivot + 1])
            saved[rows[at]] += np.minimum(left[at], prefix - place)
        least = np.partition(saved, len(ids) - wanted)[len(ids) - wanted]
        sure = np.flatnonzero(saved > least)
        near = np.concatenate([sure, np.flatnonzero(saved == least)[:wanted - len(sure)]])  # ties to smaller ids
        near = near[ids[near] != query_id]
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        yield np.full(len(best), query_id), ids[near][best], scores[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, pivots: int = PIVOTS, prefix: int = PREFIX,
            rerank_share: float = RERANK_SHARE) -> DataFrame:
    """The k vectors with the largest inner product found for each query: (query_id, rank, vec_id, score).

    Queries are the rows of (vec_id, embedding) for which ``is_query`` holds; a query is not its own
    neighbour. All vectors are indexed, in blocks of bounded size that stay where they are while the
    queries are sent to each; only the pivots come from a sample. In each block ``rerank_share`` of
    the vectors are compared exactly; 0.15 keeps recall above 0.9, also on vectors of unequal
    length. Null, zero and non-finite vectors take no part. Ties go to the smaller vec_id. An id on
    several rows counts as several vectors, but asks once, with the first of them in array order.
    """
    valid = usable(vectors.select("vec_id", "embedding").dropna())
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, square = valid.agg(F.count("*"), F.max(squares)).head()
    if not total:
        return valid.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = choose_pivots(valid, square, pivots)
    prefix, width = min(prefix, len(points)), points.shape[1] - 1
    parts = -(-total // BLOCK_VECTORS)
    # With fewer blocks than cores, each block serves its queries in several tasks.
    slices = max(1, valid.sparkSession.sparkContext.defaultParallelism // parts)
    index = packed_blocks(valid, parts).select(
        F.explode(F.sequence(F.col("block") * slices, F.col("block") * slices + (slices - 1))).alias("task"), "ids", "vectors",
        F.lit(None).cast("long").alias("query_id"), F.lit(None).cast("array<double>").alias("query"))
    asked = valid.filter(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").cast("array<double>").alias("query"))
    sent = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("block"), F.lit(None).cast("binary").alias("ids"),
        F.lit(None).cast("binary").alias("vectors"), "query_id", "query")
    sent = sent.withColumn("task", (F.col("block") * slices + F.pmod(F.xxhash64("query_id"), F.lit(slices))).cast("int"))
    tasks = (index.unionByName(sent.drop("block")).repartitionById(parts * slices, F.col("task"))
             .sortWithinPartitions(F.col("query_id").asc_nulls_first()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search one block, which comes first, for the queries after it."""
        ids = None
        for batch in batches:
            if ids is None:
                if not batch.num_rows or not batch["ids"][0].is_valid:
                    return  # no vector has this block
                ids = np.frombuffer(batch["ids"][0].as_py(), np.int64)
                block = np.frombuffer(batch["vectors"][0].as_py(), np.float64).reshape(-1, width)
                files = inverted_files(pivot_order(equally_long(block, square), points, prefix), len(points))
                batch = batch.slice(1)
            if batch.num_rows:
                asking = batch["query"].flatten().to_numpy().reshape(-1, width)
                found = search_block(ids, block, files, batch["query_id"].to_numpy(), asking,
                                     pivot_order(asking, points[:, :width], prefix), k, rerank_share)
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, k)
    return (tasks.mapInArrow(search, "query_id long, vec_id long, score double")
            .groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "v"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "v.vec_id", (-F.col("v.order")).alias("score")))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
