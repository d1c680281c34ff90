"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are linked. Candidates share all but a few blocks of
bits, and are compared bit-sliced: one machine word holds the same bit of 64 fingerprints, so
a few word operations add one bit position to 64 distance counters at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake.llm.common import documents, stored
from shoplake.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
TILES_AT_ONCE = 1 << 15
FULL = np.uint64(2 ** 64 - 1)
# AFTER[p]: a word with the bits of all positions after p, in the order packbits uses.
AFTER = np.packbits(np.triu(np.ones((64, 64), np.uint8), 1), axis=1).view(np.uint64).ravel()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of the hashes set it.

    Words are split at ASCII white space with A-Z lower-cased; a text with fewer words than a
    shingle is one shingle, and one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - sizes)[: len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[k:k + HASHES_AT_ONCE].tolist(), ends[k:k + HASHES_AT_ONCE].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of(F.col("text")).alias("fingerprint"))


def close_pairs(values: np.ndarray, sizes: np.ndarray, max_bits: int) -> np.ndarray:
    """Index pairs of fingerprints in the same group that differ in at most ``max_bits`` bits.

    ``values`` holds the groups one after another. Each group is laid out in words of 64
    candidates, as 64 bit planes; a tile compares one fingerprint with one word. Distance
    counters are bit planes too, started so that they overflow at ``max_bits + 1``; a tile is
    dropped once all of its 64 candidates have overflowed.
    """
    group = np.repeat(np.arange(len(sizes)), sizes)
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    within = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    slot = first_word[group] * 64 + within
    lanes = np.zeros(words.sum() * 64, np.uint64)
    lanes[slot] = values
    item = np.full(len(lanes), -1)
    item[slot] = np.arange(len(values))
    used = np.packbits((item >= 0).reshape(-1, 64), axis=1).view(np.uint64).ravel()
    planes = np.empty((64, words.sum()), np.uint64)
    for k in range(0, planes.shape[1], 1024):
        bits = np.unpackbits(lanes[64 * k:64 * (k + 1024)].astype(">u8").view(np.uint8)).reshape(-1, 64, 64)
        planes[:, k:k + 1024] = np.packbits(bits.transpose(2, 0, 1).ravel()).view(np.uint64).reshape(64, -1)
    last_word = (first_word + words)[group]
    tiles = last_word - slot // 64
    ends = np.cumsum(tiles)
    counter_bits = max_bits.bit_length()
    start = 2 ** counter_bits - (max_bits + 1)
    found = []
    done = 0
    while done < len(values):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + TILES_AT_ONCE, "right")))
        some = np.arange(done, upto)
        query = np.repeat(some, tiles[some])
        word = slot[query] // 64 + np.arange(len(query)) - np.repeat(np.cumsum(tiles[some]) - tiles[some], tiles[some])
        done = upto
        over = ~used[word] | np.where(word == slot[query] // 64, ~AFTER[slot[query] % 64], np.uint64(0))
        counters = [np.full(len(query), FULL if start >> j & 1 else 0, np.uint64) for j in range(counter_bits)]
        for bit in range(64):
            if bit % 8 == 0:
                live = over != FULL
                if not live.all():
                    query, word, over = query[live], word[live], over[live]
                    counters = [c[live] for c in counters]
                if not len(query):
                    break
            own = np.uint64(0) - (values[query] >> np.uint64(63 - bit) & np.uint64(1))
            carry = planes[bit][word] ^ own
            for j, c in enumerate(counters):
                counters[j], carry = c ^ carry, c & carry
            over |= carry
        tile, lane = np.nonzero(np.unpackbits((~over).view(np.uint8)).reshape(-1, 64))
        found.append(np.stack([query[tile], item[word[tile] * 64 + lane]], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), int)


def _spanning_links(values: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the pairs by a star for each set of fingerprints that they connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs.tolist():
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    nodes = np.array([x for x in parent if root(x) != x], int)
    return values[nodes], values[np.array([root(x) for x in nodes.tolist()], int)]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    The 64 bits are cut into four blocks for each bit of distance. Two fingerprints that close
    agree on all blocks but ``max_bits``, so each choice of the agreeing blocks is a key to group
    by. At most 16 bits stay free, which bounds a group to 65,536 distinct fingerprints.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    cuts = np.linspace(0, 64, 4 * max_bits + 1).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [(2 ** 64 - 1) ^ sum(free) for free in combinations(blocks, max_bits)]
    signed = [m - 2 ** 64 if m >= 2 ** 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for k, m in enumerate(signed)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in _and_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                                                       for c in batch.columns], axis=1)])
            if not len(held):
                continue
            starts = np.flatnonzero(np.r_[True, (held[1:, :2] != held[:-1, :2]).any(axis=1)])
            whole = len(held) if batch is None else starts[-1]  # the last group may go on in the next batch
            starts = starts[starts < whole]
            sizes = np.diff(np.r_[starts, whole])
            values = held[:whole, 2].view(np.uint64)[np.repeat(sizes > 1, sizes)]
            held = held[whole:]
            if len(values):
                a, b = _spanning_links(values, close_pairs(values, sizes[sizes > 1], max_bits))
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (distinct.select("fingerprint", F.explode(keys).alias("k")).select("k.mask", "k.key", "fingerprint")
            .repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
            .mapInArrow(compare, "a long, b long"))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that can be reached over links, the document's own
    included. Only distinct fingerprints are compared, so large groups of copies cost nothing
    extra. Null and empty texts share fingerprint 0 and link like others; repeated rows give
    repeated rows; a component whose ids are all null has a null id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints-distinct")
    roots = component_roots(near_links(distinct, max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: the one whose doc_id names it.

    A doc_id on several rows is kept or dropped as a whole, and kept if any of its texts is the
    first of a group. Rows without a doc_id stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    extra = (found.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
             .filter(~F.col("first")).select("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, root).select("doc_id", "text"))
