"""Write a corpus as token ids in a compact binary format, and read it back.

A stored corpus is a table of blocks in document order. A block holds whole documents: their
ids and lengths, how many token ids of the same file come before it, and all of its token ids
as one run of Simple-8b words, which decodes without looking at any other block.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm import simple8b
from shoplake.llm.common import broadcast_if_small, documents, kept_in_worker
from shoplake.session import job_folder

END_ID = 2
BLOCK_IDS = 1 << 16
# Words remembered by a worker, and the longest one worth remembering: tens of megabytes at most.
CACHED_WORDS = 250_000
CACHED_LENGTH = 24
# Letters followed by ASCII marks; an apostrophe may start a token of its own kind.
WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")
# Byte-level models write each byte as a letter: itself if it is printable, else the next one from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(sorted(set(range(0x100)) - PRINTABLE))}
BLOCKS = "part int, block int, before long, doc_ids array<long>, lengths array<long>, words binary"


def is_plain(word: str) -> bool:
    """Whether a word has letters only, in lower case and composed form."""
    return word.isalpha() and (word.isascii() or is_normalized("NFC", word)) and word == word.lower()


class WordEncoder:
    """Encodes texts word by word, remembering the ids of short words seen before.

    The first words fill the memory, as frequent words come early; later ones are forgotten after
    their text, so a worker's memory is bounded also by texts without spaces.

    Fits byte-level tokenizers that drop white space before splitting, so that no token reaches
    over a space or a line feed, that part letters from marks, and that lower-case texts; then the
    ids of a text are those of its parts, one after another. Words of letters that are already in
    the tokenizer's normal form skip its normalisation and splitting and go to its model as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _word_ids(self, word: str) -> bytes:
        """The ids of a plain word."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _learn(self, parts: set[str]) -> set[str]:
        """Encode new parts; one that is a word and marks is put together from the two. Returns all it learned."""
        plain = set(filter(is_plain, parts))
        other = parts - plain
        joined = [m for m in map(WORD_AND_MARKS.fullmatch, other) if m and is_plain(m[1])]
        other.difference_update([m[0] for m in joined])
        plain.update([m[1] for m in joined if m[1] not in self.known])
        other.update([m[2] for m in joined if m[2] not in self.known])
        for word in plain:
            self.known[word] = self._word_ids(word)
        some = list(other)
        for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
            self.known[part] = array("I", found.ids).tobytes()
        for m in joined:
            self.known[m[0]] = self.known[m[1]] + self.known[m[2]]
        return plain | other | parts

    def encode(self, text: str | None) -> np.ndarray:
        text = (text or "").replace("\n", " ")
        if "<|" not in text:  # may start a special token, which is told apart by case
            text = text.encode().lower().decode()
        parts = text.split(" ")
        new = set(parts).difference(self.known)
        if new:
            new = self._learn(new)
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.uint32)
        full = len(self.known) > CACHED_WORDS
        for part in new:
            if full or len(part) > CACHED_LENGTH:
                del self.known[part]
        return ids


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode whole texts in ascending doc_id order (nulls first) and store the blocks under ``path``.

    Each document ends with ``end_id``; a null or empty text has that id alone. Repeated
    doc_ids stay separate documents, in order of their text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = kept_in_worker(("word encoder", tokenizer_file), lambda: WordEncoder(tokenizer_file)), TaskContext.get().partitionId()
        block, before, held = 0, 0, 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        ids: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            words = simple8b.encode(np.concatenate(ids)).astype("<u8").tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([words], pa.binary())], ["part", "block", "before", "doc_ids", "lengths", "words"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(np.append(encoder.encode(text.as_py()), np.uint32(end_id)))
                doc_ids.append(doc_id)
                lengths.append(len(ids[-1]))
                held += lengths[-1]
                if held >= BLOCK_IDS:
                    yield flush()
                    block, before, held = block + 1, before + held, 0
                    doc_ids, lengths, ids = [], [], []
        if ids:
            yield flush()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCKS).write.parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read stored documents: doc_id, start (ids of all documents before it) and ids.

    ``ids`` is a binary column of little-endian unsigned 32-bit token ids.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    offsets = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                before, doc_ids, lengths, words = (batch.column(c)[row].as_py() for c in range(4))
                ends = np.cumsum(np.array(lengths, np.int64))
                ids = simple8b.decode(np.frombuffer(words, "<u8"), int(ends[-1])).astype("<u4")
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + before, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    return (blocks.join(broadcast_if_small(offsets), "part")
            .select(F.col("before") + F.col("offset"), "doc_ids", "lengths", "words")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents as token ids to a new shared folder and describe each from the stored files.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32, the checksum of its ids as
    little-endian unsigned 32-bit integers. The tokenizer file defaults to the 49k word BPE in
    the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = job_folder(spark, "token-ids")
    write_token_ids(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_ids(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def corpus_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Store all documents as token ids and return each one's place, length and checksum."""
    return tokenized(documents(spark, root))
