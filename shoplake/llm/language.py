"""Language identification with segmentation-marginalised unigrams.

A word can be cut into vocabulary pieces in many ways. Each language has a probability for
every piece of a fixed public vocabulary; a forward pass over a word's characters sums the
probabilities of all its segmentations. A text's score in a language is the sum of its words'
log probabilities.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.common import broadcast_if_small, documents, kept_in_worker, stored, with_columns_replaced

TRAINING_DOCS = 500
TRAINING_PASSES = 2
# By default a language must be more probable than all others together.
LEAST_SCORE = 0.5
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
# Longer words are scored one by one, with rescaling; training, which needs both passes, cuts them.
MAX_WORD = 48
CACHED_WORDS = 200_000
WORDS_AT_ONCE = 4096
TEXTS_AT_ONCE = 200  # their new words are scored together
PREFIX = -2
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that no bit of a hash is lost
# Probability mass kept for characters that the vocabulary lacks, and for pieces never seen.
RARE = 1e-7


def vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model; a piece that starts a word keeps its mark."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == p.lower() and p.removeprefix(WORD_START).isalpha()})


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case; other characters, such as ½ or ², part them."""
    found = WORD.findall((text or "").lower())
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def hashes(some: list[str], length: int) -> np.ndarray:
    """A 64-bit hash of each text of a given length, built up character by character."""
    codes = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)
    total = np.zeros(len(codes), np.uint64)
    for k in range(length):
        total = total * HASH_FACTOR + codes[:, k]
    return total


class PieceIndex(dict):
    """Number of each piece; beginnings of pieces that are none themselves have the number PREFIX.

    ``by_length`` has the same entries as sorted hashes and their numbers, to look up many substrings at once.
    """

    def __init__(self, pieces: list[str]):
        super().__init__({p[:k]: PREFIX for p in pieces for k in range(1, len(p))} | {p: k for k, p in enumerate(pieces)})
        groups = defaultdict(list)
        for piece in self:
            groups[len(piece)].append(piece)
        self.by_length = []
        for length in range(1, len(groups) + 1):
            found = hashes(groups[length], length)
            order = np.argsort(found)
            self.by_length.append((found[order], np.array([self[p] for p in groups[length]])[order]))


def piece_index(pieces: list[str]) -> PieceIndex:
    return PieceIndex(pieces)


class Lattice:
    """Every way to cut some words into vocabulary pieces, as spans (start, end, word, piece).

    A character that is no piece by itself is a span with piece -1. Spans with equal start and
    end are handled together, so all words move forward (or backward) at once. Takes a few thousand
    words of up to 48 letters.
    """

    def __init__(self, some: list[str], index: PieceIndex):
        marked = [WORD_START + word for word in some]
        self.lengths = np.fromiter(map(len, marked), int, len(marked))
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
        word = np.repeat(np.arange(len(marked)), self.lengths)
        start = np.arange(len(codes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        at, total = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        single, spans = np.full(len(codes), PREFIX), []
        for length, (known, numbers) in enumerate(index.by_length, 1):
            inside = start[at] + length <= self.lengths[word[at]]
            at, total = at[inside], total[inside]
            total = total * HASH_FACTOR + codes[at + length - 1]
            place = np.minimum(np.searchsorted(known, total), len(known) - 1)
            found = known[place] == total
            at, total, piece = at[found], total[found], numbers[place[found]]
            whole = piece != PREFIX
            spans.append((start[at[whole]], start[at[whole]] + length, word[at[whole]], piece[whole]))
            if length == 1:
                single[at] = piece
        rare = np.flatnonzero(single == PREFIX)
        spans.append((start[rare], start[rare] + 1, word[rare], np.full(len(rare), -1)))
        columns = [np.concatenate(column) for column in zip(*spans)]
        order = np.argsort(columns[1] * (self.lengths.max() + 1) + columns[0], kind="stable")
        self.start, self.end, self.word, self.piece = (column[order] for column in columns)
        step = (np.diff(self.start) != 0) | (np.diff(self.end) != 0)
        edges = np.flatnonzero(np.r_[True, step, True]).tolist()
        self.steps = [slice(a, b) for a, b in zip(edges, edges[1:])]

    def forward(self, weight: np.ndarray) -> np.ndarray:
        """Total weight of all cuts up to each position; ``weight`` has an entry or row per span."""
        total = np.zeros((self.lengths.max() + 1, len(self.lengths), *weight.shape[1:]))
        total[0] = 1
        for s in self.steps:
            total[self.end[s.start], self.word[s]] += total[self.start[s.start], self.word[s]] * weight[s]
        return total

    def backward(self, weight: np.ndarray) -> np.ndarray:
        """Total weight of all cuts from each position to the word's end."""
        total = np.zeros((self.lengths.max() + 1, len(self.lengths)))
        total[self.lengths, np.arange(len(self.lengths))] = 1
        for s in sorted(self.steps, key=lambda s: -self.start[s.start]):
            total[self.start[s.start], self.word[s]] += total[self.end[s.start], self.word[s]] * weight[s]
        return total


def long_word_score(word: str, index: PieceIndex, probabilities: np.ndarray) -> np.ndarray:
    """As word_scores for one word of any length: totals are rescaled as they would become too small."""
    marked = WORD_START + word
    totals, scale = {0: np.ones(probabilities.shape[1])}, np.zeros(probabilities.shape[1])
    for start in range(len(marked)):
        now = totals.pop(start)
        if start % MAX_WORD == 0:
            scale, totals = scale + np.log(now), {at: t / now for at, t in totals.items()}
            now = np.ones_like(now)
        if index.get(marked[start], PREFIX) == PREFIX:
            totals[start + 1] = totals.get(start + 1, 0) + now * probabilities[-1]
        for end in range(start + 1, len(marked) + 1):
            piece = index.get(marked[start:end])
            if piece is None:
                break
            if piece != PREFIX:
                totals[end] = totals.get(end, 0) + now * probabilities[piece]
    return scale + np.log(totals[len(marked)])


def word_scores(some: list[str], index: PieceIndex, probabilities: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, summed over all segmentations."""
    lengthy = [k for k, word in enumerate(some) if len(word) > MAX_WORD]
    if lengthy:
        scores = np.empty((len(some), probabilities.shape[1]))
        scores[lengthy] = [long_word_score(some[k], index, probabilities) for k in lengthy]
        others = np.setdiff1d(np.arange(len(some)), lengthy)
        if len(others):
            scores[others] = word_scores([some[k] for k in others], index, probabilities)
        return scores
    lattice = Lattice(some, index)
    total = lattice.forward(probabilities[lattice.piece])
    return np.log(np.maximum(total[lattice.lengths, np.arange(len(some))], 1e-300))


def expected_pieces(some: list[str], counts: np.ndarray, language: np.ndarray, index: PieceIndex,
                    probabilities: np.ndarray) -> np.ndarray:
    """Expected count of each piece (rows) in each language (columns) over the words' segmentations."""
    lattice = Lattice(some, index)
    weight = probabilities[lattice.piece, language[lattice.word]]
    forward, backward = lattice.forward(weight), lattice.backward(weight)
    share = forward[lattice.start, lattice.word] * weight * backward[lattice.end, lattice.word]
    share *= (counts / np.maximum(backward[0], 1e-300))[lattice.word]
    cell = lattice.piece * probabilities.shape[1] + language[lattice.word]
    known = lattice.piece >= 0
    return np.bincount(cell[known], share[known], probabilities.size).reshape(probabilities.shape)


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray  # a row per piece and one for unknown characters, a column per language


def train(docs: DataFrame, vocabulary_file: str, docs_per_language: int = TRAINING_DOCS,
          passes: int = TRAINING_PASSES) -> LanguageModel:
    """Learn piece probabilities from labelled documents (text, lang).

    Uses at most ``docs_per_language`` documents of each language, those with the lowest hash of
    their text. Their distinct words are counted (words over 48 letters in parts), and each pass
    re-estimates the probabilities from the expected piece counts over all segmentations. What reaches the driver is one number
    per piece and language. Rows without text or language teach nothing.
    """
    pieces = vocabulary(vocabulary_file)
    labelled = docs.select("lang", "text", F.xxhash64("text").alias("order")).dropna(subset=["lang", "text"])
    lowest = Window.partitionBy("lang").orderBy("order")
    sample = (labelled.select("lang", "order").distinct().withColumn("place", F.row_number().over(lowest))
              .filter(F.col("place") <= docs_per_language).select("lang", "order"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*batch.columns):
                parts = [w[k:k + MAX_WORD] for w in words(text.as_py()) for k in range(0, len(w), MAX_WORD)]
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(parts)), pa.array(parts, pa.string())], ["lang", "word"])

    counts = stored(labelled.join(broadcast_if_small(stored(sample, "language-sample")), ["lang", "order"]).select("lang", "text")
                    .mapInArrow(split, "lang string, word string").groupBy("lang", "word").count(), "language-words")
    languages = [r.lang for r in counts.select("lang").distinct().orderBy("lang").collect()]
    table = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    table[-1] = RARE
    counts = counts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    for _ in range(passes if languages else 0):
        def expect(batches: Iterator[pa.RecordBatch], now: np.ndarray = table) -> Iterator[pa.RecordBatch]:
            index = kept_in_worker(("pieces", *pieces), lambda: piece_index(pieces))
            total = np.zeros_like(now)
            for batch in batches:
                for k in range(0, batch.num_rows, WORDS_AT_ONCE):
                    lang, word, count = batch.slice(k, WORDS_AT_ONCE).columns
                    total += expected_pieces(word.to_pylist(), count.to_numpy(), np.searchsorted(languages, lang.to_pylist()),
                                             index, now)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(total[piece, lang])],
                                             ["piece", "lang", "n"])

        sums = (counts.mapInArrow(expect, "piece int, lang int, n double")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).collect())
        table = np.zeros_like(table)
        for piece, lang, n in sums:
            table[piece, lang] = n
        table = np.maximum(table / np.maximum(table.sum(axis=0), 1), RARE)
    return LanguageModel(languages, pieces, table)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (the language's posterior, 0 to 1) to documents with a text column.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    knows no language. Input columns named like the added ones are replaced.
    """
    languages, pieces, table = model.languages, model.pieces, model.probabilities

    @F.arrow_udf("lang_pred string, score double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = kept_in_worker(("pieces", *pieces), lambda: piece_index(pieces))
        known: dict[str, int] = {}  # row of a word in scores
        scores = np.empty((CACHED_WORDS, len(languages)))

        def learn(found: list[Counter]) -> None:
            nonlocal scores
            words_now = set().union(*found)
            new = list(words_now.difference(known))
            if len(known) + len(new) > len(scores):
                known.clear()
                new = list(words_now)
                scores = np.empty((max(CACHED_WORDS, len(new)), len(languages)))
            for part in batched(sorted(new, key=len), WORDS_AT_ONCE):
                scores[len(known):len(known) + len(part)] = word_scores(list(part), index, table)
                known.update(zip(part, range(len(known), len(known) + len(part))))

        for texts in batches:
            rows = []
            for some in batched(texts, TEXTS_AT_ONCE):
                found = [Counter(words(text.as_py()) if languages else []) for text in some]
                learn(found)
                for counts in found:
                    if not counts:
                        rows.append((UNKNOWN, 0.0))
                        continue
                    total = np.fromiter(counts.values(), float) @ scores[np.fromiter(map(known.__getitem__, counts), int)]
                    best = int(total.argmax())
                    rows.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
                while known and len(next(reversed(known))) > MAX_WORD:
                    known.popitem()  # long words, which were learned last, aren't worth their memory
            names, scored = zip(*rows) if rows else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scored, pa.float64())], ["lang_pred", "score"])

    kept = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    once = judge.asNondeterministic()  # else a filter on the result would judge every text twice
    found = docs.select(*kept, once(F.col("text")).alias("judged language"))
    return found.select(*kept, "judged language.lang_pred", "judged language.score")


def default_vocabulary() -> str:
    """The 32k piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def in_known_language(docs: DataFrame, languages: Collection[str] | None = None, least_score: float = LEAST_SCORE,
                      vocabulary_file: str | None = None) -> DataFrame:
    """Keep documents in one of the wanted languages, and fill in their lang where it is null.

    Learns from the lang column of the same documents and wants all of its languages by default.
    A document goes if its text is null or has no letter, if its most probable language isn't
    wanted, or if that language's score is below ``least_score``. If no document is labelled, no
    language is known and none is rejected for it: only texts without a letter go.
    """
    model = train(docs, vocabulary_file or default_vocabulary())
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    wanted = model.languages if languages is None else list(languages)
    judged = identify(docs.select(F.struct("*").alias("row"), "text"), model)
    kept = judged.filter(F.col("lang_pred").isin(wanted) & (F.col("score") >= least_score))
    return with_columns_replaced("row", kept, docs.columns, lang=F.coalesce("row.lang", "lang_pred")).select(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones.

    Documents whose checksum of doc_id is divisible by 5 are held out of the training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = documents(spark, root).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(docs.filter(~F.col("held_out")), default_vocabulary())
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
