"""Find benchmark items in a corpus, also with other numbers, names or units in them.

Windows of plain words find verbatim text. For the rest, texts are turned into templates: numbers,
units and names become typed placeholders, and windows of template tokens are matched by hash. Where
a window with placeholders matches, the whole item is laid over the document at that place: one value
of the item must always stand for the same value in the document, and the other way round.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import BROADCAST_ROWS, broadcast_if_small, documents, stored, text_or_empty

WINDOW_TOKENS = 10
MIN_LITERALS = 6
SHORTEST_DROP = 4
FILTER_CELLS = 1 << 20
# Units that can follow a number: length, mass, volume, time, money.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s sec min h hr hrs day days week weeks month months year "
         "years hour hours minute minutes second seconds meter meters metre metres kilometer kilometers kilometre "
         "kilometres mile miles gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars "
         "euro euros cent cents percent usd eur gbp").split()
# Placeholders start with a letter that has no case and is rare in text.
SLOTS = NUMBER, UNIT, NAME = "\u2135number", "\u2135unit", "\u2135name"
# A capitalised word after a lower-case word, a number, a comma or another name; not a sentence's first word.
INNER_NAME = r" (?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;] )\p{Lu}\p{Ll}++"
# What stands between words, unless it is a single space.
BREAK = r"(?: ?+[^\p{L}\p{N} ]|  )[^\p{L}\p{N}]*+"


def _spaced(text: Column) -> Column:
    """Words and numbers, separated by single spaces; a number keeps its decimals as digits."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[.,](?=[0-9])(?<=[0-9].)", ""), BREAK, " "))


def _numbered(words: Column) -> Column:
    """Lower-case words with placeholders for numbers and the units after them."""
    numbered = F.lower(F.regexp_replace(words, r"[0-9](?<![^ ].)[^ ]*+", NUMBER))
    return F.regexp_replace(numbered, rf"{NUMBER} (?:{'|'.join(UNITS)})(?![^ ])", f"{NUMBER} {UNIT}")


def plain_tokens(text: str = "text") -> Column:
    """A text's lower-case words and numbers, one for each token of its template."""
    return F.split(F.lower(_spaced(text_or_empty(text))), " ")


def template(text: str = "text") -> Column:
    """A text's lower-case words with placeholders for capitalised words, numbers and the units after numbers."""
    words = F.concat(F.lit(" "), _spaced(text_or_empty(text)))
    return F.split(F.ltrim(_numbered(F.regexp_replace(words, r" \p{Lu}\p{Ll}[^ ]*+", " " + NAME))), " ")


def inner_slots(text: str = "text") -> Column:
    """A text's template in which the first words of sentences stay words."""
    return F.split(_numbered(_spaced(F.regexp_replace(text_or_empty(text), INNER_NAME, " " + NAME))), " ")


def windows(tokens: Column, length: int | Column) -> Column:
    """All windows of ``length`` tokens: an array of (at (from 0), window (a hash)), null if there are none."""
    starts = F.sequence(F.lit(0), F.size(tokens) - length)
    found = F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(tokens, i + 1, length)).alias("window")))
    return F.when(F.size(tokens) >= length, found)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items that have words: (item_id, item_key, words, kinds, inner, length); length is that of their windows."""
    return (benchmark.select("item_id", F.xxhash64("text").alias("item_key"), plain_tokens().alias("words"),
                             template().alias("kinds"), inner_slots().alias("inner"))
            .filter(F.col("words")[0] != "").withColumn("length", F.least(F.size("words"), F.lit(WINDOW_TOKENS))))


def item_windows(items: DataFrame, literals: int = MIN_LITERALS) -> DataFrame:
    """All windows of plain words, and those template windows that have slots and enough literal words.

    ``free`` windows are plain words without a number, a unit or a name, apart from first words of
    sentences. Nothing has to be checked around them, so each is there once, with the smallest item
    that has it and how many ``items`` do.
    """
    def slots(column: str) -> Column:
        return F.size(F.filter(F.slice(column, F.col("w.at") + 1, F.col("length")), lambda t: t.isin(*SLOTS)))

    def exploded(column: str) -> DataFrame:
        return items.select("*", F.explode(windows(F.col(column), F.col("length"))).alias("w"))

    row = "w.window", "item_id", "item_key", F.col("w.at").alias("item_at")
    plain = exploded("words").select(*row, F.lit(True).alias("verbatim"), (slots("inner") == 0).alias("free"))
    varied = (exploded("kinds").filter((slots("kinds") > 0) & (F.col("length") - slots("kinds") >= literals))
              .select(*row, F.lit(False).alias("verbatim"), F.lit(False).alias("free")))
    first = F.min(F.struct("item_id", "item_key", "item_at"))
    free = (plain.filter("free").groupBy("window").agg(first.alias("first"), F.countDistinct("item_id").alias("items"))
            .select("window", "first.*", F.lit(True).alias("verbatim"), F.lit(True).alias("free"), "items"))
    slotted = plain.filter("not free").unionByName(varied).distinct()
    return free.unionByName(slotted.withColumn("items", F.lit(1).cast("long")))


def text_windows(docs: DataFrame, lengths: list[int], literals: int = MIN_LITERALS) -> DataFrame:
    """Windows of all given lengths: (doc_id, text_key, at, window)."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain_tokens().alias("words"), template().alias("kinds"))
    sought = [(c, n) for n in lengths for c in ("words", "kinds") if c == "words" or n > literals]
    found = [texts.select("doc_id", "text_key", F.inline(windows(F.col(c), n))) for c, n in sought]
    return reduce(DataFrame.unionByName, found)


def possible_windows(found: DataFrame, known: DataFrame) -> DataFrame:
    """Drop most windows that are not known, by a set of bits that is small enough for every executor.

    Each known window sets one of 64 bits in one of ``FILTER_CELLS`` cells, however many there are.
    """
    cell = F.pmod("window", F.lit(FILTER_CELLS)).alias("cell")
    bit = F.shiftrightunsigned("window", 40).bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    cells = stored(known.groupBy(cell).agg(F.bit_or(one).alias("bits")), "benchmark-bits")
    return found.select("*", cell).join(F.broadcast(cells), "cell").filter(F.getbit("bits", bit) == 1).drop("cell", "bits")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to a value that is computed once."""
    return F.transform(F.array(value), then)[0]


def _one_to_one(pairs: Column) -> Column:
    """Whether each item value has one text value, and the other way round."""
    return ((F.size(F.array_distinct(pairs["item"])) == F.size(pairs)) & (F.size(F.array_distinct(pairs["text"])) == F.size(pairs)))


def consistent_places(places: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Those (text_key, item_key, start) where an item, laid over the text from start, has consistent slots.

    Only tokens in matching runs of a window's length count. Unless a window is there verbatim, they
    must be more than half of the item. A unit is compared together with its number.
    """
    keys = stored(places.select("text_key").distinct(), "benchmark-texts")
    texts = (docs.select(F.xxhash64("text").alias("text_key"), "text")
             .join(broadcast_if_small(keys), "text_key", "left_semi").dropDuplicates(["text_key"])
             .select("text_key", plain_tokens().alias("text_words"), template().alias("text_kinds")))
    own = items.select("item_key", "words", "kinds", "length").dropDuplicates(["item_key"])
    size, length, start = F.size("words"), F.col("length"), F.col("start")

    def equal(i: Column) -> Column:
        return (F.get("kinds", i).eqNullSafe(F.get("text_kinds", start + i))
                | F.get("words", i).eqNullSafe(F.get("text_words", start + i)))

    def value(words: str, i: Column, at: Column) -> Column:
        return F.when(F.get("kinds", i) == UNIT, F.concat_ws(" ", F.get(words, at - 1), F.get(words, at))).otherwise(F.get(words, at))

    def consistent(covered: Column) -> Column:
        slots = F.filter(covered, lambda i: F.get("kinds", i).isin(*SLOTS))
        pairs = F.transform(slots, lambda i: F.struct(value("words", i, i).alias("item"), value("text_words", i, start + i).alias("text")))
        return (F.col("verbatim") | (2 * F.size(covered) > size)) & _with(F.array_distinct(pairs), _one_to_one)

    def covered(marks: Column) -> Column:
        runs = F.filter(F.sequence(F.lit(0), size - length), lambda i: F.substring(marks, i + 1, length) == F.repeat(F.lit("="), length))
        return F.array_distinct(F.flatten(F.transform(runs, lambda i: F.sequence(i, i + length - 1))))

    marks = F.array_join(F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.when(equal(i), "=").otherwise("-")), "")
    return (places.join(texts, "text_key").join(own, "item_key")
            .filter(_with(marks, lambda m: _with(covered(m), consistent))).select("text_key", "item_key", "start"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shortest: int = 1, literals: int = MIN_LITERALS) -> DataFrame:
    """Documents that hold text of a benchmark item: (doc_id, text_key, item_id, items, windows).

    Every window of a document is compared with all windows of the items; an item shorter than a
    window is one window of its own length, so an item of one word is found wherever that word is.
    ``shortest`` leaves out items of fewer words. Windows with other numbers, units or names need
    ``literals`` words that are the same. ``windows`` counts the places in the text where a window
    matches and text_key is a hash of the text. Text that several items share is reported with the
    smallest item_id, and ``items`` says how many have it. Punctuation and white space don't matter.
    Null texts match nothing; repeated rows are counted together; an empty benchmark matches nothing.
    """
    items = stored(benchmark_items(benchmark).filter(F.size("words") >= shortest), "benchmark-items")
    known = stored(item_windows(items, literals), "benchmark-windows")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    hits = text_windows(docs, lengths or [WINDOW_TOKENS], literals)
    if known.count() > BROADCAST_ROWS:
        hits = possible_windows(hits, known)
    found = stored(hits.join(broadcast_if_small(known), "window").withColumn("start", F.col("at") - F.col("item_at")), "benchmark-hits")
    slotted = found.filter(~F.col("free"))
    places = slotted.groupBy("text_key", "item_key", "start").agg(F.max("verbatim").alias("verbatim"))
    sure = found.filter("free").unionByName(
        slotted.join(consistent_places(places, docs, items), ["text_key", "item_key", "start"], "left_semi").select(found.columns))
    return sure.groupBy("doc_id", "text_key", "item_id").agg(F.max("items").alias("items"), F.countDistinct("at").alias("windows"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST_DROP) -> DataFrame:
    """Drop the documents that hold text of a benchmark item of at least ``shortest`` words.

    Shorter items are names and phrases that clean documents use too.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    leaked = stored(benchmark_matches(docs, benchmark, shortest).select("text_key").distinct(), "benchmark-leaks")
    return (rows.join(broadcast_if_small(leaked), "text_key", "left_anti")
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds text of a benchmark item, with the items and how much of them matched."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return benchmark_matches(documents(spark, root), benchmark).select("doc_id", "item_id", "items", "windows")
