"""Mix document sources to target weights by weighted random sampling.

Every source gets a budget of words. Whole epochs are taken first; the rest of the budget is
filled with a weighted sample without replacement (Efraimidis and Spirakis): each document
draws an exponential key, divided by its quality, and the documents with the smallest keys
are taken until the running sum of their words reaches what is left of the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.common import SPACE, broadcast_if_small, documents, stored, text_or_empty, with_columns_replaced

ROWS_PER_BUCKET = 50_000


def word_count(text: str = "text") -> Column:
    """Number of words, separated by ASCII white space; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(f"[^{SPACE}]+")).cast("long")


def letter_share(text: str = "text") -> Column:
    """Default quality: share of letters among a text's characters, at least 0.05."""
    letters = F.length(F.regexp_replace(text_or_empty(text), r"[^\p{L}]+", ""))
    return F.greatest(F.lit(0.05), letters / F.greatest(F.length(text_or_empty(text)), F.lit(1)))


def sampling_key(quality: Column, seed: int, *identity: str) -> Column:
    """Exponential key with rate ``quality``, drawn from a hash of the identity columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), 11)
    uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, weights: Sequence[float], ratio: float, max_epochs: float) -> DataFrame:
    """Budget per source from (source, size) rows.

    Sources in code-point order, null last, take the weights in turn. Together they share
    ``ratio`` times all words in proportion to their weights; none gets more than ``max_epochs``
    times its own words, and what that frees is shared by weight among the others. The level at
    which a source stops follows from running sums over the sources ordered by cap per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    shares = (totals
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("level", F.col("cap") / F.col("weight")))
    every = Window.partitionBy()
    lower = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(lower), F.lit(0.0))
    budget = F.sum("source_size").over(every) * F.lit(float(ratio))
    shares = (shares.withColumn("budget", budget)
              .withColumn("at_level", before("cap") + F.col("level")
                          * (F.sum("weight").over(every) - before("weight")))
              .withColumn("capped", F.col("at_level") <= F.col("budget")))
    left = F.col("budget") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(
        F.least(F.col("cap"), left * F.col("weight") / F.nullif(open_weight, F.lit(0.0))))
    whole = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    return (shares.select("source", "source_size", target.alias("target"), whole.cast("long").alias("epochs"))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))


def sampling_plan(keyed: DataFrame, weights: Sequence[float], ratio: float, max_epochs: float) -> DataFrame:
    """Per source: its target, its whole epochs, and the key below which documents are taken once more.

    ``keyed`` has (source, size, key). No source is sorted as a whole: the logarithm of an
    exponential key has a density of at most 0.37 whatever the rates, so equal steps of it make
    buckets of bounded size. Bucket sums find the one bucket per source in which the budget ends,
    and only that bucket is sorted.
    """
    targets = stored(source_targets(keyed, weights, ratio, max_epochs), "mix-targets")
    steps = max(1, -(-keyed.count() // ROWS_PER_BUCKET))
    bucketed = keyed.withColumn("bucket", F.floor(F.log("key") * steps))
    in_order = Window.partitionBy("source").orderBy("bucket")
    sums = (bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.min("key").alias("first_key"))
            .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
            .withColumn("next_key", F.lead("first_key").over(in_order)))
    t, s = targets.alias("t"), sums.alias("s")
    ends = (s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")))
            .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select("s.source", "s.bucket", "before", "next_key", "rest"))
    b, e = bucketed.alias("b"), ends.alias("e")
    by_key = Window.partitionBy("source", "bucket").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(by_key) - F.col("size") / 2
    cuts = (b.join(e, F.col("b.source").eqNullSafe(F.col("e.source")) & (F.col("b.bucket") == F.col("e.bucket")))
            .select("b.source", "b.bucket", "size", "key", "before", "next_key", "rest")
            .withColumn("beyond", middle > F.col("rest"))
            .groupBy("source").agg(F.coalesce(F.min(F.when(F.col("beyond"), F.col("key"))), F.max("next_key"),
                                              F.lit(float("inf"))).alias("cut")))
    c = cuts.alias("c")
    return (t.join(c, F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .select("t.source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(0.0)).alias("cut")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), ratio: float = 1.5, max_epochs: float = 2,
                quality: Column | None = None, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns the input columns plus size, source_size, target, copies and taken (copies times
    size); an added column replaces an input column of the same name. The last document of a
    source's sample is taken if at least half of it fits the budget, so a source misses its
    target by at most half a document. Keys come from a hash of doc_id and text, so reruns agree
    and repeated rows are taken or left together. A null text has size 0; null sources form one
    source; no rows give no rows.
    """
    names = docs.columns
    keyed = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), word_count().alias("size"),
                        sampling_key(letter_share() if quality is None else quality, seed,
                                     "doc_id", "text").alias("key"))
    plan = stored(sampling_plan(stored(keyed.drop("row"), "mix-keys"), weights, ratio, max_epochs), "mix-plan")
    k, p = keyed.alias("k"), broadcast_if_small(plan).alias("p")
    copies = F.col("epochs") + (F.col("key") < F.col("cut")).cast("long")
    joined = k.join(p, F.col("k.source").eqNullSafe(F.col("p.source")))
    return with_columns_replaced("row", joined, names, size=F.col("size"), source_size=F.col("source_size"),
                                 target=F.col("target"), copies=copies, taken=copies * F.col("size"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the input's columns."""
    names = docs.columns
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    taken = mix_sources(rows, **options).filter(F.col("copies") > 0)
    return (taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select(*[F.col("row").getField(n).alias(n) for n in names]))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes, and its source's target."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
