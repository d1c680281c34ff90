"""Find personal data in texts with exact patterns and a weakly supervised span classifier.

Exact patterns give the base spans. Looser patterns propose more spans, on which several
labelers vote: a shape, a gazetteer, the words before, and a plausibility test. No labelled data
is needed: expectation-maximisation finds how reliable each labeler is, and its estimates train a
classifier on span features, which decides about the proposed spans. All work is done with
built-in expressions; a text is read once.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import documents, running, stored, text_or_empty, with_value

KINDS = ("email", "ip", "card", "phone")
# Each pattern finds the leftmost, longest, non-overlapping matches. Possessive repeats and the checks that a
# match starts where the last one ended or where its first run of characters starts keep the search linear.
LOCAL = r"[A-Za-z0-9._%+-]"
BASE = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?:\G|(?<![0-9].))[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9].)(?<![0-9][ -].)(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Proposed spans: e-mail addresses with "at" in brackets, and telephone numbers without a country code.
LOOSE = {
    "email": rf"{LOCAL}++ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"[(0-9](?<![\p{L}0-9.,+@_/-].)[0-9]{2,4}+\)?[ /.-][0-9]{2,4}+(?:[ .-]?[0-9]{2,4}+){1,3}+(?![\p{L}0-9@_-])",
}
HINTS = r"(?i)(?:phone|tel|telefon|tel[eé]fono|t[eé]l[eé]phone|mobile|handy|call|fax|mail|correo|courriel|contact|kontakt|card|visa|ip)\b[^\p{L}]{0,4}$"
OTHER_HINTS = r"(?i)(?:isbn|issn|doi|version|invoice|order|item|ref|page|token|key|seed|[$€£=#])[^\p{L}]{0,4}$"
CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 61 64 81 82 86 90 91".split()
TOP_DOMAINS = "com org net edu gov info io de fr es uk it nl at ch eu us ca au br mx jp in".split()
VOTERS = ("shape", "gazetteer", "context", "plausible")
FEATURES = ("kind", "context", "digits", "spaced")
CONTEXT_CHARS = 24
EM_ROUNDS = 8
MIN_PROBABILITY = 0.9


def located(text: Column, matches: Column, pattern: str) -> Column:
    """(start, value, before) of each match; start is in code points, before is the text since the last match, its end only.

    ``matches`` are the pattern's matches in order.
    """
    def placed(gaps: Column) -> Column:
        steps = F.zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value))
        ends = F.zip_with(running(steps, lambda a, b: a + b), matches, lambda end, value: F.struct(
            (end - F.length(value)).alias("start"), value.alias("value")))
        return F.zip_with(ends, gaps, lambda m, gap: F.struct(
            m["start"].alias("start"), m["value"].alias("value"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")))

    empty = F.array().cast("array<struct<start:int,value:string,before:string>>")
    return F.when(F.size(matches) > 0, with_value(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), placed)).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Whether a number's check digit is right: from the right, every second digit counts double."""
    figures = F.transform(F.split(F.reverse(digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    total = F.aggregate(F.transform(figures, lambda d, k: F.when(k % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)),
                        F.lit(0), lambda a, d: a + d)
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def described(spans: Column, kind: str, base: bool) -> Column:
    """Add what the labelers say (1 for, -1 against, 0 no opinion) and the classifier's features."""
    def one(s: Column) -> Column:
        value, figures, before = s["value"], digits(s["value"]), s["before"]
        vote = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, -1).otherwise(0)
        if kind == "email":
            shape, listed = vote(value.contains("@") | value.rlike("dot")), vote(F.lower(value).rlike(rf"\W(?:{'|'.join(TOP_DOMAINS)})$"))
            plausible = vote(value.rlike("^[^@(]*[A-Za-z]"), F.length(value) > 80)
        elif kind == "phone":
            shape = vote(value.rlike(r"^\+|^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"), value.rlike(r"^[0-9]{4}[-/.][0-9]{2}[-/.]"))
            listed = vote(value.rlike(rf"^\+(?:{'|'.join(CALLING_CODES)})|^\(?0"))
            plausible = vote(F.length(figures).between(9, 12), F.length(figures) < 8)
        else:
            shape, listed, plausible = vote(F.lit(True)), vote(value.rlike("^[3-6]"), F.lit(kind == "card")), F.lit(0)
        return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (s["start"] + F.length(value)).alias("end"), F.lit(base).alias("base"), shape.alias("shape"),
                        listed.alias("gazetteer"), vote(before.rlike(HINTS), before.rlike(OTHER_HINTS)).alias("context"),
                        plausible.alias("plausible"), F.least(F.length(figures), F.lit(16)).alias("digits"),
                        value.contains(" ").cast("int").alias("spaced"))
    return F.transform(spans, one)


def without_overlaps(spans: Column) -> Column:
    """Base spans, and those of the others that overlap none of them, by start."""
    none_ahead = F.lit(2**31 - 1)

    def apart(ordered: Column) -> Column:
        ends = running(F.transform(ordered, lambda s: F.when(s["base"], s["end"]).otherwise(0)), F.greatest)
        starts = F.transform(F.reverse(ordered), lambda s: F.when(s["base"], s["start"]).otherwise(none_ahead))
        return with_value(ends, lambda past: with_value(F.reverse(running(starts, F.least)), lambda ahead: F.filter(
            ordered, lambda s, k: s["base"] | ((F.get(past, k) <= s["start"]) & (F.get(ahead, k) >= s["end"])))))

    return with_value(F.array_sort(spans), apart)


def candidate_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): base spans, and proposed spans that overlap none of them, with votes and features."""
    text = F.col("text")
    may_hold = {("email", True): text.contains("@"), ("phone", True): text.contains("+"),
                ("email", False): text.rlike(r"[(\[] ?at ?[)\]]")}
    wanted = [(k, True, p) for k, p in BASE.items()] + [(k, False, p) for k, p in LOOSE.items()]
    name = lambda kind, base: f"{'base' if base else 'loose'}_{kind}"
    none = F.array().cast("array<string>")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    matched = texts.select("*", *[
        F.when(may_hold.get((k, b), F.lit(True)), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none)
        .alias(name(k, b)) for k, b, p in wanted])
    placed = matched.select("doc_id", "text", *[located(text, F.col(name(k, b)), p).alias(name(k, b)) for k, b, p in wanted])
    spans = lambda k, b: described(F.filter(name(k, b), lambda s: is_valid(k, s["value"])) if b else F.col(name(k, b)), k, b)
    return placed.select("doc_id", without_overlaps(F.concat(*[spans(k, b) for k, b, _ in wanted])).alias("spans"))


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _chosen(value: Column, weights: dict[int, float]) -> Column:
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]), value), F.lit(0.0)) if weights else F.lit(0.0)


def labeler_weights(spans: DataFrame) -> tuple[float, dict[str, dict[int, float]]]:
    """Estimate by expectation-maximisation what each vote says about a span being personal data.

    Returns the prior log odds and, per labeler, the log odds of each vote. Works on the counts of
    distinct vote patterns, of which there are at most 81.
    """
    patterns = stored(spans.groupBy(*VOTERS).count(), "vote-patterns")
    prior, weights = 0.0, {v: {1: 1.5, -1: -1.5} for v in VOTERS}
    for _ in range(EM_ROUNDS):
        odds = F.lit(prior) + _sum([_chosen(F.col(v), weights[v]) for v in VOTERS])
        yes = F.col("count") / (1 + F.exp(-odds))
        sums = patterns.select("count", yes.alias("yes"), *VOTERS).agg(
            F.sum("yes").alias("yes"), F.sum("count").alias("all"),
            *[F.sum(F.when(F.col(v) == k, F.col(c))).alias(f"{v} {k} {c}") for v in VOTERS for k in (-1, 0, 1) for c in ("yes", "count")]).head()
        if not sums["all"]:
            break
        no = sums["all"] - sums["yes"]
        prior = log((sums["yes"] + 1) / (no + 1))
        for v in VOTERS:
            for k in (-1, 0, 1):
                y, n = sums[f"{v} {k} yes"] or 0, sums[f"{v} {k} count"] or 0
                weights[v][k] = log((y + 1) / (sums["yes"] + 3)) - log((n - y + 1) / (no + 3))
    return prior, weights


def classifier_weights(spans: DataFrame, prior: float, votes: dict[str, dict[int, float]]) -> tuple[float, dict[str, dict[int, float]]]:
    """Train the span classifier, a naive Bayes model, on the probabilities that the votes give."""
    odds = F.lit(prior) + _sum([_chosen(F.col(v), votes[v]) for v in VOTERS])
    yes = 1 / (1 + F.exp(-odds))
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("value")) for f in FEATURES]))
    rows = (spans.select(yes.alias("yes"), values.alias("f")).groupBy("f.feature", "f.value")
            .agg(F.sum("yes").alias("yes"), F.count("*").alias("n")).collect())
    total = sum(r.n for r in rows) / len(FEATURES)
    good = sum(r.yes for r in rows) / len(FEATURES)
    weights: dict[str, dict[int, float]] = {f: {} for f in FEATURES}
    for r in rows:
        weights[r.feature][r.value] = log((r.yes + 1) / (good + 1)) - log((r.n - r.yes + 1) / (total - good + 1))
    return log((good + 1) / (total - good + 1)), weights


def personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data per document: (doc_id, spans), a span being (start, kind, end, base).

    Positions are code points, the end exclusive; kind is a number into KINDS. Base spans always
    stay; proposed ones need a probability of 0.9. Every input row gives a row; null and empty
    texts have no spans.
    """
    found = stored(candidate_spans(docs), "span-candidates")
    each = found.select(F.inline("spans"))
    prior, weights = classifier_weights(each, *labeler_weights(each))
    odds = lambda s: F.lit(prior) + _sum([_chosen(s[f].cast("int"), weights[f]) for f in FEATURES])
    kept = F.filter("spans", lambda s: s["base"] | (odds(s) > log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))))
    return found.select("doc_id", F.sort_array(F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["base"].alias("base")))).alias("spans"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of base spans by kind, a digest of them, and all spans of every document."""
    found = personal_data(documents(spark, root))
    base = F.filter("spans", lambda s: s["base"])
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
