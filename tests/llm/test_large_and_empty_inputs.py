"""Texts with very many matches, and labels that teach nothing."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from shoplake.llm import common, pii, toxicity


def test_running_totals(spark):
    rng = random.Random(3)
    lists = [[rng.randint(-9, 9) for _ in range(n)] for n in (0, 1, 2, 3, 4, 5, 9, 10, 50, 101)]
    found = spark.createDataFrame([(x,) for x in lists], "x array<int>").select(
        "x", common.running(F.col("x"), lambda a, b: a + b).alias("sums"), common.running(F.col("x"), F.greatest).alias("most")).collect()
    for r in found:
        assert r.sums == list(accumulate(r.x)) and r.most == list(accumulate(r.x, max))


def test_text_with_very_many_addresses(spark):
    parts = ["10.0.0.%d" % (k % 256) for k in range(100_000)]
    spans = pii.personal_data(spark.createDataFrame([(1, " ".join(parts))], "doc_id long, text string")).head().spans
    starts = [0, *accumulate(len(p) + 1 for p in parts)][:-1]
    assert [(s.start, s.end) for s in spans if s.base] == [(a, a + len(p)) for a, p in zip(starts, parts)]


def test_proposed_spans_give_way_to_overlapping_base_spans(spark):
    rng = random.Random(4)
    rows = [[(a := rng.randint(0, 60), a + rng.randint(1, 9), rng.random() < 0.4) for _ in range(rng.randint(0, 12))] for _ in range(300)]
    df = spark.createDataFrame([(r,) for r in rows], "spans array<struct<start:int,end:int,base:boolean>>")
    for r in df.select("spans", pii.without_overlaps(F.col("spans")).alias("kept")).collect():
        base = [s for s in r.spans if s.base]
        assert r.kept == sorted(s for s in r.spans if s.base or all(b.end <= s.start or s.end <= b.start for b in base))


def test_labels_that_are_alike_or_missing(spark):
    docs = spark.createDataFrame([(k, "some text") for k in range(6)] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(6)] + [(0, None, 1)], "doc_id long, low_quality int, toxic int")
    for given, expected in ((labels, (1.0, 0.0)), (labels.limit(0), (0.0, 0.0))):
        judged = toxicity.judge(docs, toxicity.train_chain(docs, given)).collect()
        assert len(judged) == 7 and {(r.p_low_quality, r.p_toxic) for r in judged} == {expected}
    assert toxicity.judge(docs.limit(0), toxicity.train_chain(docs.limit(0), labels)).count() == 0
