"""Importance resampling against a plain version in Python."""

import hashlib
import math
import random
import re
import zlib

from shoplake.llm import resampling

DOCS = "doc_id long, text string, score string"


def plain(docs, target, percent=10, least=20, longest=1):
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[k:k + n]) for n in range(1, longest + 1) for k in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(f.encode()) % 10000 for f in runs]

    def counts(texts):
        total = [0] * 10000
        for text in texts:
            for b in features(text)[1]:
                total[b] += 1
        return total

    s, t = counts(text for _, text in docs), counts(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000)))) for b in range(10000)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((words, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    chosen = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], r[1] is None, r[1]))
    chosen = chosen[:len(chosen) * percent // 100]
    order = {}
    for place, row in enumerate(chosen, 1):
        order.setdefault(row, []).append(place)
    return sorted(((*r[1:], order[r].pop(0) if order.get(r) else None) for r in rows), key=repr)


def made_up(n, seed=3):
    rng = random.Random(seed)
    vocabulary = ["apple", "Sum", "what", "is", "the", "ÉCOLE", "日本", "x1", "don't", "total,of"] + [f"w{k}" for k in range(200)]
    return [(k, rng.choice([" ", "\n", "-"]).join(rng.choices(vocabulary, k=rng.randrange(60)))) for k in range(n)]


def test_equals_the_plain_version_also_with_repeats_and_nulls(spark):
    docs = made_up(700) + [(5, "same text " * 15)] * 40 + [(None, "null id " * 12), (900, None), (901, "")]
    target = ["What is the sum of x1 and x1?", None, "apple apple"]
    for percent, longest in ((10, 1), (37, 2), (100, 1)):
        got = resampling.resample(spark.createDataFrame([(*d, "clash") for d in docs], DOCS).repartition(7),
                                  spark.createDataFrame([(t,) for t in target], "text string"),
                                  longest=longest, percent=percent)
        assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, target, percent, longest=longest)


def test_exact_key_for_every_position(spark):
    rng = random.Random(1)
    keys = [(rng.randrange(4), rng.randrange(6)) for _ in range(30)]
    frame = spark.createDataFrame(keys, "place long, doc long").repartition(4).cache()
    assert [resampling.key_at(frame, k + 1) for k in range(0, 30, 4)] == sorted(keys)[::4]


def test_empty_tables_and_too_few_documents(spark):
    none, few = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "short text", "")], DOCS)
    assert resampling.resample(none, none).count() == 0
    assert [r.rank for r in resampling.resample(few, none).collect()] == [None]
