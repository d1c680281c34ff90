"""Benchmark search against a plain version, with items of all lengths and benchmarks too large to broadcast."""

import random
from collections import defaultdict

import pytest

from shoplake.llm import decontamination


def plain_matches(items, texts):
    """(text number, smallest item with the window, items with it) of every place, found by comparing all windows."""
    holders = defaultdict(set)
    for item, text in enumerate(items):
        words = text.split()
        length = min(len(words), decontamination.WINDOW_TOKENS)
        for at in range(len(words) - length + 1 if words else 0):
            holders[tuple(words[at:at + length])].add(item)
    places, shared = defaultdict(set), defaultdict(int)
    for number, text in enumerate(texts):
        words = text.split()
        for window, having in holders.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    places[number, min(having)].add(at)
                    shared[number, min(having)] = max(shared[number, min(having)], len(having))
    return {(*k, shared[k], len(v)) for k, v in places.items()}


@pytest.mark.parametrize("limit", [200_000, 5])
def test_equals_a_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
    rng = random.Random(8)
    words = "ash bark cone dew elm fern grove hill ivy jade".split()
    prompt = " ".join(rng.choices(words, k=12))
    items = [" ".join(rng.choices(words, k=rng.choice([3, 4, 5, 6, 7, 8, 9, 10, 14]))) for _ in range(30)] + [""]
    items += [f"{prompt} {' '.join(rng.choices(words, k=5))}" for _ in range(20)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)] + [f"ash {prompt}" for _ in range(30)] + items[:20]
    benchmark = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(items)], "item_id long, text string, window string")
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, item_id string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r["items"], r.windows) for r in found} == plain_matches(items, texts)
    assert len([r for r in found if r["items"] == 20]) == 30


def test_short_items_are_found_but_drop_no_document(spark):
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "Who painted the old ceiling?")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "We went to Paris."), (2, "They ask: who painted the old ceiling?")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()} == {(1, 1), (2, 2)}
    assert [r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()] == [1]
