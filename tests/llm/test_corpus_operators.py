"""Corpus operators against brute-force versions, exact round trips and odd rows.

All texts, addresses, numbers and chat turns here are made up for the tests.
"""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import (chat, components, decontamination, language, mixing, neighbours, pii, simhash, simple8b, tokens,
                          toxicity, urls)

DOCS = "doc_id long, text string, lang string, source string, size string"


def made_up_documents(n=300, seed=1):
    rng = random.Random(seed)
    syllables = {"xx": "ka ro mi tu".split(), "yy": "ste wor ung ich".split()}
    rows = []
    for k in range(n):
        lang = rng.choice(["xx", "yy"])
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 80))]
        rows.append((k, " ".join(words), lang, rng.choice(["a", "a", "a", "b", None]), "clash"))
    return rows + [(n, None, None, "b", None), (n + 1, "", "xx", None, None), (n + 2, "x" * 50_000, "xx", "c", None),
                   rows[0], rows[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS)


def test_mix_reaches_capped_targets(spark, docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r[0] for r in made_up_documents())
    sizes, targets, taken = collections.Counter(), {}, collections.Counter()
    largest = max(r.size for r in rows)
    for r in rows:
        assert r.taken == r.copies * r.size and r.copies <= 2
        sizes[r.source] += r.size
        targets[r.source] = r.target
        taken[r.source] += r.taken
    # Share by weight, cap, share again what the caps freed.
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, [5, 2, 1, 5]))
    left, capped = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            break
        capped.update({s: 2 * sizes[s] for s in over})
        left = 1.5 * sum(sizes.values()) - sum(capped.values())
    for s in names:
        assert targets[s] == pytest.approx((capped | share)[s])
        assert abs(taken[s] - targets[s]) <= largest / 2
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)


def test_mixed_documents_keep_columns(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing.mix_sources(docs).agg(F.sum("copies")).head()[0]


def brute_fingerprint(spark, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, " \n", "One two", "A b\tc d É a B c", "w " * 500 + "end"])
def test_fingerprint_matches_definition(spark, text):
    assert simhash.fingerprint(text) == brute_fingerprint(spark, text)


@pytest.mark.parametrize("sizes", [[2, 70, 3, 200], [3000]])
@pytest.mark.parametrize("bits", [1, 2, 3])
def test_bit_sliced_pairs_match_brute_force(sizes, bits):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.choice(1 << 14, n, replace=False).astype(np.uint64) << np.uint64(g * 7) for g, n in enumerate(sizes)])
    found = {tuple(p) for p in simhash.close_pairs(values, np.array(sizes), bits).tolist()}
    expected, first = set(), 0
    for n in sizes:
        group = values[first:first + n]
        near = np.triu(np.bitwise_count(group[:, None] ^ group[None, :]) <= bits, 1)
        expected |= {(a + first, b + first) for a, b in zip(*(x.tolist() for x in np.nonzero(near)))}
        first += n
    assert found == expected


def brute_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_fingerprint_links_match_brute_force(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = sorted({b ^ sum(1 << x for x in rng.sample(range(64), rng.randint(0, 3))) for b in base for _ in range(12)})
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r.node: r.root for r in components.component_roots(links).collect()}
    near = [(a, b) for k, a in enumerate(signed) for b in signed[:k] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    assert {v: roots.get(v, v) for v in signed} == brute_components(signed, near)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(1000, 1400)] + [(5, 5)]
    roots = {r.node: r.root for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {k: 100 for k in range(101, 161)} | {k: 7 for k in range(1000, 1400)}


def test_near_duplicates_keep_one_of_each_group(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(5, text), (3, text), (9, text.upper()), (4, "something else entirely here"), (8, None), (6, " "), (None, "no id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups == {5: 3, 3: 3, 9: 3, 4: 4, 8: 6, 6: 6, None: None}
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 4, 6]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("high", [1, 2, 50_000, 2 ** 40, 2 ** 64 - 1])
def test_packed_integers_round_trip(high):
    rng = np.random.default_rng(high % 97)
    for n in (0, 1, 61, 5000):
        values = rng.integers(0, high, n, dtype=np.uint64, endpoint=True)
        values[: n // 3] = values[: n // 3] % np.uint64(3)
        assert (simple8b.decode(simple8b.encode(values), n) == values).all()


def test_token_ids_match_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer
    path = language.default_vocabulary().replace("piece_bpe_32k.model", "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(-5, "It's \n\n two  lines\x1c!! <|endoftext|>x É e\u0301 ΟΔΟΣ 12 İ! été$$ Été, e\u0301!", None, None, None)]
    rows = odd + made_up_documents()
    found = tokens.tokenized(spark.createDataFrame(rows, DOCS), path).orderBy("start").collect()
    start = 0
    for r, (doc_id, text) in zip(found, sorted(((d[0], d[1] or "") for d in rows))):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(rows)


def test_language_on_held_out_documents(spark, docs):
    rows = made_up_documents(400, seed=9)
    model = language.train(docs, language.default_vocabulary(), docs_per_language=100)
    assert model.languages == ["xx", "yy"]
    found = language.identify(spark.createDataFrame(rows, DOCS), model).collect()
    right = [r.lang_pred == r.lang for r in found if r.lang and r.text and r.doc_id < 400]
    assert sum(right) / len(right) > 0.98
    assert {(r.lang_pred, r.score) for r in found if not r.text} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in found) and len(found) == len(rows)
    none = language.train(docs.limit(0), language.default_vocabulary())
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "ab", "b", "▁ab"]
    chance = np.array([[.1], [.2], [.3], [.05], [.25], [.07], [1e-7]])
    score = np.exp(language.word_scores(["ab", "b"], language.piece_index(pieces), chance)).ravel()
    assert score == pytest.approx([.1 * .3 * .25 + .1 * .05 + .2 * .25 + .07, .1 * .25])


def test_benchmark_questions_with_other_values_are_found(spark):
    item = "A train leaves the city of Boston at 60 km per hour and another train leaves the city of Boston at 80 km per hour"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    other = item.replace("Boston", "Denver").replace("60 km", "45 miles").replace("80", "7.5")
    rows = [(1, "Intro. " + item + " more"), (2, other), (3, "A train leaves late and another train is full of people on most days."),
            (4, None), (5, ""), (2, other), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()} == {(1, 1), (2, 1), (None, 1)}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == len(rows)


def test_inconsistent_slots_do_not_match(spark):
    item = "we gave 5 apples to them and 5 pears to us then left"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item.replace("5", "9"), item.replace("5", "9", 1)]
    docs = spark.createDataFrame([(k, t + " again") for k, t in enumerate(texts)], "doc_id long, text string")
    assert [r.doc_id for r in decontamination.benchmark_matches(docs, benchmark).collect()] == [0]


def leaked(spark, items, texts):
    """Numbers of the texts that hold an item."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted({r.doc_id for r in decontamination.benchmark_matches(docs, benchmark).collect()})


def test_short_questions_are_found_at_every_position(spark):
    items = ["Which planet in our solar system has the most moons?", "Who wrote the old song?", "", None]
    texts = ["so " * n + item + " he asked" for n in range(5) for item in items[:2]] + ["who wrote the new song", "", None]
    assert leaked(spark, items, texts) == list(range(10))


def test_names_that_start_sentences_can_differ(spark):
    item = "Tom has 3 apples. Anna has 5 pears. Ben has 7 plums. Who has the most fruit?"
    other = item.replace("Tom", "Lea").replace("Anna", "Paul").replace("Ben", "Mia")
    assert leaked(spark, [item], ["well " * n + other for n in range(5)]) == list(range(5))


def test_questions_full_of_numbers_are_found_verbatim(spark):
    item = "Find the mean of 4, 8, 15, 16, 23 and 42."
    assert leaked(spark, [item], ["now " * n + item for n in range(5)] + [item.replace("15", "14").replace("8", "9")]) == list(range(5))


def test_slots_are_consistent_over_most_of_an_item(spark):
    item = ("Salem is a city in the state of Illinois and has a population of many thousands who mostly work on farms "
            "near the river, while others travel from Salem to the coast for the summer and return when the leaves fall")
    page = "We know that it is a city in the state of Oregon and has a good market where people meet"
    other = item.replace("Illinois", "Ohio")
    texts = ["so " * n + page for n in range(5)] + [other.replace("Salem", "Dover"), item]
    assert leaked(spark, [item], texts) == [5, 6]
    trip = "we took the train from Boston to see them and then went back to Boston to see her again"
    assert leaked(spark, [trip], [trip.replace("Boston", "Denver"), trip.replace("Boston", "Denver", 1).replace("Boston", "Austin")]) == [0]


def test_url_rules_and_reputation(spark):
    bad = [(k, f"http://shop.bad.example/{k}", True) for k in range(40)]
    good = [(100 + k, f"http://h{k}.fine.example/x", False) for k in range(40)]
    rest = [(200, None, None), (201, "no scheme", None), (202, "http://BAD.Example:80?x#y", None), (203, "https://a.org/p/?q", None),
            (204, "x://example.org/es/1", None), (205, "http://notexample.org", None), (206, "http://new.fine.example/", None)]
    rows = spark.createDataFrame(bad + good + rest, "page_id long, url string, bad boolean")
    found = {r.page_id: r for r in urls.judge_urls(rows, bad=F.col("bad")).collect()}
    assert len(found) == len(bad + good + rest)
    assert (found[200].host, found[200].path, found[200].rule) == (found[201].host, found[201].path, None) == ("", "", None)
    assert (found[202].host, found[202].path) == ("bad.example:80", "")
    assert (found[203].rule, found[203].path) == ("org/", "/p/")
    assert (found[204].rule, found[204].verdict) == ("example.org/es/", "block")
    assert found[205].rule is None
    assert {found[k].verdict for k in range(40)} == {"block"}
    assert {found[k].verdict for k in [*range(100, 140), 206]} == {"allow"}


def test_personal_data_matches_brute_force(spark):
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]")]

    def luhn(number):
        return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(number)))) % 10 == 0

    def base(text):
        found = []
        for n, (kind, pattern) in enumerate(patterns):
            for m in re.finditer(pattern, text):
                figures = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                        "card": 14 <= len(figures) <= 19 and luhn(figures or "0"), "phone": 10 <= len(figures) <= 15}[kind]:
                    found.append((m.start(), n, m.end()))
        return found and [(a, n, b) for a, n, b in sorted(found)]

    rng = random.Random(8)
    parts = ["1", "2", ".", "@", "a", "-", "_", " ", "+", "(", "4111 1111 1111 1111", "255", "0", "12.1.1.", "a@b.c", "é😀", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(1500)]
    texts += [None, "", "7" * 100_000, "a." * 50_000, "tel: 555-123-4567, or write to jo (at) mail (dot) com"]
    rows = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        expected = [] if len(text) > 10_000 else list(base(text))  # the long ones hold nothing, and take the plain search too long
        assert [(s.start, s.kind, s.end) for s in r.spans if s.base] == expected
    assert any(not s.base for r in rows for s in r.spans if r.doc_id == len(texts) - 1)


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 24)) + 2 * rng.normal(size=(8, 24))[rng.integers(0, 8, 4000)]
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    vectors[50] = vectors[51] = vectors[40]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    scores[np.arange(200), np.arange(0, 4000, 20)] = -9
    truth = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert set(found) == set(range(0, 4000, 20)) and all(len(v) == 20 for v in found.values())
    assert np.mean([len({v for v, _ in found[20 * k]} & set(t.tolist())) / 20 for k, t in enumerate(truth)]) >= 0.9
    assert [v for v, _ in found[40][:2]] == [50, 51]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_neighbours_reach_their_recall_among_near_copies(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 64))
    vectors = np.vstack([vectors, vectors[7] + 0.1 * rng.normal(size=(1000, 64))])
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(set)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].add(r.vec_id)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -9
    truth = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert np.mean([len(found[20 * k] & set(t.tolist())) / 20 for k, t in enumerate(truth)]) >= 0.9


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "lmnopqrs"]

    def document(k):
        toxic, poor = rng.random() < 0.3, rng.random() < 0.3
        text = rng.choices(words, k=30) + ["nastyword"] * toxic + ["buy", "now"] * poor
        return k, " ".join(rng.sample(text, len(text))), int(poor), int(toxic)

    frame = lambda a, b: spark.createDataFrame([document(k) for k in range(a, b)], "doc_id long, text string, low_quality int, toxic int")
    labelled = frame(0, 600)
    models = toxicity.train_chain(labelled, labelled)
    held_out = frame(600, 800)
    found = {r.doc_id: r.p_toxic for r in toxicity.judge(held_out, models).collect()}
    assert sum((found[r.doc_id] >= 0.5) == bool(r.toxic) for r in held_out.collect()) >= 190
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert toxicity.judge(odd, models).count() == 2


def test_chat_windows_read_back(spark):
    rng = random.Random(6)
    marks = ["</s>", "[INST]", "<\\s>", "[/INST] ", "word ", "\n", "<|end|>", "<<SYS>>", "\\", "é"]
    rows = []
    for c in range(40):
        for t in range(rng.randint(1, 30)):
            role = "system" if t == 0 and c % 3 == 0 else ["user", "assistant"][t % 2]
            rows.append((c, t, role, "".join(rng.choices(marks, k=rng.randint(0, 40)))))
    rows += [(None, 0, "user", "hi"), (50, 1, None, None), (50, None, "assistant", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.read_turns(chat.format_windows(turns, budget=400, history=60)).orderBy("conv_id", "window").collect()
    read, loss = collections.defaultdict(list), collections.defaultdict(str)
    for w in windows:
        read[w.conv_id] += [(t.role, t.text) for t in w.turns]
        loss[w.conv_id] += w.loss_text
        if rows[0][2] == "system" and w.conv_id == 0:
            assert w.text.startswith("[INST]system[/INST]")
    for c in read:
        expected = [(r or "", x or "") for k, t, r, x in sorted((r for r in rows if r[0] == c), key=lambda r: (r[1] is not None, r[1] or 0))]
        assert read[c] == expected
        assert loss[c] == "".join(x for r, x in expected if r == "assistant")
    assert len(windows) > len(read) and any(w.repeated for w in windows)
    digest = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert digest[50].turns_sha256 == hashlib.sha256(b"assistant\nfirst\n\n\n").hexdigest()
