"""Language stage, words of any length, and the memory of the token encoder."""

import itertools
import os
import sys

import numpy as np

import corpus_pipeline
from shoplake.llm import language, tokens

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def brute_force(word, pieces, probabilities):
    """Sum over every way to cut a marked word; unknown characters use the last row."""
    marked, total = "▁" + word, 0
    for cuts in itertools.product([False, True], repeat=len(marked) - 1):
        edges = [0, *[k + 1 for k, cut in enumerate(cuts) if cut], len(marked)]
        weight = 1
        for a, b in zip(edges, edges[1:]):
            piece = marked[a:b]
            weight = weight * (probabilities[pieces.index(piece)] if piece in pieces else probabilities[-1] if b - a == 1 else 0)
        total = total + weight
    return np.log(total)


def test_scores_equal_a_sum_over_all_cuts_at_any_length(monkeypatch):
    pieces = ["a", "ab", "b", "ba", "▁a", "▁ab"]
    chances = np.random.default_rng(0).uniform(0.01, 0.3, (7, 3))
    index = language.piece_index(pieces)
    some = ["a", "abab", "babacab", "cabbabab"]
    expected = [brute_force(w, pieces, chances) for w in some]
    assert np.allclose(language.word_scores(some, index, chances), expected)
    monkeypatch.setattr(language, "MAX_WORD", 3)
    assert np.allclose(language.word_scores(some, index, chances), expected)
    assert np.isfinite(language.word_scores(["ab" * 30_000], index, chances)).all()


def test_only_letters_make_words():
    assert language.words("½ ² ③ ４ _ 12") == []
    assert language.words("x²y Ǆ ok½") == ["x", "y", "ǆ", "ok"]


def test_documents_go_for_their_language_or_a_low_score(spark):
    # Made-up languages: one of a and b, one of o and n.
    rows = [(k, "abba baba abab " * 5, "xx", "s", 1) for k in range(30)]
    rows += [(100 + k, "onno nono noon " * 5, "yy", "s", 1) for k in range(30)]
    rows += [(200, "abba baba", None, "s", 1), (201, "onno nono", None, "s", 1), (202, "½ 12", "xx", "s", 1),
             (203, None, "xx", "s", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id: r.lang for r in language.in_known_language(docs).collect()}
    assert set(kept) == {r[0] for r in rows} - {202, 203} and kept[200] == "xx" and kept[201] == "yy"
    wanted = {r.doc_id for r in language.in_known_language(docs, languages=["yy"]).collect()}
    assert wanted == {*range(100, 130), 201}
    assert language.in_known_language(docs, least_score=1.1).count() == 0
    plan = language.in_known_language(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1  # each text is judged once


def test_encoder_memory_is_bounded_by_bytes():
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k in range(400):
        text = "".join(chr(0x4E00 + (k * 7919 + j * j) % 20000) for j in range(2000))
        assert encoder.encode(text + " word").tolist() == encoder.tokenizer.encode(text + " word", add_special_tokens=False).ids
    assert sum(map(sys.getsizeof, [*encoder.known, *encoder.known.values()])) < 10_000


def test_full_encoder_still_encodes(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 3)
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("some words, here!", "other words. here, too!", "some new, words!"):
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) <= 3 + 8


def test_words_go_to_the_model_in_its_own_letters():
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = [w for w in (chr(c) + "a" + chr(c) for c in (*range(0x61, 0x3100), *range(0x10000, 0x12000, 7))) if tokens.is_plain(w)]
    found = encoder.tokenizer.encode_batch_fast(words, add_special_tokens=False)
    assert len(words) > 1000 and all(encoder._word_ids(w) == np.array(e.ids, np.uint32).tobytes() for w, e in zip(words, found))


def test_pipeline_on_small_and_on_empty_tables(spark, scratch):
    text = "The quick brown fox jumps over the lazy dog and runs through the green forest at night. "
    rows = [(k, text + " ".join(f"word{chr(97 + k)}{chr(97 + j)}" for j in range(40)), "en", f"s{k % 2}", 1) for k in range(8)]
    rows += [(50, rows[0][1], "en", "s0", 1), (51, "12 34", None, None, None), (52, None, None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/some/documents.parquet")
    spark.createDataFrame([(1, rows[3][1].removeprefix(text))], "item_id long, text string").write.parquet(f"{scratch}/some/benchmark.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, f"{scratch}/some").collect()}
    assert found == {0, 1, 2, 4, 5, 6, 7}
    for name, schema in (("documents", DOCS), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
