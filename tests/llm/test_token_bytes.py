"""Byte-level BPE against the tiktoken library, and back to the same bytes."""

import os
import random

import pytest
import tiktoken

from shoplake.llm import byte_bpe

# Made-up texts with odd white space, contractions, scripts, marks and unassigned characters.
TEXTS = [None, "", " ", "\n\n  x", "It's they'll 'tis I'M", "tabs\t\tand  spaces   ", "naïve café ①½ 日本語 текст",
         "　wide line", "👩‍👩‍👧 \U0010ffff\x00\x1f", "a" * 5000, "日本" * 3000, "x  " * 4000, "<|endoftext|> <unk>"]


@pytest.fixture(scope="module")
def reference():
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(byte_bpe.default_ranks()))}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_those_of_the_reference_and_decode_to_the_text(spark, reference):
    rows = [(k, text, "clash", "clash") for k, text in enumerate(TEXTS + [TEXTS[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string")
    coded = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(coded) == len(rows)
    for row in coded:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_random_texts(reference):
    rng = random.Random(7)
    alphabet = "ab Z9'\n\t ,.éß日ж١́​\xa0stremvd"
    encoder = byte_bpe.Encoder(byte_bpe.sentencepiece_model(byte_bpe.read_ranks(byte_bpe.default_ranks())))
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(60)))
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


def test_long_texts_are_cut_where_no_token_is(reference):
    text = "It's  a long\n\n line ,with  spaces \t and 123 numbers" * 50
    parts = list(byte_bpe.chunks(text, 100))
    assert len(parts) > 10 and "".join(parts) == text
    assert [k for part in parts for k in reference.encode_ordinary(part)] == reference.encode_ordinary(text)


def test_every_token_encodes_to_itself():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_proto=byte_bpe.sentencepiece_model(tokens))
    pieces = [model.id_to_piece(k) for k in range(len(tokens))]
    assert model.encode(pieces) == [[k] for k in range(len(tokens))]


def test_empty_table_and_null_ids(spark):
    assert byte_bpe.encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert byte_bpe.decode(spark.createDataFrame([(None,)], "ids array<int>")).collect()[0].decoded is None
