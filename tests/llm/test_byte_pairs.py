"""Byte-pair encoding against the tokenizers library, on made-up texts with odd characters, nulls and long runs."""

import os
import random

import pytest
from tokenizers import Tokenizer

from firmograph.llm import byte_pairs, queries

ODD = [None, "", " ", "  a  b ", "it's we'll 'S", "naïve 日本語 １２３", "\t\n\r\n  x", "a<|endoftext|>b  <|endoftext|>", "\x00\x1c\x85  .", "é\U0001f600" * 9,
       "z" * 5000, " " * 5000, "ab " * 400_000, "<|endoftext|>" * 3]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_file(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_texts_encode_as_merging_by_rank_and_decode_to_themselves(spark, vocabulary, library):
    rng = random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "'s", "é", "1", "!!", "ab" * 9, "日", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encoded = byte_pairs.encode(rows, vocabulary)
    assert sorted(encoded.columns) == ["doc_id", "ids", "text"]
    found = {r.doc_id: r for r in byte_pairs.decode(encoded, vocabulary).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == expected
        assert found[i].decoded == library.decode(expected, skip_special_tokens=False) == (text or "")
    at_once = byte_pairs.encode(rows, vocabulary, keep=["doc_id"], decoded="text")
    assert {r.doc_id: (r.ids, r.text) for r in at_once.collect()} == {i: (r.ids, r.decoded) for i, r in found.items()}


def test_every_token_is_its_own_encoding(vocabulary):
    encoder = byte_pairs.BytePairs(vocabulary)
    tokens = [encoder.bytes[a:b].tobytes() for a, b in zip(encoder.starts, encoder.starts[1:], strict=False)]
    assert all(encoder.cut(token) == [i] for i, token in enumerate(tokens) if i not in encoder.special.values())


def test_odd_ids_decode_as_in_the_library(spark, vocabulary, library):
    """Ids that are null, unknown, or half of a character."""
    half = library.encode("日", add_special_tokens=False).ids[:1]
    rows = [(0, None), (1, []), (2, half), (3, [*half, 64, 50256]), (4, [64, None, -1, 99_999_999, 65])]
    found = byte_pairs.decode(spark.createDataFrame(rows, "id int, ids array<int>"), vocabulary)
    expected = ["", "", library.decode(half), library.decode([*half, 64, 50256], skip_special_tokens=False), library.decode([64, 65])]
    assert [r.decoded for r in found.orderBy("id").collect()] == expected


def test_no_rows(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(empty, vocabulary), vocabulary).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
