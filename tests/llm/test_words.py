"""Test vectorized word tokenization against a regex reference."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm.arrays import chunk_by_weight
from ledgermill.llm.words import Words, ngram_hashes
from tests.llm.corpus import split_on_whitespace


def decode_words(words):
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:stop] for start, stop in pairwise(words.bounds)]


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aaaabé😀\0\xa0 \t\n\v", max_size=60), max_size=6))
def test_words_split_on_whitespace_and_hashes_match_iff_ngrams_match(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [split_on_whitespace(text) for text in texts]
    tokens = [word for text in texts for word in split_on_whitespace(text)]
    for length in (1, 2, 5):
        ngrams = [
            tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)
        ]
        hashes = ngram_hashes(words.hashes(), length).tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_normalization_folds_case_and_removes_punctuation():
    words = Words.normalized(pa.array(["“Straße”—ÉTÉ's\xa042, 发票。"]))
    assert decode_words(words) == [["strasse", "été", "s", "42", "发", "票"]]


def test_oversized_row_gets_its_own_chunk():
    assert list(chunk_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
