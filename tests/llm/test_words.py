import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from legwork.llm.batches import slice_by_budget, rebatch_by_key
from legwork.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPLIT_ON_WHITESPACE,
    build_shingle_sets,
    split_words,
)

TEXTS_STRATEGY = st.lists(
    st.text("aAbé\x00 \t\n.-", max_size=60).map(str.encode), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
def test_split_words_matches_regex(texts):
    for split_mode, pattern in (
        (SPLIT_ON_WHITESPACE, rb"\S+"),
        (SPLIT_ON_PUNCTUATION, rb"[a-z0-9\x80-\xff]+"),
    ):
        expected = [re.findall(pattern, text.lower()) for text in texts]
        actual = split_words(texts, split_mode)
        assert actual.to_arrow().to_pylist() == sum(expected, [])
        assert actual.counts().tolist() == list(map(len, expected))


@given(TEXTS_STRATEGY)
def test_hashes_match_if_and_only_if_words_match(texts):
    result = split_words(
        [*texts, b"x" * 24 + b"y", b"x" * 25, b"x" * 16 + b"y" * 9], SPLIT_ON_WHITESPACE
    )
    words = result.to_arrow().to_pylist()
    hashes = result.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(TEXTS_STRATEGY)
def test_shingle_set_is_independent_of_other_texts_in_batch(texts):
    for text, shingles in zip(texts, build_shingle_sets(texts, 5)):
        words = text.lower().split()
        expected = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {
            ()
        }
        assert len(shingles) == len(expected)
        assert shingles.tolist() == build_shingle_sets([text], 5)[0].tolist()


def test_slice_by_budget_handles_oversized_items_and_empty_input():
    slices = list(slice_by_budget(np.array([4, 4, 4, 30, 1]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 5)]
    assert not list(slice_by_budget(np.zeros(0, int), 10))


def test_rebatch_by_key_merges_groups_spanning_batches():
    key_arrays = (pa.array(keys, pa.int64()) for keys in ([1, 2], [2], [], [2, 3]))
    groups = rebatch_by_key(
        (pa.record_batch({"key": keys}) for keys in key_arrays), "key"
    )
    assert [table["key"].to_pylist() for table in groups] == [[1], [2, 2, 2], [3]]
