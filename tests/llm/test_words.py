import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.llm.words import (
    PUNCTUATION_TABLE,
    WHITESPACE_TABLE,
    stable_argsort,
    split_words,
    iter_text_slices,
)
from tests.llm.corpus import plain_words, spaced_words

PIECES = st.sampled_from([*"aAzZ0 \t\n\v\0\x1c.-_éÉ\xa0\U0001f600", "x" * 7, "y" * 31])
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=20).map("".join), max_size=6)


@pytest.mark.parametrize(
    ("folding", "plain"),
    [(WHITESPACE_TABLE, spaced_words), (PUNCTUATION_TABLE, plain_words)],
    ids="wp",
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_hashes_match_iff_words_match(folding, plain, texts):
    words = split_words(pa.array(["ahead", *texts], pa.string())[1:], folding)
    assert np.diff(words.bounds).tolist() == [len(plain(text)) for text in texts]
    expected = [word for text in texts for word in plain(text)]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(texts=TEXTS)
def test_slices_cover_every_text_once(texts):
    assert [
        text
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), 40)
        for text in texts[text_slice]
    ] == texts


@settings(deadline=None)
@given(keys=st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_stable_argsort_matches_builtin_sort(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )
