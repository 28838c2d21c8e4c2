import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinilake.llm.arrays import factorize_keys
from clinilake.llm.words import LETTERS_AND_DIGITS, NOT_WHITESPACE, Words
from tests.llm.support import ascii_lower


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 5, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_factorize_distinguishes_keys_differing_only_in_low_bits(values):
    keys = np.array(values, np.uint64)
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    assert [array.tolist() for array in factorize_keys(keys)] == [
        first_indices.tolist(),
        inverse.tolist(),
    ]


@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [
        (NOT_WHITESPACE, r"[^\x20\x09-\x0D]+"),
        (LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "punctuation"],
)
@settings(deadline=None)
@given(
    texts=st.lists(st.text() | st.text(st.characters(max_codepoint=0xFF)), min_size=1)
)
def test_word_splitting_matches_regex(word_bytes, pattern, texts):
    words = Words.split(pa.array(["skipped", *texts])[1:], word_bytes)
    actual = words.lists(np.arange(len(words.codes)), words.offsets).cast(
        pa.list_(pa.string())
    )
    assert actual.to_pylist() == [
        re.findall(pattern, ascii_lower(text)) for text in texts
    ]
