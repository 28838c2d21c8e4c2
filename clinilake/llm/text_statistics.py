"""Surface-level text statistics that apply to any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clinilake.llm.arrays import flatten_binary, run_distinct_and_mode_counts, run_sums
from clinilake.llm.tasks import Columns, map_texts
from clinilake.llm.words import Words

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PUNCTUATION
    ),
    "line_break_share": "\n",
}
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3

STATISTIC_COLUMNS = (
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_phrase_share",
    *_BYTE_CLASSES,
)


def with_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``STATISTIC_COLUMNS``, which are all 0 for an empty text."""
    return map_texts(
        df,
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTIC_COLUMNS),
    )


def _byte_shares(texts: pa.Array) -> Columns:
    data, offsets = flatten_binary(texts)
    raw_bytes, shares = data.tobytes(), {}
    for name, class_chars in _BYTE_CLASSES.items():
        mask = raw_bytes.translate(
            bytes(chr(byte) in class_chars for byte in range(256))
        )
        counts = np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )
        shares[name] = counts / np.maximum(np.diff(offsets), 1)
    return shares


def _compute_statistics(texts: pa.Array) -> Columns:
    words = Words.split(texts)
    n_words = np.maximum(words.lengths, 1)
    word_sizes = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    distinct_counts, mode_counts = run_distinct_and_mode_counts(
        words.codes, words.lengths
    )
    repeats_previous = np.diff(words.codes, prepend=-1, append=-1) == 0
    repeats_previous[words.offsets] = False
    n_phrases = words.window_counts(_PHRASE_WORDS)
    phrase_hashes = (
        words.window_hashes(words.window_starts(_PHRASE_WORDS), _PHRASE_WORDS) >> 32
    )
    n_repeated_phrases = (
        n_phrases - run_distinct_and_mode_counts(phrase_hashes, n_phrases)[0]
    )
    return {
        "n_words": words.lengths.astype(float),
        "mean_word_bytes": run_sums(word_sizes, words.offsets) / n_words,
        "short_word_share": run_sums(word_sizes <= _SHORT_WORD_BYTES, words.offsets)
        / n_words,
        "distinct_word_share": distinct_counts / n_words,
        "top_word_share": mode_counts / n_words,
        "stutter_share": run_sums(repeats_previous[:-1], words.offsets) / n_words,
        "repeated_phrase_share": n_repeated_phrases / np.maximum(n_phrases, 1),
        **_byte_shares(texts),
    }
