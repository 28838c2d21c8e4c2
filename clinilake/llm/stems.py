"""Word prefix (stem) features, which let a model generalize across the forms of a word."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinilake.llm.arrays import run_offsets
from clinilake.llm.pu_learning import SparseMatrix
from clinilake.llm.words import LETTERS_AND_DIGITS, Words

STEM_LENGTHS = range(3, 10)

# End-of-word marker that distinguishes a short word from longer words with the same prefix.
WORD_END = "$"


def _extract_stems(words: Words) -> pa.Array:
    """Return every vocabulary word's stems, grouped by stem length; null if a word is too short."""
    lowered = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    terminated = pc.binary_join_element_wise(lowered, WORD_END, "")
    char_counts = pc.utf8_length(terminated)

    def extract_prefixes(length: int) -> pa.Array:
        eligible_words = pc.if_else(
            pc.greater_equal(char_counts, length), terminated, None
        )
        return pc.utf8_slice_codeunits(eligible_words, 0, length)

    return pa.concat_arrays(list(map(extract_prefixes, STEM_LENGTHS)))


def _build_feature_matrix(
    words: Words, columns: pa.Array, num_features: int
) -> SparseMatrix:
    """Build a sparse matrix of log-scaled stem counts, with one row per text.

    ``columns`` holds the column index of each stem from ``_extract_stems``, or null to skip it.
    """
    columns = columns.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS), -1)
    matched_positions = np.flatnonzero((columns.max(axis=0) >= 0)[words.codes])
    cell_keys = (
        words.text_at(matched_positions) << 32
        | columns[:, words.codes[matched_positions]]
    )
    cell_keys = np.sort(cell_keys[cell_keys >= 0])
    offsets = run_offsets(cell_keys)
    rows, columns = np.divmod(cell_keys[offsets[:-1]], 1 << 32)
    return SparseMatrix(
        rows, columns, np.log2(1 + np.diff(offsets)), (len(words.lengths), num_features)
    )


def stem_features(
    texts: pa.Array, known_stems: Sequence[str] | pa.Array
) -> SparseMatrix:
    """Return a feature matrix with one row per text and one column per known stem.

    Each value is ``log2(1 + n)``, where ``n`` is the number of words that start with the stem.
    """
    words = Words.split(texts, LETTERS_AND_DIGITS)
    return _build_feature_matrix(
        words,
        pc.index_in(_extract_stems(words), pa.array(known_stems, pa.string())),
        len(known_stems),
    )


def all_stem_features(texts: pa.Array) -> tuple[pa.Array, SparseMatrix]:
    """Return all distinct stems in the texts and the corresponding ``stem_features`` matrix."""
    words = Words.split(texts, LETTERS_AND_DIGITS)
    stems = _extract_stems(words).dictionary_encode()
    return stems.dictionary, _build_feature_matrix(
        words, stems.indices, len(stems.dictionary)
    )
