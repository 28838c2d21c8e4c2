"""Vectorized word tokenization, dictionary-encoded to avoid Python loops over every word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clinilake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_binary,
    list_array,
    mix64,
    concat_ranges,
)

# Lookup tables of the UTF-8 bytes that belong to words. Both include all non-ASCII characters.
NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))


@dataclass
class Words:
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE, fold_case: bool = True
    ) -> "Words":
        """Split texts into maximal runs of ``word_bytes``. ``fold_case`` lowercases only A-Z."""
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        data, text_offsets = flatten_binary(
            pc.ascii_lower(padded_texts) if fold_case else padded_texts
        )
        is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        words_and_separators = binary_array(data, np.append(word_boundaries, len(data)))
        words = words_and_separators.take(np.arange(0, len(word_boundaries), 2))
        return cls.of(words, np.searchsorted(word_boundaries[::2], text_offsets))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def entries(self) -> list[bytes]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def entry_hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.entries), np.uint64)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.lengths - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every n-gram of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` words at each start, deterministic across tasks."""
        word_hashes = self.entry_hashes[self.codes]
        rolling_hashes = np.full(max(len(word_hashes) - width + 1, 0), width, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
        return mix64(rolling_hashes[starts])

    def lists(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the words at ``positions``, grouped into lists by ``offsets``."""
        return list_array(self.vocabulary.take(self.codes[positions]), offsets)

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Like ``lists``, but join the words of each list with a single space."""
        return pc.binary_join(
            self.lists(positions, offsets), pa.scalar(b" ", pa.large_binary())
        )
