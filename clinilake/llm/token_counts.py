"""Compute exact token counts in bounded memory, regardless of document length.

Documents longer than the chunk size are encoded in overlapping chunks with offsets. Adjacent chunks
are spliced at a shared pre-token boundary, far enough from the end of the first chunk to be
unaffected by its truncation. The pre-tokenizer regex has no lookbehind and merges never cross
pre-tokens, so from that boundary on the second chunk yields the same tokens as the full text. If
the chunks share no such boundary, the overlap is doubled until they do.

Shorter documents need no splicing. They are split into pieces, and each distinct piece is encoded
only once with the same tokenizer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from clinilake.llm.arrays import split_by_weight, run_offsets, run_sums
from clinilake.llm.corpus import select_texts
from clinilake.llm.tasks import Columns, map_texts
from clinilake.llm.tokenizer_files import PieceCache, TokenizerFile, broadcast_tokenizer

CHUNK_CHARS = 65_536

# Maximum lookahead of the pre-tokenizer regex past a pre-token: the length of the contraction 'll.
_LOOKAHEAD = 3


def count_tokens(
    documents_df: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each row.

    ``tokenizer_path`` points to a tokenizer file. No BOS or EOS token is added, and a special
    token's string within a text counts as that token. Only byte-level tokenizers use chunking;
    others have no provably safe splice boundary and are counted exactly without it.

    Null or empty texts have zero tokens. Null and duplicate IDs are passed through. Empty input
    returns no rows, and other columns are ignored.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    tokenizer_broadcast = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)
    count_batch = partial(
        _count_batch_tokens, tokenizer_broadcast, chunk_chars, overlap_chars
    )
    return map_texts(
        select_texts(documents_df),
        count_batch,
        "n_bytes long, n_tokens long, n_chunks long",
    )


@dataclass(frozen=True)
class _Chunk:
    """A chunk's pre-token start offsets and end offset, with the cumulative token count at each."""

    boundaries: np.ndarray
    tokens_before: np.ndarray

    @property
    def end(self) -> int:
        return self.boundaries[-1]

    def tokens_between(self, start: int, end: int) -> int:
        start_count, end_count = self.tokens_before[
            np.searchsorted(self.boundaries, [start, end])
        ]
        return end_count - start_count


class TokenCounter:
    """Token counter for a single tokenizer, built once per worker and reused across tasks."""

    def __init__(self, content: str):
        self.file = TokenizerFile(content)
        self._tokenizer = self.file.load()
        self._margin = _LOOKAHEAD + max(map(len, self.file.special_ids), default=0)
        self._memo = PieceCache()

    def count_unchunked(self, texts: pa.Array) -> np.ndarray:
        pieces = self.file.pieces(texts)
        counts = np.array(
            self._memo.apply(self._count_pieces, pieces.entries), np.int64
        )
        return run_sums(counts[pieces.codes], pieces.offsets)

    def count_chunks(self, text: str, size: int, overlap: int) -> Iterator[int]:
        """Yield the number of tokens that each chunk contributes to the text's total."""
        left = self._encode(text, 0, size)
        splice_offset = 0
        start = left.end - overlap
        while left.end < len(text):
            right = self._encode(text, start, left.end + size - overlap)
            is_stable = (left.boundaries > splice_offset) & (
                left.boundaries <= left.end - self._margin
            )
            common_boundaries = np.intersect1d(
                left.boundaries[is_stable], right.boundaries, assume_unique=True
            )
            if len(common_boundaries):
                yield left.tokens_between(splice_offset, common_boundaries[-1])
                left = right
                splice_offset = common_boundaries[-1]
                start = right.end - overlap
            else:
                left = self._encode(text, splice_offset, start + 2 * (left.end - start))
        yield left.tokens_between(splice_offset, left.end)

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        tokens_before = run_offsets(np.array(encoding.word_ids))
        offsets = encoding.offsets
        boundaries = [
            start + offsets[token_idx][0] for token_idx in tokens_before[:-1].tolist()
        ]
        return _Chunk(np.array([*boundaries, min(end, len(text))]), tokens_before)

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        counts = []
        for start, end in pairwise(
            split_by_weight(np.array(list(map(len, pieces))), CHUNK_CHARS)
        ):
            encoding = self._tokenizer.encode(
                pieces[start:end], is_pretokenized=True, add_special_tokens=False
            )
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=end - start
            ).tolist()
        return counts


@lru_cache(maxsize=1)
def _get_token_counter(content: str) -> TokenCounter:
    return TokenCounter(content)


def _count_batch_tokens(
    shared: Broadcast, size: int, overlap: int, texts: pa.Array
) -> Columns:
    counter = _get_token_counter(shared.value)
    needs_chunking = (
        pc.utf8_length(texts).to_numpy() > size
    ) & counter.file.is_memoryless
    n_tokens = np.zeros(len(texts), np.int64)
    n_chunks = np.ones(len(texts), np.int64)
    n_tokens[~needs_chunking] = counter.count_unchunked(texts.filter(~needs_chunking))
    for row_idx in np.flatnonzero(needs_chunking):
        chunk_counts = list(counter.count_chunks(texts[row_idx].as_py(), size, overlap))
        n_tokens[row_idx], n_chunks[row_idx] = sum(chunk_counts), len(chunk_counts)
    return {
        "n_bytes": pc.binary_length(texts),
        "n_tokens": n_tokens,
        "n_chunks": n_chunks,
    }
