"""Load JSON tokenizer files for the ``tokenizers`` library and find safe split points in texts."""

import json
import os
from collections.abc import Callable, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clinilake.llm.arrays import binary_array, flatten_binary
from clinilake.llm.words import Words
from clinilake.sources.files import HadoopPath

MAX_FILE_BYTES = 64 * 1024 * 1024

# Cache limits: the number of pieces, and the maximum size of a cached piece.
MEMO_PIECES, MEMO_PIECE_BYTES = 500_000, 48

# Steps that are unaffected by splitting the text before a space followed by a visible character.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_BYTE_LEVEL_ONLY = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{folder.rstrip('/')}/{filename}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a local file or URI, so executors do not need their own copy."""
    content = (
        HadoopPath(spark, path).read_text()
        if "://" in path
        else Path(path).read_text("utf-8")
    )
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(content)


def _get_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _steps_match(steps: Sequence[dict], *expected_steps: dict) -> bool:
    pairs = zip(steps, expected_steps)
    return len(steps) == len(expected_steps) and all(
        step | expected == step for step, expected in pairs
    )


class TokenizerFile:
    """A parsed tokenizer file and its pre-tokenization properties."""

    def __init__(self, content: str):
        self.spec = json.loads(content)
        added_tokens = self.spec["added_tokens"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        normalizers = _get_steps(self.spec["normalizer"], "normalizers")
        pre_tokenizers = _get_steps(self.spec["pre_tokenizer"], "pretokenizers")
        token_flags = ("single_word", "lstrip", "rstrip", "normalized")
        has_plain_tokens = not any(
            " " in token["content"] or any(map(token.get, token_flags))
            for token in added_tokens
        )

        # True if pre-tokenization after any boundary is independent of the preceding text.
        self.is_memoryless = (
            has_plain_tokens
            and not normalizers
            and _steps_match(pre_tokenizers, _BYTE_LEVEL_SPLIT)
        )
        self.splits_at_spaces = self.is_memoryless or (
            has_plain_tokens
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and _steps_match(pre_tokenizers, _WORD_SPLIT, _BYTE_LEVEL_ONLY)
        )

    def load(self, **overrides: object) -> Tokenizer:
        """Build a ``Tokenizer`` with truncation, padding and BOS/EOS insertion disabled."""
        disabled_settings = {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        return Tokenizer.from_str(json.dumps(self.spec | disabled_settings | overrides))

    def pieces(self, texts: pa.Array) -> Words:
        """Split texts losslessly into pieces that encode identically in any context.

        Texts are split before each space, unless the next byte could start whitespace or a special
        token. If the tokenizer is not known to split at spaces, each text is a single piece.
        """
        data, offsets = flatten_binary(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self.splits_at_spaces:
            is_visible = np.arange(256) > ord(" ")
            is_visible[
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(token.encode()[0] for token in self.special_ids),
                ]
            ] = False
            space_positions = np.flatnonzero(data[:-1] == ord(" "))
            is_split_point[space_positions] = is_visible[data[space_positions + 1]]
            is_split_point[offsets - 1] = False
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return Words.of(
            binary_array(data, split_points), np.searchsorted(split_points, offsets)
        )


class PieceCache:
    """Bounded cache of a function's results for short pieces.

    When full, it evicts the newer half of its entries, since frequent pieces tend to appear first.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, object] = {}

    def apply(
        self, compute: Callable[[list[str]], Sequence], pieces: list[bytes]
    ) -> list:
        if len(self._known) > MEMO_PIECES:
            self._known = dict(islice(self._known.items(), MEMO_PIECES // 2))
        results = list(map(self._known.get, pieces))
        cache_misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            cache_misses, compute([pieces[i].decode() for i in cache_misses])
        ):
            results[i] = result
            if len(pieces[i]) <= MEMO_PIECE_BYTES:
                self._known[pieces[i]] = result
        return results
