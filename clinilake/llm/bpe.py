"""Encode texts to token ids and decode them, matching the output of the ``tokenizers`` library.

The library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
Merges are applied by the backtracking encoder, and decoding uses an offset table. Neither
operation requires a shuffle.
"""

import re
import struct
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.arrays import (
    split_by_weight,
    flatten_binary,
    list_array,
    lengths_to_offsets,
)
from clinilake.llm.backtracking import BacktrackingEncoder
from clinilake.llm.corpus import select_texts
from clinilake.llm.tasks import Columns, map_batches, map_texts
from clinilake.llm.tokenizer_files import PieceCache, TokenizerFile, broadcast_tokenizer

OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "string"}
TOKENS_PER_SLICE = 1_000_000

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Added to the code point of a word's last character to make it a distinct end-of-word symbol.
_WORD_END_OFFSET = 0x200


def encode_documents(
    documents: DataFrame, tokenizer_path: str, outputs: Sequence[str] = ("token_ids",)
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and the requested ``outputs``.

    ``tokenizer_path`` points to a byte-level BPE file, with or without an end-of-word suffix. The
    available outputs are ``token_ids``, ``packed_ids`` (little-endian 32-bit integers) and
    ``decoded`` (the ids decoded back to text). No BOS or EOS token is added, and a special token's
    string within a text is encoded as that token.

    Null or empty texts have no tokens, and long texts are never truncated. Null and duplicate
    document ids are passed through. Empty input returns no rows, and other columns are ignored.
    """
    schema = ", ".join(
        ["n_tokens long", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    # Each task gets its own copy of the cache, which is freed when the task ends.
    encode = partial(
        _encode, _share(documents, tokenizer_path), PieceCache(), "decoded" in outputs
    )
    return map_texts(select_texts(documents), encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    Special tokens are kept. Null and out-of-vocabulary ids are skipped, a null list decodes to an
    empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ids = F.coalesce(F.array_compact("token_ids"), F.array()).alias("token_ids")
    df = encoded.select(F.col("doc_id").cast("long"), ids)
    return map_batches(
        df,
        partial(_decode_batch, _share(df, tokenizer_path)),
        "doc_id long, text string",
    )


class Codec:
    """Encoder and decoder for one tokenizer, built once per worker and reused across tasks."""

    def __init__(self, content: str):
        self._file = _validate_tokenizer(TokenizerFile(content))
        model = self._file.spec.pop("model")
        special_ids = self._file.special_ids
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        splitter = self._file.load(model=empty_model, added_tokens=[])
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        special_patterns = map(re.escape, sorted(special_ids, key=len, reverse=True))
        self._around_specials = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

        self._suffix = model["end_of_word_suffix"] or ""
        ids = {
            self._as_letters(token): token_id
            for token, token_id in model["vocab"].items()
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            (token for token in ids if len(token) == 1),
            ((left, self._as_letters(right)) for left, right in merges),
        )
        self._packed_ids = [
            struct.pack("<I", ids[token]) for token in self._encoder.tokens
        ]

        # An Arrow array serves as an offset table into a single buffer of token bytes. Without a
        # decoder, tokens are output as they appear in the vocabulary, separated by spaces.
        self._is_spaced = self._file.spec["decoder"] is None
        id_to_bytes = {
            i: self._spell(token) for token, i in (model["vocab"] | special_ids).items()
        }
        self._table = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array, memo: PieceCache | None = None) -> pa.Array:
        """Return each text's token ids as a packed binary value."""
        pieces = self._file.pieces(texts)
        distinct_encodings = (memo or PieceCache()).apply(
            self._encode_pieces, pieces.entries
        )
        encoded = pa.array(distinct_encodings, pa.large_binary()).take(pieces.codes)
        return _concatenate(encoded, pieces.offsets, b"")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids, delimited by ``offsets``, to text."""
        tokens = self._table.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._table)))
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if self._is_spaced:
            return _concatenate(tokens, offsets, b" ")
        texts = _concatenate(tokens, offsets, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _as_letters(self, token: str) -> str:
        stem = token.removesuffix(self._suffix)
        return token if stem in (token, "") else _mark_word_end(stem)

    def _spell(self, token: str) -> bytes:
        if self._is_spaced or not set(token) <= _CHAR_TO_BYTE.keys():
            return token.encode()
        return bytes(map(_CHAR_TO_BYTE.get, token))

    def _encode_word(self, word: str) -> bytes:
        symbols = _mark_word_end(word) if self._suffix else word
        return b"".join(
            map(self._packed_ids.__getitem__, self._encoder.encode(symbols))
        )

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        # Cache per word, since pieces that differ only in case or punctuation share words.
        encode_word = cache(self._encode_word)
        special_ids = self._file.special_ids
        encoded = []
        for piece in pieces:
            packed = []
            for part in self._around_specials(piece):
                if part in special_ids:
                    packed.append(struct.pack("<I", special_ids[part]))
                else:
                    packed += [
                        encode_word(word)
                        for word, _ in self._split(self._normalize(part))
                    ]
            encoded.append(b"".join(packed))
        return encoded


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)


def _concatenate(values: pa.Array, offsets: np.ndarray, separator: bytes) -> pa.Array:
    return pc.binary_join(
        list_array(values, offsets), pa.scalar(separator, pa.large_binary())
    )


def _validate_tokenizer(file: TokenizerFile) -> TokenizerFile:
    model = file.spec["model"]
    decoder = file.spec["decoder"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if not (
        file.splits_at_spaces
        and model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            char + suffix in model["vocab"]
            for char in _CHAR_TO_BYTE
            for suffix in suffixes
        )
        and (decoder is None or decoder["type"] == "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return file


def _share(df: DataFrame, tokenizer_path: str) -> Broadcast:
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    _validate_tokenizer(TokenizerFile(tokenizer_broadcast.value))
    return tokenizer_broadcast


@lru_cache(maxsize=1)
def _get_codec(content: str) -> Codec:
    return Codec(content)


def _encode(
    shared: Broadcast, memo: PieceCache, round_trip: bool, texts: pa.Array
) -> Columns:
    codec = _get_codec(shared.value)
    packed = codec.encode(texts, memo)
    ids, offsets = flatten_binary(packed, np.dtype("<i4"))
    return {
        "n_tokens": np.diff(offsets),
        "token_ids": list_array(ids, offsets),
        "packed_ids": packed,
        "decoded": codec.decode(ids, offsets) if round_trip else None,
    }


def _decode_batch(shared: Broadcast, batch: pa.RecordBatch) -> Iterator[Columns]:
    lengths = pc.list_value_length(batch["token_ids"]).to_numpy()
    for start, end in pairwise(split_by_weight(lengths, TOKENS_PER_SLICE)):
        ids = batch["token_ids"][start:end].flatten().to_numpy()
        text = _get_codec(shared.value).decode(
            ids, lengths_to_offsets(lengths[start:end])
        )
        yield {"doc_id": batch["doc_id"][start:end], "text": text}
