"""Test token counting, encoding and decoding against the ``tokenizers`` library."""

import hashlib
import itertools
import json
import random
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinilake import llm
from clinilake.llm import queries
from clinilake.llm.arrays import flatten_binary
from clinilake.llm.backtracking import BacktrackingEncoder
from clinilake.llm.bpe import Codec
from clinilake.llm.token_counts import TokenCounter
from clinilake.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    read_documents,
    make_documents_df,
    edge_case_documents,
    prose,
)
from tests.support.comparing import assert_same_rows

BYTES = queries.COUNTING_TOKENIZER
WORDS = queries.ENCODING_TOKENIZER
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'sl1.!<|>ΣİéǅЖ漢😀́\x00",
    *[
        "  ",
        "   ",
        "'ll",
        "'S",
        "the",
        "The ",
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
        "</w>",
        "2024",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60).map(
    "".join
)
many_examples = settings(max_examples=300, deadline=None, derandomize=True)


@cache
def loaded(kind, name: str):
    return kind(Path(tokenizer_path(name)).read_text("utf-8"))


def reference_encode(name: str, text: str | None) -> list[int]:
    return (
        loaded(Tokenizer.from_str, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def reference_decode(name: str, ids: list[int]) -> str:
    return loaded(Tokenizer.from_str, name).decode(ids, skip_special_tokens=False)


def test_token_counts_match_reference(spark, corpus):
    token_counts = [
        (doc_id, text or "", len(reference_encode(BYTES, text)))
        for doc_id, text in read_documents(corpus)
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in token_counts
    ]
    assert_same_rows(queries.document_token_counts(spark, corpus), expected)


def test_encoding_digests_match_reference(spark, corpus):
    def compute_digests(ids):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_decode(WORDS, ids).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_digests(reference_encode(WORDS, text)))
        for doc_id, text in read_documents(corpus)
    ]
    assert_same_rows(queries.encoding_digests(spark, corpus), expected)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@many_examples
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_count_encode_and_decode_match_reference_for_arbitrary_text(name, texts):
    expected = [reference_encode(name, text) for text in texts]
    codec = loaded(Codec, name)
    ids, offsets = flatten_binary(codec.encode(pa.array(texts)), np.int32)
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected
    decoded = codec.decode(ids, offsets).cast(pa.string()).to_pylist()
    assert decoded == [reference_decode(name, row) for row in expected]
    counts = loaded(TokenCounter, name).count_unchunked(pa.array(texts))
    assert counts.tolist() == list(map(len, expected))


def test_chunked_counts_are_exact_for_any_chunk_size_and_overlap():
    rng, multi_chunk_cases = random.Random(0), 0
    for _ in range(500):
        text = "".join(rng.choices(FRAGMENTS, k=120))
        chunk_size = rng.randrange(2, 90)
        overlap = rng.randrange(1, chunk_size)
        counts = list(
            loaded(TokenCounter, BYTES).count_chunks(text, chunk_size, overlap)
        )
        assert sum(counts) == len(reference_encode(BYTES, text))
        multi_chunk_cases += len(counts) > 1
    assert multi_chunk_cases > 450


def test_overlap_expands_for_word_longer_than_chunk(spark):
    text = f"{prose(1, 100)} {'ab' * 2000}{' ' * 900}{prose(2, 300)}"
    (row,) = llm.count_tokens(
        make_documents_df(spark, [(1, text)]), tokenizer_path(BYTES), 200, 32
    ).collect()
    assert row.n_tokens == len(reference_encode(BYTES, text)) and row.n_chunks > 4


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_rank_order_merging(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder("ab", merges)
    for letters in itertools.product("ab", repeat=9):
        parts = list(letters)
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(itertools.pairwise(parts))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert [
            tokens[token_id] for token_id in encoder.encode("".join(letters))
        ] == parts


def test_very_long_word_encoding_matches_reference():
    text = "".join(random.Random(0).choices("aaabe", k=100_000))
    ids, _ = flatten_binary(loaded(Codec, WORDS).encode(pa.array([text])), np.int32)
    assert ids.tolist() == reference_encode(WORDS, text)


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path(BYTES)
    rows = edge_case_documents()
    decoded_df = llm.decode_documents(
        llm.encode_documents(make_documents_df(spark, rows), path), path
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, name):
    rows = [(1, [300, None, -1, 10**6, 127, 301]), (2, None), (3, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    expected = [(1, reference_decode(name, [300, 127, 301])), (2, ""), (3, "")]
    assert_same_rows(llm.decode_documents(encoded_df, tokenizer_path(name)), expected)


def test_unsupported_tokenizer_counts_without_chunking_and_rejects_encoding(
    spark, tmp_path
):
    spec = json.loads(loaded(str, BYTES))
    spec["pre_tokenizer"]["use_regex"] = False
    path = tmp_path / "unsplit.json"
    text = prose(1, 200)
    path.write_text(json.dumps(spec))
    (row,) = llm.count_tokens(
        make_documents_df(spark, [(1, text)]), f"file://{path}", 100, 10
    ).collect()
    assert (row.n_tokens, row.n_chunks) == (
        len(Tokenizer.from_file(str(path)).encode(text)),
        1,
    )
    with pytest.raises(ValueError, match="supported"):
        llm.encode_documents(make_documents_df(spark, []), str(path))
