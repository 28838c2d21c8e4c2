import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinilake import llm
from clinilake.llm import minimizers, queries
from clinilake.llm.arrays import lengths_to_offsets
from tests.llm.brute_force import collapsed_words, periodic_runs
from tests.llm.support import read_documents, make_documents_df, prose, split_words
from tests.support.comparing import assert_same_rows

# Nested repetitions, truncated at arbitrary positions and mixed with noise symbols.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.tuples(inner, st.integers(0, 90), inner).map(
        lambda parts: (parts[0] * 90)[: len(parts[0]) + parts[1]] + parts[2]
    ),
    max_leaves=6,
)


def detect_runs(texts: list[list[int]], min_length: int = 12) -> list[tuple]:
    codes = np.array([symbol for text in texts for symbol in text], np.int32)
    runs = minimizers.find_runs(
        codes, lengths_to_offsets(list(map(len, texts))), min_length
    )
    return list(zip(*(column.tolist() for column in runs)))


def assert_all_runs_found(texts: list[list[int]], min_length: int = 12) -> None:
    expected = [
        (n, *run)
        for n, text in enumerate(texts)
        for run in periodic_runs(text, min_length)
    ]
    assert detect_runs(texts, min_length) == expected


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=400, deadline=None)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=4), st.sampled_from([2, 12, 40]))
def test_runs_match_brute_force(texts, min_length):
    assert_all_runs_found([*texts, texts[0]], min_length)


@pytest.mark.parametrize(
    "text",
    [
        pytest.param(fibonacci_word(3000), id="fibonacci"),
        pytest.param([n.bit_count() % 2 for n in range(5000)], id="thue_morse"),
        pytest.param([0, 1] * 700 + [0] + [0, 1] * 900, id="one_slip_of_phase"),
        pytest.param(([0] * 600 + [1]) * 3 + [0] * 50, id="rare_breaks"),
        pytest.param(
            random.Random(0).choices([0, 1], [30, 1], k=4000), id="mostly_one_word"
        ),
    ],
)
def test_finds_overlapping_runs(text):
    assert_all_runs_found([text])


def test_run_requires_two_full_periods():
    periods = [*range(6, 140), 511, 512, 513, 2047, 2048, 8191, 8192, 40_000]
    squares = [[10**6, *range(period), *range(period)] for period in periods]
    assert detect_runs(squares) == [
        (n, 1, 2 * period, period) for n, period in enumerate(periods)
    ]
    assert detect_runs([square[:-1] for square in squares]) == []


def test_minimizers_are_leftmost_window_minima():
    values = np.random.default_rng(0).integers(0, 20, 203).astype(
        np.uint64
    ) << np.uint64(32)
    expected = {
        start + values[start : start + 16].argmin() for start in range(203 - 15)
    }
    assert minimizers.find_minimizers(values, 16).tolist() == sorted(expected)


def test_seed_count_is_linear_when_most_minimizers_are_equal():
    codes = np.zeros(200_000, np.int32)
    codes[::30_001] = 1
    concatenated = minimizers._ConcatenatedTexts(codes, np.array([0, len(codes)]))
    for width in sorted(concatenated.prints)[1:]:
        assert len(
            minimizers._find_minimizer_pairs(concatenated.prints[width], width)[0]
        ) < 10 * len(codes)


def test_collapses_nested_and_overlapping_runs(spark):
    repeat_unit = "la " * 12 + "hey "
    rows = [
        (1, f"So\t{repeat_unit * 2}done"),
        (2, "a b " * 5 + "a B"),
        (3, "x " * 11),
        (4, "x\n" * 12),
    ]
    assert_same_rows(
        llm.collapse_periodic_runs(make_documents_df(spark, rows)),
        [
            (1, 28, 24, [(1, 12, 1), (1, 26, 13), (14, 12, 1)], "So la hey done"),
            (2, 12, 0, [], "a b " * 5 + "a B"),
            (3, 11, 0, [], " ".join("x" * 11)),
            (4, 12, 11, [(0, 12, 1)], "x"),
        ],
    )


def test_collapsed_corpus_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text in read_documents(corpus):
        words = split_words(text)
        runs = periodic_runs(words)
        kept_words = collapsed_words(words, runs)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(kept_words),
                runs,
                " ".join(kept_words),
            )
        )
    assert_same_rows(
        llm.collapse_periodic_runs(queries.read_table(spark, corpus)), expected
    )


def test_collapses_very_long_run_without_shuffle(spark, tmp_path):
    repeat_unit = prose(1, 300_000)
    make_documents_df(
        spark, [(1, f"{repeat_unit} {repeat_unit} {repeat_unit} end")]
    ).write.parquet(f"{tmp_path}/long")
    result = llm.collapse_periodic_runs(spark.read.parquet(f"{tmp_path}/long"))
    assert_same_rows(
        result, [(1, 900_001, 600_000, [(0, 900_000, 300_000)], f"{repeat_unit} end")]
    )
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
