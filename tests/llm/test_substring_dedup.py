import random

import pytest

from clinilake import llm
from clinilake.llm import blocks, substring_dedup
from tests.llm.support import make_documents_df, prose, split_words
from tests.support.comparing import assert_same_rows


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def iter_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows):
        for _, ngram in iter_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in iter_ngrams(words)
            if first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduped_text))
    return result


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    rows = [
        (1, "a b c d e"),
        (2, "x a b c\ty  c d e"),
        (3, "a b"),
        (4, "c d A b c"),
        (5, "p q r p q r"),
        (6, "xa b c d"),
    ]
    assert_same_rows(
        llm.remove_repeated_passages(
            make_documents_df(spark, rows, partitions=1), window=3
        ),
        [
            (1, 5, 0, [], "a b c d e"),
            (2, 8, 6, [(1, 4), (5, 8)], "x y"),
            (3, 2, 0, [], "a b"),
            (4, 5, 0, [], "c d A b c"),
            (5, 6, 0, [], "p q r p q r"),
            (6, 4, 3, [(1, 4)], "xa"),
        ],
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (5, 6), (13, 2)])
def test_overlapping_repeats_match_brute_force_across_blocks_and_waves(
    spark, monkeypatch, window, vocabulary
):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BUCKET", 1000)
    rng = random.Random(window)
    rows = [(rng.randrange(400), prose(n, n % 50, vocabulary)) for n in range(300)]
    rows += [(rng.randrange(400), text[30:]) for _, text in rows[:100]]
    result = llm.remove_repeated_passages(
        make_documents_df(spark, rows), window, waves=2, block_bytes=2000
    )
    assert_same_rows(result.drop("removed"), brute_force_dedup(rows, window))


def test_finds_all_passages_when_input_exceeds_automaton_size_limit(spark):
    rows = [(n, prose(n % 25, 8000, 10**6)) for n in range(50)]
    assert sum(len(text) for _, text in rows[:25]) > substring_dedup.MAX_AUTOMATON_BYTES
    result = llm.remove_repeated_passages(make_documents_df(spark, rows, partitions=1))
    assert_same_rows(
        result.select("doc_id", "n_removed"), [(n, n // 25 * 8000) for n in range(50)]
    )
