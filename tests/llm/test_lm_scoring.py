import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinilake import llm
from clinilake.llm import blocks, queries
from tests.llm.support import (
    read_documents,
    ascii_lower,
    make_documents_df,
    prose,
    split_words,
)
from tests.support.comparing import assert_same_rows

END_OF_TEXT = "end of text"


def brute_force_scores(rows: list[tuple], is_held_out, order: int) -> list[tuple]:
    """Compute reference scores by applying the interpolation formula token by token."""

    def ngrams(text):
        tokens = [END_OF_TEXT, *split_words(ascii_lower(text)), END_OF_TEXT]
        return [
            tuple(tokens[max(0, i + 1 - order) : i + 1]) for i in range(1, len(tokens))
        ]

    train_grams = [
        gram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for gram in ngrams(text)
    ]
    counts = Counter(gram[start:] for gram in train_grams for start in range(len(gram)))
    normalizer = len(train_grams) + 0.5 * (sum(len(gram) == 1 for gram in counts) + 1)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / normalizer
        prior = 3 * max(counts[gram[:-1]], 1) ** 0.7
        return (counts[gram] + prior * probability(gram[1:])) / (
            counts[gram[:-1]] + prior
        )

    def score_document(doc_id, grams):
        n_known = sum(counts[gram[-1:]] > 0 for gram in grams)
        base_score = sum(math.log10(probability(gram[-1:])) for gram in grams)
        score = sum(math.log10(probability(gram)) for gram in grams)
        return (
            doc_id,
            is_held_out(doc_id),
            len(grams),
            n_known,
            len(train_grams),
            base_score,
            score,
        )

    return [score_document(doc_id, ngrams(text)) for doc_id, text in rows]


def test_scores_match_brute_force(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    result = queries.language_model_scores(spark, corpus)
    assert_same_rows(result, brute_force_scores(read_documents(corpus), is_held_out, 3))


@pytest.mark.parametrize("order", [1, 2, 5])
def test_ngram_orders_match_brute_force_across_blocks_and_waves(
    spark, monkeypatch, order
):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BUCKET", 2000)
    rows = [(n, prose(n, n % 70, 5 + n % 3 * 20)) for n in range(300)]
    result = llm.score_language_model(
        make_documents_df(spark, rows),
        F.col("doc_id") % 3 < 2,
        order,
        waves=2,
        block_bytes=3000,
    ).selectExpr(
        "doc_id",
        "NOT trained",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    assert_same_rows(
        result, brute_force_scores(rows, lambda doc_id: doc_id % 3 == 2, order)
    )


def test_bigram_score_matches_hand_calculation(spark):
    # N = 3 and V = 2, so P(a) = 2.5/4.5 and P(end) = 1.5/4.5. A context's prior equals its count.
    smoothing = llm.Smoothing(strength=1, growth=1)
    (row,) = llm.score_language_model(
        make_documents_df(spark, [(1, "a A")]), True, 2, smoothing
    ).collect()
    p_first = (1 + 5 / 9) / 2
    p_second = (1 + 2 * 5 / 9) / 4
    p_end = (1 + 2 / 3) / 4
    assert 10**row.score == pytest.approx(p_first * p_second * p_end)
    assert row.perplexity == pytest.approx((p_first * p_second * p_end) ** (-1 / 3))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    held_out = queries.language_model_scores(spark, sample).filter("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
