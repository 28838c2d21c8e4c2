"""Score documents with an n-gram language model trained on the corpus itself.

The model is never pruned or collected on one machine. A distributed aggregation (``Census``) sums
the n-gram counts of all document blocks and sends each block the totals for the n-grams it
contains. Each block then builds a backoff automaton from those totals and scores its texts with it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    factorize_keys,
    run_offsets,
    run_sums,
)
from clinilake.llm.backoff_automaton import (
    MULTI_TOKEN_TAG,
    BackoffAutomaton,
    NGrams,
    Smoothing,
    TokenStream,
)
from clinilake.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Census,
    KeySelector,
    stage_blocks,
    get_num_tasks,
)
from clinilake.llm.corpus import text_or_empty
from clinilake.llm.tasks import Columns, map_cogroups
from clinilake.operators.frames import collect_aggregates

# Most totals fit in a byte. This sentinel means the total is the next value in ``large``.
_COUNT_OVERFLOW_MARKER = 255

_TOTALS_SCHEMA = (
    "block long, bucket long, small binary, large binary, tokens long, vocabulary long"
)
_RESULT_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def score_language_model(
    documents: DataFrame,
    train_on: Column | bool = True,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    waves: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``train_on`` is true, and score all rows.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. Returns one
    row per input row: ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (seen in training),
    ``base_score`` and ``score`` (log10 probabilities under the unigram and the full model),
    ``perplexity`` and ``train_tokens``. Increasing ``waves`` reduces disk usage.

    Null or empty text yields only the end token, and texts are never truncated. Duplicate rows are
    trained on and scored once per occurrence, regardless of id. With no training rows, every token
    is the unknown token, with probability 1. Empty input returns no rows, and other columns are
    ignored.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    is_training = F.lit(train_on).eqNullSafe(True).alias("trained")
    rows = documents.select(F.col("doc_id").cast("long"), is_training, text_or_empty())
    blocks = stage_blocks(rows, True, block_bytes)
    aggregator = Census.sized_for(blocks, max(order - 1, 1), waves)
    totals = aggregator.take(
        blocks,
        partial(_emit_ngram_counts, order),
        ["counts"],
        _sum_counts,
        _TOTALS_SCHEMA,
    )
    corpus_stats = collect_aggregates(
        totals, tokens=F.sum("tokens"), vocabulary=F.sum("vocabulary")
    )
    num_tokens = corpus_stats["tokens"] or 0
    vocab_size = corpus_stats["vocabulary"] or 0

    score_fn = partial(
        _score_block, order, smoothing, num_tokens + 0.5 * (vocab_size + 1)
    )
    block_totals = totals.dropna(subset="block").drop("tokens", "vocabulary")
    return map_cogroups(
        blocks, block_totals, ["block"], score_fn, _RESULT_SCHEMA, get_num_tasks(blocks)
    ).withColumns(
        {
            "perplexity": F.pow(10, -F.col("score") / F.col("n_tokens")),
            "train_tokens": F.lit(num_tokens).cast("long"),
        }
    )


def _emit_ngram_counts(
    order: int, block: Block, is_due: KeySelector
) -> dict[str, np.ndarray]:
    """Return the sorted n-gram fingerprints selected by ``is_due``, with their training counts."""
    stream, tagged_keys = TokenStream(block.words), []
    is_training = np.repeat(
        block.rows["trained"].to_numpy(False), np.diff(stream.offsets)
    )
    for fingerprints in stream.occurrences(order):
        selected = np.flatnonzero(is_due(fingerprints) & (fingerprints > 0))
        tagged_keys.append(fingerprints[selected] | is_training[selected])
    sorted_keys = np.sort(np.concatenate(tagged_keys))
    group_offsets = run_offsets(sorted_keys >> 1)
    counts = np.diff(lengths_to_offsets(sorted_keys & 1)[group_offsets])
    return {
        "prints": sorted_keys[group_offsets[:-1]] >> 1 << 1,
        "counts": counts.astype(np.uint32),
    }


def _sum_counts(reports: pa.Table) -> Iterator[Columns]:
    """Yield each block's totals in input order, then the bucket's token and vocabulary counts."""
    fingerprints, offsets = flatten_binary(reports["prints"], np.uint64)
    first_indices, key_ids = factorize_keys(fingerprints)
    sums = np.bincount(key_ids, flatten_binary(reports["counts"], np.uint32)[0]).astype(
        np.int64
    )
    totals = sums[key_ids]
    is_large = totals >= _COUNT_OVERFLOW_MARKER
    yield {
        "block": reports["block"].to_numpy(),
        "bucket": reports["bucket"].to_numpy(),
        "small": binary_array(
            np.minimum(totals, _COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": binary_array(
            totals[is_large], lengths_to_offsets(run_sums(is_large, offsets))
        ),
    }
    unigram_counts = sums[fingerprints[first_indices] & MULTI_TOKEN_TAG == 0]
    yield {
        "tokens": [unigram_counts.sum()],
        "vocabulary": [np.count_nonzero(unigram_counts)],
    }


def _unpack_corpus_counts(ngrams: NGrams, answers: pa.Table) -> np.ndarray:
    answers = answers.sort_by("bucket")
    totals = flatten_binary(answers["small"])[0].astype(np.int64)
    totals[totals == _COUNT_OVERFLOW_MARKER] = flatten_binary(
        answers["large"], np.int64
    )[0]
    return np.insert(totals[factorize_keys(ngrams.prints[1:])[1]], 0, 0)


def _score_block(
    order: int,
    smoothing: Smoothing,
    token_mass: float,
    stored: pa.Table,
    answers: pa.Table,
) -> Iterator[Columns]:
    block = Block.read(stored["content"][0])
    stream = TokenStream(block.words)
    ngrams = NGrams(stream, order)
    counts = _unpack_corpus_counts(ngrams, answers)
    token_counts = counts[ngrams.levels[0]]
    unigram_probs = (token_counts + 0.5) / token_mass
    automaton = BackoffAutomaton(ngrams, counts, unigram_probs, smoothing)
    yield {
        "doc_id": block.rows["doc_id"],
        "trained": block.rows["trained"],
        "n_tokens": np.diff(stream.offsets),
        "n_known": run_sums((token_counts > 0)[stream.tokens], stream.offsets),
        "base_score": run_sums(np.log10(unigram_probs)[stream.tokens], stream.offsets),
        "score": run_sums(automaton.traverse(stream.tokens), stream.offsets),
    }
