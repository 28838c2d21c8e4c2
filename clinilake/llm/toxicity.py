"""Score toxicity with a model trained on confirmed toxic texts and unlabelled texts.

Moderation produces confirmed positives but rarely a representative sample of negatives. The model
therefore uses non-negative positive-unlabelled (PU) learning and never assumes a text is non-toxic.

Spark draws both samples, selects the word stems that are overrepresented in the positives, and
converts each sampled text to stem counts. Only these counts are collected for the NumPy fit.
Scoring is a single scan with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.arrays import list_array
from clinilake.llm.corpus import (
    IDENTITY_COLUMNS,
    broadcast_if_few_rows,
    identified,
    stage,
    select_texts,
    text_or_empty,
)
from clinilake.llm.pu_learning import SparseMatrix, fit_linear, sigmoid
from clinilake.llm.stems import all_stem_features, stem_features
from clinilake.llm.tasks import Columns, map_batches, map_texts, text_slices
from clinilake.llm.trees import bounded_sample
from clinilake.operators.frames import collect_aggregates

# Feature selection thresholds: the minimum Poisson log-likelihood ratio of a stem's
# overrepresentation, and the minimum estimated share of its occurrences that are in toxic texts.
_MIN_SURPRISE, _MIN_TOXIC_SHARE = 4.0, 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with margin ``intercept + sum(weight * log2(1 + stem count))`` over its stems.

    The fields are plain values, so a model can be serialized with ``dataclasses.asdict``.
    """

    intercept: float
    weights: dict[str, float]

    def scores(self, texts: pa.Array) -> Columns:
        features = stem_features(texts, list(self.weights))
        margins = features.times(np.array(list(self.weights.values()))) + self.intercept
        return {"score": sigmoid(margins)}


@dataclass(frozen=True)
class PuTraining:
    """Sample size limits and hyperparameters for PU training.

    At most ``max_confirmed`` positive and ``max_unlabelled`` unlabelled rows are sampled. The
    candidates are the ``max_candidates`` stems with the highest document frequency among the
    positives. Each positive text contributes its ``stems_per_text`` most discriminative candidates,
    and the top ``max_stems`` of those become features. ``penalty`` is the regularization strength:
    the number of positive texts a stem must explain per unit of weight.
    """

    max_confirmed: int = 5_000
    max_unlabelled: int = 20_000
    max_candidates: int = 200_000
    stems_per_text: int = 16
    max_stems: int = 2_000
    penalty: float = 0.1
    steps: int = 500


def toxic_share(labels_df: DataFrame) -> float:
    """Return the Laplace-smoothed share of IDs with ``toxic`` = 1 among those labelled 0 or 1.

    This is the class prior if the labelled rows are a representative sample. An ID with both labels
    counts as toxic.
    """
    valid_labels_df = labels_df.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = collect_aggregates(
        doc_labels_df, toxic=F.count_if(F.col("toxic") == 1), all=F.count("*")
    )
    return (counts["toxic"] + 1) / (counts["all"] + 2)


def fit_toxicity(
    documents_df: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    config: PuTraining = PuTraining(),
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` is in ``confirmed_df`` and a sample of all documents.

    ``prior`` is the share of toxic rows in ``documents_df``. Null IDs never match, and each
    distinct text under a duplicate ID counts as one positive. If there are no positives, the model
    has no stem weights and classifies nothing as toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("the class prior must lie strictly between 0 and 1")
    identified_df = identified(documents_df)
    positive_ids_df = (
        identified_df.select("doc_id")
        .distinct()
        .join(confirmed_df.select("doc_id").distinct(), "doc_id")
    )
    sampled_ids_df = broadcast_if_few_rows(
        stage(bounded_sample(positive_ids_df, config.max_confirmed))
    )
    positives_df = _sample_distinct(
        identified_df.join(sampled_ids_df, "doc_id", "left_semi"), config.max_confirmed
    )
    unlabelled_df = _sample_distinct(identified_df, config.max_unlabelled)
    stems = _select_discriminative_stems(positives_df, unlabelled_df, prior, config)
    if not stems:
        return ToxicityModel(-math.log(1 + 1 / prior), {})
    features, is_positive = _build_training_matrix(positives_df, unlabelled_df, stems)
    penalty = config.penalty * prior / np.count_nonzero(is_positive)
    intercept, weights = fit_linear(features, is_positive, prior, penalty, config.steps)
    return ToxicityModel(
        intercept,
        {stem: weight for stem, weight in zip(stems, weights.tolist()) if weight},
    )


def _build_training_matrix(
    positives_df: DataFrame, unlabelled_df: DataFrame, stems: Sequence[str]
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the feature matrix of both samples, sorted by ID, and a mask of the positive rows."""
    examples_df = positives_df.withColumn("is_positive", F.lit(True)).union(
        unlabelled_df.withColumn("is_positive", F.lit(False))
    )
    features_df = map_texts(
        examples_df,
        partial(_extract_feature_lists, stems),
        "stems array<int>, values array<double>",
    )
    table = features_df.toArrow().sort_by(
        [(name, "ascending") for name in features_df.columns[:3]]
    )
    stem_indices = table["stems"].combine_chunks()
    features = SparseMatrix(
        pc.list_parent_indices(stem_indices).to_numpy(),
        stem_indices.flatten().to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        (len(table), len(stems)),
    )
    return features, table["is_positive"].to_numpy()


def _sample_distinct(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, filtering first to avoid a full shuffle."""
    hashed_df = df.withColumn("lot", F.xxhash64(*IDENTITY_COLUMNS))
    sampled_df = stage(
        hashed_df.filter(F.pmod("lot", F.lit(max(df.count(), 1))) < max_rows).distinct()
    )
    max_hash = collect_aggregates(
        sampled_df.select("lot").orderBy("lot").limit(max_rows), lot=F.max("lot")
    )["lot"]
    return sampled_df.filter(F.col("lot") <= F.lit(max_hash)).drop("lot")


def _select_discriminative_stems(
    positives_df: DataFrame, unlabelled_df: DataFrame, prior: float, config: PuTraining
) -> list[str]:
    """Select stems that are significantly overrepresented in positive versus unlabelled texts."""
    schema = "stem string, texts long, amount double"

    def aggregate_stem_totals(texts: DataFrame, stems: pa.Array | None) -> DataFrame:
        partial_totals_df = map_batches(
            texts.select("text"), partial(_compute_stem_totals, stems), schema
        )
        amount = F.round(F.sum("amount"), 6)
        return partial_totals_df.groupBy("stem").agg(
            F.sum("texts").alias("texts"), amount.alias("amount")
        )

    recurring_stems_df = aggregate_stem_totals(positives_df, None).filter(
        F.col("texts") > 1
    )
    candidates_df = stage(
        recurring_stems_df.orderBy(F.desc("texts"), "stem").limit(config.max_candidates)
    )
    candidate_stems = candidates_df.toArrow()["stem"].combine_chunks()
    if not len(candidate_stems) or unlabelled_df.isEmpty():
        return []
    background_df = aggregate_stem_totals(unlabelled_df, candidate_stems).select(
        "stem", F.col("amount").alias("at_large")
    )
    # Floor the expected value: even toxic-only stems occur in the toxic share of unlabelled texts.
    observed = F.col("amount")
    scale = positives_df.count() / unlabelled_df.count()
    expected = F.greatest(scale * F.col("at_large"), prior * observed)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    is_overrepresented = observed > expected * max(1.0, _MIN_TOXIC_SHARE / prior)
    is_discriminative = is_overrepresented & (log_likelihood_ratio > _MIN_SURPRISE)
    discriminative_df = candidates_df.join(background_df, "stem", "left").filter(
        is_discriminative
    )
    rank_table = discriminative_df.select(
        (-log_likelihood_ratio).alias("rank"), "stem"
    ).toArrow()
    ranked_stems = rank_table.sort_by([("rank", "ascending"), ("stem", "ascending")])[
        "stem"
    ]
    return _select_top_stems_per_text(
        positives_df, ranked_stems.combine_chunks(), config
    )


def _select_top_stems_per_text(
    positives_df: DataFrame, ranked_stems: pa.Array, config: PuTraining
) -> list[str]:
    """Select the top stems, capped per text so one heavily duplicated text cannot dominate."""
    text_stems_df = map_texts(
        positives_df, partial(_extract_feature_lists, ranked_stems), "stems array<int>"
    )
    top_ranks_df = text_stems_df.select(
        F.explode(F.slice("stems", 1, config.stems_per_text)).alias("place")
    )
    rank_rows = top_ranks_df.distinct().orderBy("place").take(config.max_stems)
    return [ranked_stems[row.place].as_py() for row in rank_rows]


def _compute_stem_totals(
    stems: pa.Array | None, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the document frequency and feature sum of each of ``stems``, or all stems if None."""
    for batch_slice in text_slices(batch):
        if stems is None:
            vocabulary, features = all_stem_features(batch_slice["text"])
        else:
            vocabulary = stems
            features = stem_features(batch_slice["text"], stems)
        doc_freqs = np.bincount(features.columns, minlength=len(vocabulary))
        feature_sums = features.transposed_times(np.ones(len(batch_slice)))
        present_idx = np.flatnonzero(doc_freqs)
        yield {
            "stem": vocabulary.take(present_idx),
            "texts": doc_freqs[present_idx],
            "amount": feature_sums[present_idx],
        }


def _extract_feature_lists(stems: Sequence[str] | pa.Array, texts: pa.Array) -> Columns:
    features = stem_features(texts, stems)
    offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
    return {
        "stems": list_array(features.columns, offsets),
        "values": list_array(features.values, offsets),
    }


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``toxic`` (``score >= threshold``) for each row.

    The score depends only on the text. Words are case-insensitive runs of letters, digits and
    non-ASCII characters. Texts are never truncated, and non-toxic words never lower the score. Null
    or empty texts get the minimum score. Null and duplicate IDs are passed through. Empty input
    returns no rows, and other columns are ignored.
    """
    scored_df = map_texts(select_texts(documents_df), model.scores, "score double")
    return scored_df.withColumn("toxic", F.col("score") >= threshold)


def filter_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic, in a single scan with no shuffle.

    The remaining rows are unchanged: null texts stay null, duplicate rows are kept or dropped
    together, and other columns may have any name. Empty input returns no rows.
    """
    nested_df = documents_df.select(F.struct("*").alias("row"), text_or_empty())
    scored_df = map_texts(nested_df, model.scores, "score double")
    return scored_df.filter(F.col("score") < threshold).select("row.*")
