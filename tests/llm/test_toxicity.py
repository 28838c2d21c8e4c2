"""Test toxicity model training and scoring. The insults are made-up nonsense words."""

import dataclasses
import json
import random
import shutil

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinilake import llm
from clinilake.llm import queries
from clinilake.llm.corpus import in_fold
from clinilake.llm.pu_learning import PuRisk, SparseMatrix, fit_linear, sigmoid
from clinilake.llm.stems import stem_features
from tests.llm.support import read_documents, make_documents_df, prose
from tests.support.comparing import assert_same_rows, to_tuples

MODEL = llm.ToxicityModel(-3.0, {"grok": 2.0, "üb$": 4.0})


def random_insult(rng: random.Random) -> str:
    suffix = "".join(rng.choices("abcdefgh", k=4))
    return rng.choice(["grok", "Snarf", "blÖrg"]) + suffix


def generate_posts(first_id: int, count: int) -> list[tuple]:
    """Generate posts, adding insults to every fifth one. Exact word forms rarely repeat."""
    rng, rows = random.Random(first_id), []
    for doc_id in range(first_id, first_id + count):
        insults = [
            random_insult(rng) for _ in range(0 if doc_id % 5 else rng.randint(2, 4))
        ]
        rows.append((doc_id, " ".join([prose(doc_id, rng.randint(5, 150)), *insults])))
    return rows


def test_pu_risk_matches_supervised_risk():
    rng = np.random.default_rng(0)
    toxic_margins = rng.normal(1, 2, 200)
    benign_margins = rng.normal(-1, 2, 800)
    risk = PuRisk(np.arange(1200) < 200, prior=0.2)
    supervised_risk = (
        sigmoid(-toxic_margins).sum() + sigmoid(benign_margins).sum()
    ) / 1000
    assert risk.value(
        np.concatenate([toxic_margins, toxic_margins, benign_margins])
    ) == pytest.approx(supervised_risk)


def test_gradient_matches_finite_differences_and_reverses_for_negative_risk():
    risk = PuRisk(np.arange(10) < 3, prior=0.3)
    perturbations = 1e-6 * np.eye(10)
    margins = np.linspace(-1, 1, 10)
    overfit_margins = np.where(np.arange(10) < 3, 3.0, -3.0)
    risk_deltas = [
        risk.value(margins + step) - risk.value(margins) for step in perturbations
    ]
    assert risk.slopes(margins) == pytest.approx(np.array(risk_deltas) / 1e-6, abs=1e-6)
    positive_risk, negative_risk = risk.parts(overfit_margins)
    assert negative_risk < 0 and risk.value(overfit_margins) == positive_risk
    assert risk.parts(overfit_margins - risk.slopes(overfit_margins))[1] > negative_risk


def test_negative_class_risk_stays_near_zero_when_model_can_memorize_positives():
    indices = np.arange(50)
    features = SparseMatrix(indices, indices, np.ones(50), (550, 50))
    is_positive = np.arange(550) < 50
    intercept, weights = fit_linear(
        features, is_positive, prior=0.3, penalty=0, steps=500
    )
    assert (
        PuRisk(is_positive, 0.3).parts(features.times(weights) + intercept)[1] > -0.02
    )


def test_stem_features_count_prefix_matches():
    texts = pa.array(["Grok, grokked; GROKS agrok gro", "", "ÜB über üb"])
    features = stem_features(texts, ["grok", "üb$", "grok$", "none"])
    entries = zip(
        features.rows.tolist(), features.columns.tolist(), features.values.tolist()
    )
    assert list(entries) == [
        (0, 0, 2.0),
        (0, 2, 1.0),
        (2, 1, pytest.approx(np.log2(3))),
    ]


def test_generalizes_from_few_positives_to_unlabelled_posts_and_unseen_word_forms(
    spark,
):
    confirmed_df = make_documents_df(
        spark, [(doc_id, None) for doc_id in [*range(0, 2000, 35), 0, None, -1]]
    )
    training_config = llm.PuTraining(max_confirmed=50, max_unlabelled=1500)
    fitted_model = llm.fit_toxicity(
        make_documents_df(spark, generate_posts(0, 2000)),
        confirmed_df,
        0.2,
        training_config,
    )
    model = llm.ToxicityModel(
        **json.loads(json.dumps(dataclasses.asdict(fitted_model)))
    )
    scored_df = llm.score_toxicity(
        make_documents_df(spark, generate_posts(0, 2000) + generate_posts(5000, 1000)),
        model,
    )
    is_correct = (F.col("toxic") == (F.col("doc_id") % 5 == 0)).cast("int")
    accuracy_df = scored_df.groupBy(
        F.col("doc_id") % 5 == 0, F.col("doc_id") < 5000
    ).agg(F.avg(is_correct))
    assert min(accuracy for *_, accuracy in accuracy_df.collect()) >= 0.97

    reordered_df = make_documents_df(spark, generate_posts(0, 2000)[::-1], partitions=7)
    assert (
        llm.fit_toxicity(reordered_df, confirmed_df, 0.2, training_config)
        == fitted_model
    )


def test_heavily_duplicated_toxic_text_does_not_displace_other_stems(spark):
    repeated_text = " ".join(f"own{n}word" for n in range(400))
    duplicates = [(10_000 + n, f"{repeated_text} {n}") for n in range(500)]
    toxic_rows = generate_posts(0, 1000)[::5] + duplicates
    documents_df = make_documents_df(spark, generate_posts(0, 1000) + duplicates)
    confirmed_df = make_documents_df(spark, toxic_rows[::2])
    model = llm.fit_toxicity(
        documents_df,
        confirmed_df,
        len(toxic_rows) / 1500,
        llm.PuTraining(max_stems=100),
    )
    flagged_df = (
        llm.score_toxicity(documents_df, model).filter("toxic").select("doc_id")
    )
    assert len(set(to_tuples(flagged_df)) ^ {row[:1] for row in toxic_rows}) < 10


def test_holdout_recall_and_precision_meet_thresholds(spark, data_dir):
    source = str(data_dir / "sf0.1")
    holdout_df = queries.toxicity_scores(spark, source).filter("held_out")
    labelled_df = holdout_df.join(queries.read_table(spark, source, "labels"), "doc_id")
    confusion = {
        row[:2]: row[2]
        for row in to_tuples(labelled_df.groupBy("toxic", "predicted").count())
    }
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion.get((1, 0), 0))
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion.get((0, 1), 0))


def test_holdout_labels_do_not_leak_into_training(spark, sample, tmp_path):
    shutil.copy(f"{sample}/documents.parquet", tmp_path)
    flipped_label = F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = queries.read_table(spark, sample, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        *(queries.toxicity_scores(spark, str(path)) for path in (tmp_path, sample))
    )


def test_scores_every_corpus_row(spark, corpus):
    scores = queries.toxicity_scores(spark, corpus).collect()
    assert_same_rows(
        [row[:1] for row in scores], [row[:1] for row in read_documents(corpus)]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_insult_at_end_of_long_text_gets_full_weight(spark):
    long_text = prose(1, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "üb"),
        (3, "üb"),
        (3, "üb"),
        (4, f"{long_text} üb"),
    ]
    documents_df = make_documents_df(spark, rows).withColumn("score", F.lit("own"))
    low_score, high_score = (float(sigmoid(np.array(margin))) for margin in (-3.0, 1.0))
    expected = [
        (doc_id, high_score, True) if text else (doc_id, low_score, False)
        for doc_id, text in rows
    ]
    assert_same_rows(llm.score_toxicity(documents_df, MODEL), expected)
    assert_same_rows(
        llm.filter_toxic(documents_df, MODEL), [(1, None, "own"), (2, "", "own")]
    )


def test_flags_nothing_without_confirmed_positives(spark):
    documents_df = make_documents_df(spark, generate_posts(0, 20))
    model = llm.fit_toxicity(documents_df, make_documents_df(spark, []), prior=0.9)
    assert llm.filter_toxic(documents_df, model).count() == 20
    with pytest.raises(ValueError, match="prior"):
        llm.fit_toxicity(documents_df, documents_df, prior=1)
