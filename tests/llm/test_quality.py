import dataclasses
import json
import math
import operator

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from clinilake import llm
from clinilake.llm import queries
from clinilake.llm.text_statistics import STATISTIC_COLUMNS, with_statistics
from clinilake.llm.trees import Split, fit_forest, iter_decision_paths, tree_sql
from tests.llm.support import read_documents, make_documents_df, split_words
from tests.support.comparing import assert_same_rows


def test_statistics_match_hand_computed_values(spark):
    rows = [(1, "go go"), (2, "Go go go go\n#42, stop"), (3, "")]
    statistics = with_statistics(make_documents_df(spark, rows, partitions=1))
    stats_by_id = {row.doc_id: row for row in statistics.collect()}
    assert stats_by_id[3][1:] == (0.0,) * len(STATISTIC_COLUMNS)
    assert stats_by_id[2].asDict() == pytest.approx(
        {
            "doc_id": 2,
            "n_words": 6,
            "mean_word_bytes": 16 / 6,
            "short_word_share": 4 / 6,
            "distinct_word_share": 3 / 6,
            "top_word_share": 4 / 6,
            "stutter_share": 3 / 6,
            "repeated_phrase_share": 1 / 4,
            "upper_share": 1 / 21,
            "digit_share": 2 / 21,
            "punctuation_share": 1 / 21,
            "symbol_share": 1 / 21,
            "line_break_share": 1 / 21,
        }
    )


def test_each_node_yields_rule_without_redundant_conditions():
    tree = Split("a", 5, Split("a", 2, 0.0, 1.0), Split("b", 1, 0.0, 1.0))
    assert [
        " AND ".join(condition.sql() for condition in rule)
        for rule in iter_decision_paths(tree)
    ] == [
        "a <= 5.0D",
        "a <= 2.0D",
        "a <= 5.0D AND a > 2.0D",
        "a > 5.0D",
        "a > 5.0D AND b <= 1.0D",
        "a > 5.0D AND b > 1.0D",
    ]


def test_compiled_trees_match_fitted_forest_probabilities(spark, monkeypatch):
    models = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(classifier, train_df):
        models.append(original_fit(classifier, train_df))
        return models[-1]

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    points = spark.range(500).selectExpr(
        "sin(id) a", "cos(id * id) b", "double(a > tan(b)) label"
    )
    trees = fit_forest(points, ["a", "b"], trees=6, depth=5, seed=0)
    compiled = F.expr(f"({' + '.join(map(tree_sql, trees))}) / 6").alias("compiled")
    features = array_to_vector(F.array("a", "b")).alias("features")
    predictions = models[0].transform(points.select(compiled, features))
    assert all(
        row.compiled == pytest.approx(row.probability[1])
        for row in predictions.collect()
    )


def matches_rule(rule: str, row) -> bool:
    conditions = (condition.split() for condition in rule.split(" AND "))
    operators = {"<=": operator.le, ">": operator.gt}
    return all(
        operators[op](row[feature], float(threshold.rstrip("D")))
        for feature, op, threshold in conditions
    )


def test_small_serialized_rule_set_predicts_held_out_labels(spark, sample):
    documents = queries.read_table(spark, sample)
    labels = queries.read_table(spark, sample, "labels")
    train_labels = queries.read_training_labels(spark, sample)
    fitted = llm.fit_quality_rules(documents, train_labels)
    assert 0 < len(fitted.rules) < 60
    model = llm.RuleEnsemble(**json.loads(json.dumps(dataclasses.asdict(fitted))))
    scored_rows = (
        llm.score_quality(documents, model)
        .join(labels.subtract(train_labels), "doc_id")
        .collect()
    )
    for quality, min_recall in ((0, 0.85), (1, 0.97)):
        is_correct = [
            row.kept == quality for row in scored_rows if row.quality == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
    for row in scored_rows:
        logit = model.intercept + sum(
            weight for rule, weight in model.rules.items() if matches_rule(rule, row)
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_scores_all_edge_case_rows(spark, request, name):
    corpus_dir = request.getfixturevalue(name)
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows], [row[:1] for row in read_documents(corpus_dir)]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2)}) <= 1


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0), (3, 0)], 0.25)]
)
def test_empty_or_single_class_labels_give_smoothed_prior_of_capped_sample(
    spark, labels, score
):
    documents = make_documents_df(spark, [(1, "a"), (2, None), (3, "b c")])
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    model = llm.fit_quality_rules(documents, labels_df, max_examples=2)
    assert_same_rows(
        llm.score_quality(documents, model).select("score"), [(score,)] * 3
    )


def test_filter_preserves_schema_and_values_without_shuffle(spark, odd_corpus):
    documents = queries.read_table(spark, odd_corpus).selectExpr(
        "*",
        "-1 AS n_words",
        "timestamp'2024-03-10 03:30:00' AS `seen at`",
        "timestamp_ntz'2024-03-10 02:30:00' AS written",
        "map('a', array(1.50, null)) AS prices",
        "named_struct('day', date'2024-02-29', 'mark', x'00ff') AS `page.info`",
    )
    model = llm.RuleEnsemble(1.0, {"n_words > 60D": -2.0})
    filtered_df = llm.filter_quality(documents, model)
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert filtered_df.dtypes == documents.dtypes
    expected = [row for row in documents.collect() if len(split_words(row.text)) <= 60]
    assert sorted(filtered_df.collect(), key=repr) == sorted(expected, key=repr)
    assert (
        llm.score_quality(documents, model).filter("kept").count()
        == len(expected)
        == 16
    )
