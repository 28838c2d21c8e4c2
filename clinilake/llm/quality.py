"""Score text quality with a sparse rule ensemble (Friedman and Popescu, 2008).

Each decision path in a forest of shallow trees becomes a rule over the text statistics. A lasso
logistic regression selects a few of these rules, which are compiled into one column expression.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm.corpus import (
    broadcast_if_few_rows,
    identified,
    stage,
    select_texts,
    text_or_empty,
)
from clinilake.llm.text_statistics import STATISTIC_COLUMNS, with_statistics
from clinilake.llm.trees import (
    bounded_sample,
    double_literal,
    fit_forest,
    iter_decision_paths,
)
from clinilake.operators.frames import collect_aggregates


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus weighted SQL predicates.

    The fields are plain values, so a model can be serialized with ``dataclasses.asdict``.
    """

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        terms = [
            f"if({rule}, {double_literal(weight)}, 0D)"
            for rule, weight in self.rules.items()
        ]
        return 1 / (
            1 + F.exp(-F.expr(" + ".join([double_literal(self.intercept), *terms])))
        )


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    num_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 1e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_examples`` documents with a ``quality`` label of 0 or 1.

    A higher ``penalty`` yields fewer rules. Other label values and null IDs are skipped. Labels are
    deduplicated, and a document with both labels counts toward both classes. If either class is
    missing, the model has no rules and scores every text with the smoothed fraction of good
    examples, which is 0.5 when there are no examples.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    distinct_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    ).distinct()
    matched_labels = distinct_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast_if_few_rows(
        stage(bounded_sample(matched_labels, max_examples))
    )
    labelled_docs = with_statistics(
        select_texts(documents).join(sampled_labels, "doc_id")
    )
    examples = stage(bounded_sample(labelled_docs, max_examples)).coalesce(1)

    counts = collect_aggregates(
        examples, good=F.count_if(F.col("label") == 1), all=F.count("*")
    )
    n_good = counts["good"]
    n_bad = counts["all"] - counts["good"]
    forest = (
        fit_forest(examples, STATISTIC_COLUMNS, num_trees, max_depth, seed)
        if n_good and n_bad
        else []
    )
    rules = sorted({path for tree in forest for path in iter_decision_paths(tree)})
    if not rules:
        return RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})
    return _fit_rule_weights(
        examples,
        [" AND ".join(condition.sql() for condition in rule) for rule in rules],
        penalty,
    )


def _fit_rule_weights(
    examples: DataFrame, rules: list[str], penalty: float
) -> RuleEnsemble:
    """Fit the lasso, merging examples with the same label and rule matches into a weighted row."""
    rule_matches = F.expr(f"array({', '.join(rules)})").alias("met")
    pattern_counts = (
        examples.groupBy("label", rule_matches)
        .count()
        .sortWithinPartitions("label", "met")
    )
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        weightCol="count",
        maxIter=60,
    )
    features = array_to_vector(F.col("met").cast("array<double>"))
    model = lasso.fit(pattern_counts.withColumn("features", features))
    rule_weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in rule_weights if weight}
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the statistics, ``score`` (0 to 1) and ``kept`` per row.

    The score depends only on the text, and ``kept`` is true when it is at least ``threshold``. Null
    texts are scored as empty strings, and long texts are never truncated. Null and duplicate IDs
    are passed through. Empty input returns no rows, and other columns are ignored.
    """
    scored = with_statistics(identified(documents)).withColumn("score", model.score())
    return scored.withColumn("kept", F.col("score") >= threshold)


def filter_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, in a single scan with no shuffle.

    Rows are returned unchanged: null texts stay null, duplicate rows are kept or dropped together,
    and other columns may have any name. Empty input returns no rows.
    """
    # Name the fields by position, since Arrow cannot return a struct with duplicate field names.
    fields = [f"_{position}" for position in range(len(documents.columns))]
    renamed = documents.select("*", text_or_empty()).toDF(*fields, "text")
    rows = renamed.select(F.struct(*fields).alias("row"), "text")
    filtered = with_statistics(rows).filter(model.score() >= threshold)
    return filtered.select("row.*").toDF(*documents.columns)
