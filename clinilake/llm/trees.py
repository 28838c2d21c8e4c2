"""Fit MLlib random forests and convert them to plain trees that compile to Spark expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Condition(NamedTuple):
    feature: str
    operator: str
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {self.operator} {double_literal(self.threshold)}"


@dataclass(frozen=True)
class Split:
    """Internal node: rows with ``feature <= threshold`` go to ``low``, the rest to ``high``."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


# A leaf holds the fraction of its training rows with label 1.
Tree = Split | float


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows, chosen and ordered by row hash."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    trees: int,
    depth: int,
    seed: int,
    features_per_split: str = "auto",
) -> list[Tree]:
    """Fit a random forest on numeric ``features`` and a 0/1 ``label``. Both classes must occur."""
    training_df = examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, seed=seed
    )
    classifier.setFeatureSubsetStrategy(features_per_split)
    return [
        _convert_spark_tree(tree._java_obj.rootNode(), features)
        for tree in classifier.fit(training_df).trees
    ]


def _convert_spark_tree(node, features: Sequence[str]) -> Tree:
    if not node.numDescendants():
        return node.impurityStats().prob(1.0)
    split = node.split()
    children = _convert_spark_tree(node.leftChild(), features), _convert_spark_tree(
        node.rightChild(), features
    )
    return Split(features[split.featureIndex()], split.threshold(), *children)


def tree_sql(tree: Tree) -> str:
    """Compile a tree to a SQL expression that returns each row's leaf value."""
    if not isinstance(tree, Split):
        return double_literal(tree)
    predicate = Condition(tree.feature, "<=", tree.threshold).sql()
    return f"if({predicate}, {tree_sql(tree.low)}, {tree_sql(tree.high)})"


def iter_decision_paths(
    tree: Tree, parent_path: tuple[Condition, ...] = ()
) -> Iterator[tuple[Condition, ...]]:
    """Yield the sorted conditions leading to each node, omitting those implied by a later split."""
    if isinstance(tree, Split):
        for operator, child in (("<=", tree.low), (">", tree.high)):
            inherited = [
                condition
                for condition in parent_path
                if condition[:2] != (tree.feature, operator)
            ]
            path = tuple(
                sorted([*inherited, Condition(tree.feature, operator, tree.threshold)])
            )
            yield path
            yield from iter_decision_paths(child, path)
