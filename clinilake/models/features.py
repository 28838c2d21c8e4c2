"""Fixed-size hashed feature vectors, independent of the number of facilities or specialties."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_HASH_FEATURES = 2**13


def with_features(
    df: DataFrame, numbers: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Add a ``features`` vector from numeric (``numbers``) and categorical (``labels``) columns.

    Feature hashing needs no fitting pass and handles unseen categories. A null numeric value is
    treated as zero and flagged by a separate missing-value indicator.
    """
    input_cols = {f"_{name}": F.col(name).cast("string") for name in labels}
    for name in numbers:
        input_cols[f"_{name}"] = F.col(name).cast("double")
        input_cols[f"_{name}_missing"] = F.when(F.col(name).isNull(), 1.0)
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(df.withColumns(input_cols)).drop(*input_cols)
