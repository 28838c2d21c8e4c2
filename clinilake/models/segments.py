"""Patient segmentation by booking behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.status import outcome_counts
from clinilake.sources.parallel import run_concurrently
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse

_COUNT_FEATURES = ("attended", "no_shows", "cancelled", "prescriptions")
_NUM_RESTARTS = 3


def patient_segments(
    spark: SparkSession, source: Source, *, segments: int = 6
) -> DataFrame:
    """Cluster patients with k-means on their four log-transformed count features.

    There are far fewer distinct count combinations than patients, so k-means is fitted on the
    combinations, weighted by patient count. The lowest-cost model of a few seeded restarts is used.
    """
    patients_df = materialize(
        Warehouse(spark, source)["appointment"]
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            *outcome_counts("attended", "no_shows", "cancelled"),
            F.count_distinct("prescription_id").alias("prescriptions"),
        )
    )
    profiles_df = materialize(patients_df.groupBy(*_COUNT_FEATURES).count())
    num_clusters = min(segments, profiles_df.count())
    if num_clusters < 2:
        return patients_df.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(
        F.array(*[F.log1p(name) for name in _COUNT_FEATURES])
    )
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
    )
    train_df = profiles_df.withColumn("features", feature_vector)
    models = run_concurrently(
        spark,
        range(_NUM_RESTARTS),
        lambda seed: estimator.fit(train_df, {estimator.seed: seed}),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        patients_df.withColumn("features", feature_vector)
    ).drop("features")
