"""Predict the delay between a prescription and its first reimbursement."""

import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.models.features import with_features
from clinilake.operators.frames import collect_aggregates
from clinilake.plans.prescriptions import (
    dated_prescriptions,
    first_payments,
    aggregate_per_prescription,
)
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse


def _paid_prescriptions(wh: Warehouse, reference_date: datetime.date) -> DataFrame:
    """Return each paid prescription's ``delay_days`` with the features known at claim time."""
    item_stats_df = aggregate_per_prescription(
        wh["prescription_item"],
        log_items=F.log(F.count("*")),
        log_cost=F.log(F.sum("price")),
    )
    appointments_df = wh["appointment"].filter(F.col("facility_id").isNotNull())
    first_facility_df = aggregate_per_prescription(
        appointments_df, facility_id=F.min_by("facility_id", "appointment_id")
    )
    return (
        dated_prescriptions(wh)
        .join(first_payments(wh), "prescription_id")
        .select(
            "prescription_id",
            F.datediff("first_paid_on", "prescribed_on").alias("delay_days"),
            (F.datediff("prescribed_on", F.lit(reference_date)) / 365).alias("years"),
        )
        .filter(F.col("delay_days") >= 0)
        .join(item_stats_df, "prescription_id", "left")
        .join(first_facility_df, "prescription_id", "left")
    )


def payment_delay_prediction(
    spark: SparkSession,
    source: Source,
    *,
    predict_from: datetime.date = datetime.date(2024, 1, 1)
) -> DataFrame:
    """Predict the days to first payment for prescriptions dated on or after ``predict_from``.

    Earlier prescriptions train a ridge regression of the log delay on facility, cost, line item
    count and a time trend. The log transform targets the median delay, which is robust to a few
    very slow claims. Predictions are clipped between zero and the longest delay seen in training.
    """
    is_training = F.col("years") < 0
    paid_df = materialize(_paid_prescriptions(Warehouse(spark, source), predict_from))
    max_delay = collect_aggregates(
        paid_df.filter(is_training), days=F.max("delay_days")
    )["days"]
    paid_df = with_features(
        paid_df, numbers=["log_cost", "log_items", "years"], labels=["facility_id"]
    )
    if max_delay:
        train_df = paid_df.filter(is_training).withColumn(
            "label", F.log1p("delay_days")
        )
        estimator = LinearRegression(
            regParam=0.005, solver="l-bfgs", tol=1e-4, maxIter=50
        )
        predictions_df = estimator.fit(train_df).transform(paid_df)
    else:
        predictions_df = paid_df.withColumn("prediction", F.lit(0.0))
    predicted_days = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(max_delay)
    )
    return predictions_df.filter(~is_training).select(
        "prescription_id", "delay_days", predicted_days.alias("predicted_days")
    )
