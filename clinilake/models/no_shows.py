"""No-show probability model and the overbooking plan derived from it."""

import datetime
import uuid
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.dates import epoch_seconds, is_valid_time, utc_timestamp
from clinilake.functions.measures import zero_if_null
from clinilake.functions.status import (
    is_attended_or_no_show,
    is_no_show,
    is_not_cancelled,
)
from clinilake.models.features import with_features
from clinilake.operators.frames import collect_aggregates
from clinilake.operators.hot_keys import is_top_key
from clinilake.operators.joins import NUM_SALTS, is_auto_broadcast, salted_join
from clinilake.plans.bookings import dated_bookings, with_requested_date
from clinilake.plans.dimensions import (
    join_parent,
    with_birth_date,
    with_date,
    with_doctor_specialty,
)
from clinilake.plans.prescriptions import AS_OF_DATE
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.tables import VersionLog
from clinilake.sources.warehouse import Source, Warehouse

# Keys to target-encode, each with its smoothing weight (a pseudo-count of bookings at the base rate).
_HISTORY_WEIGHTS = {"patient_id": 8, "doctor_id": 40}

_NUMERIC_FEATURES = ["log_wait", *[f"{key}_habit" for key in _HISTORY_WEIGHTS]]
_CATEGORICAL_FEATURES = [
    "facility_id",
    "specialty_id",
    "has_coverage",
    "weekday",
    "hour",
    "age_decade",
]

# Small row groups let later scans use all cores without a shuffle, even from one large file.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 2 * 1024 * 1024}

_SESSION_KEYS = ["doctor_id", "facility_id", "session_date"]


def _build_booking_features(
    bookings_df: DataFrame, wh: Warehouse, *extra_cols: str
) -> DataFrame:
    """Build features for dated bookings from data known at booking time, to avoid target leakage.

    Bookings are projected to compact columns before the patient join, the only one that shuffles them.
    """
    bookings_df = with_requested_date(bookings_df, wh, "left")
    bookings_df = with_doctor_specialty(
        bookings_df, wh, "doctor_id", "specialty_id", how="left"
    )
    id_cols = ["appointment_id", *_HISTORY_WEIGHTS, "facility_id", "specialty_id"]
    starts_at = utc_timestamp(epoch_seconds("scheduled_on", "scheduled_time"))
    projected_df = bookings_df.select(
        *id_cols,
        "scheduled_on",
        *extra_cols,
        F.when(is_valid_time("scheduled_time"), F.hour(starts_at)).alias("hour"),
        F.datediff("scheduled_on", "requested_on").alias("wait"),
    )
    birth_dates_df = with_birth_date(wh["patient"], wh, "left")
    patients_df = birth_dates_df.select("patient_id", "born_on", "has_coverage")
    derived_cols = {
        "weekday": F.weekday("scheduled_on"),
        "age_decade": F.floor((F.year("scheduled_on") - F.year("born_on")) / 10),
        "log_wait": F.when(F.col("wait") >= 0, F.log1p("wait")),
    }
    enriched_df = join_parent(projected_df, wh, "patient", patients_df, "left")
    return enriched_df.withColumns(derived_cols).drop("born_on", "wait")


def _build_labeled_bookings(wh: Warehouse) -> DataFrame:
    labeled_df = (
        dated_bookings(wh)
        .filter(is_attended_or_no_show())
        .withColumn("no_show", is_no_show())
    )
    return _build_booking_features(labeled_df, wh, "no_show")


@dataclass
class NoShowModel:
    """Logistic regression on booking features and patient and doctor no-show history.

    The histories are DataFrames because they grow with the warehouse. If the training set is
    empty, no classifier is fitted and every booking is scored as ``base_rate``.
    """

    base_rate: float
    histories: dict[str, DataFrame]
    classifier: LogisticRegressionModel | None = None

    @classmethod
    def train(cls, outcomes_df: DataFrame) -> "NoShowModel":
        labeled_df = outcomes_df.withColumn("label", F.col("no_show").cast("int"))
        train_df = materialize(
            labeled_df.drop("no_show", "scheduled_on"), _SPLITTABLE_WRITE_OPTIONS
        )
        base_rate = collect_aggregates(train_df, rate=F.avg("label"))["rate"]
        history_aggs = [F.count("*").alias("bookings"), F.sum("label").alias("missed")]
        histories = {
            key: materialize(train_df.groupBy(key).agg(*history_aggs))
            for key in _HISTORY_WEIGHTS
        }
        if base_rate is None:
            return cls(0.5, histories)
        model = cls(base_rate, histories)
        estimator = LogisticRegression(regParam=0.005, tol=1e-3, maxIter=50)
        # The estimator evaluates its input more than once; materialize it to avoid repeating the join shuffles.
        encoded_df = model._with_habits(train_df, in_history=True)
        staged_df = materialize(
            encoded_df.select("label", *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES),
            _SPLITTABLE_WRITE_OPTIONS,
        )
        model.classifier = estimator.fit(
            with_features(staged_df, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)
        )
        return model

    def score(self, bookings_df: DataFrame) -> DataFrame:
        """Add ``risk``, the no-show probability. Missing and unseen values are treated as average."""
        if self.classifier is None:
            return bookings_df.withColumn("risk", F.lit(self.base_rate))
        encoded_df = self._with_habits(bookings_df, in_history=False)
        scored_df = self.classifier.transform(
            with_features(encoded_df, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)
        )
        return scored_df.select(
            *bookings_df.columns, vector_to_array("probability")[1].alias("risk")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new version; ``load`` returns the previous version until this one is committed."""
        model_id = uuid.uuid4().hex
        for key, history_df in self.histories.items():
            history_df.write.parquet(f"{folder}/{model_id}/{key}")
        if self.classifier:
            self.classifier.save(f"{folder}/{model_id}/classifier")
        version_log = VersionLog(spark, f"{folder}/_versions")
        is_trained = self.classifier is not None
        version_log.add(
            version_log.latest() + 1,
            {"name": model_id, "base_rate": self.base_rate, "trained": is_trained},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NoShowModel":
        version_log = VersionLog(spark, f"{folder}/_versions")
        metadata = version_log.get(version_log.latest())
        if not metadata:
            raise FileNotFoundError(f"no finished model in {folder}")
        path = f"{folder}/{metadata['name']}"
        return cls(
            metadata["base_rate"],
            {key: spark.read.parquet(f"{path}/{key}") for key in _HISTORY_WEIGHTS},
            (
                LogisticRegressionModel.load(f"{path}/classifier")
                if metadata["trained"]
                else None
            ),
        )

    def _with_history(self, bookings_df: DataFrame, key: str) -> DataFrame:
        history_df = self.histories[key]
        if is_auto_broadcast(history_df):
            return bookings_df.join(history_df, key, "left")
        is_hot = is_top_key(
            history_df.filter(F.col("bookings") > NUM_SALTS), key, "bookings"
        )
        return salted_join(
            bookings_df, history_df, key, is_hot, "appointment_id", "left"
        )

    def _with_habits(self, bookings_df: DataFrame, in_history: bool) -> DataFrame:
        # Leave-one-out encoding: exclude a training row from its own history to avoid label leakage.
        own_count, own_label = (1, F.col("label")) if in_history else (0, 0)
        other_count = F.col("bookings") - own_count
        excess_no_shows = F.col("missed") - own_label - other_count * self.base_rate
        for key, prior_weight in _HISTORY_WEIGHTS.items():
            bookings_df = (
                self._with_history(bookings_df, key)
                .withColumn(
                    f"{key}_habit",
                    zero_if_null(excess_no_shows / (other_count + prior_weight)),
                )
                .drop("bookings", "missed")
            )
        return bookings_df


def no_show_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    score_from: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Train on the bookings before ``score_from``, save the model, and score the remaining ones.

    The model is saved to ``output/no_show_model`` and reloaded for scoring. Returns each attended
    or no-show booking in the holdout period with its ``no_show`` label and predicted ``risk``.
    """
    outcomes_df = _build_labeled_bookings(Warehouse(spark, source))
    model_folder = f"{resolve_output_folder(spark, output)}/no_show_model"
    NoShowModel.train(outcomes_df.filter(F.col("scheduled_on") < score_from)).save(
        spark, model_folder
    )
    holdout_df = outcomes_df.filter(F.col("scheduled_on") >= score_from)
    return (
        NoShowModel.load(spark, model_folder)
        .score(holdout_df)
        .select("appointment_id", "no_show", "risk")
    )


def overbooking_plan(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime.date = AS_OF_DATE,
    overflow_risk: float = 0.1,
    stated_capacities: bool = False,
) -> DataFrame:
    """Compute how many extra bookings each session after ``as_of`` can accept.

    A session is a doctor's day at one facility. Its ``capacity`` is its current booking count or,
    with ``stated_capacities``, its lowest value in ``session_capacity``. ``extra_bookings`` is the
    largest number that keeps the probability of attendance exceeding capacity within
    ``overflow_risk``. Extra patients are assumed to have the same no-show rate as booked ones.
    """
    wh = Warehouse(spark, source)
    model = NoShowModel.train(
        _build_labeled_bookings(wh).filter(F.col("scheduled_on") <= as_of)
    )
    upcoming_df = dated_bookings(wh).filter(
        (F.col("scheduled_on") > as_of) & is_not_cancelled()
    )
    features_df = _build_booking_features(upcoming_df, wh).filter(
        F.col("doctor_id").isNotNull()
    )
    capacities_df = _declared_capacities(wh) if stated_capacities else None
    return plan_sessions(model.score(features_df), overflow_risk, capacities_df)


def _declared_capacities(wh: Warehouse) -> DataFrame:
    capacities_df = with_date(wh["session_capacity"], wh, "date_id", "session_date")
    return (
        capacities_df.filter("capacity >= 0")
        .groupBy(*_SESSION_KEYS)
        .agg(F.min("capacity").alias("stated"))
    )


def _max_bookings(
    capacity: Column, no_show_rate: Column, overflow_risk: float
) -> Column:
    """Return the largest booking count with P(attendance > ``capacity``) <= ``overflow_risk``.

    The count is found by bitwise binary search. The binomial tail uses the Camp-Paulson
    approximation, which has constant cost and remains accurate for small sessions.
    """
    z = NormalDist().inv_cdf(1 - overflow_risk)

    def is_within_risk(surplus: Column) -> Column:
        a, b = 1 / (9 * surplus), 1 / (9 * (capacity + 1))
        cube_root = F.cbrt(
            (capacity + 1) * no_show_rate / (surplus * (1 - no_show_rate))
        )
        return (1 - b) * cube_root - (1 - a) >= z * F.sqrt(b * cube_root**2 + a)

    def add_if_within_risk(surplus: Column, step: Column) -> Column:
        return F.when(is_within_risk(surplus + step), surplus + step).otherwise(surplus)

    steps = F.lit([2.0**power for power in reversed(range(53))])
    return capacity + F.aggregate(steps, F.lit(0.0), add_if_within_risk).cast("bigint")


def plan_sessions(
    scored_df: DataFrame, overflow_risk: float, capacities_df: DataFrame | None = None
) -> DataFrame:
    """Compute each session's overbooking allowance from the ``risk`` of its bookings.

    Every booking is assigned the session's mean risk, which can only overestimate the overflow
    probability. If expected attendance is zero there is no limit, and ``extra_bookings`` is null.
    """
    if not 0 < overflow_risk < 0.5:
        raise ValueError("overflow_risk must lie between 0 and 0.5")
    sessions_df = (
        scored_df.withColumnRenamed("scheduled_on", "session_date")
        .groupBy(*_SESSION_KEYS)
        .agg(F.count("*").alias("booked"), F.sum("risk").alias("expected_no_shows"))
    )
    capacity = booked = F.col("booked")
    if capacities_df is not None:
        sessions_df = sessions_df.join(capacities_df, _SESSION_KEYS, "left")
        capacity = F.nvl("stated", booked)
    no_show_rate = F.col("expected_no_shows") / booked
    extra_bookings = F.greatest(
        _max_bookings(capacity, no_show_rate, overflow_risk) - booked, F.lit(0)
    )
    return (
        sessions_df.withColumn(
            "extra_bookings", F.when(no_show_rate < 1, extra_bookings)
        )
        .withColumn(
            "expected_visits",
            (booked + zero_if_null("extra_bookings")) * (1 - no_show_rate),
        )
        .withColumn("capacity", capacity)
        .drop("stated")
    )
