"""Base views of the appointment table used by most analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.functions.dates import epoch_seconds, is_valid_time
from clinilake.functions.status import is_attended
from clinilake.operators.sequences import Timeline, with_previous
from clinilake.plans.dimensions import with_date, with_doctor_specialty
from clinilake.sources.warehouse import Warehouse


def with_scheduled_date(
    bookings: DataFrame, wh: Warehouse, how: str = "inner"
) -> DataFrame:
    return with_date(bookings, wh, "scheduled_date_id", "scheduled_on", how)


def with_requested_date(
    bookings: DataFrame, wh: Warehouse, how: str = "inner"
) -> DataFrame:
    return with_date(bookings, wh, "requested_date_id", "requested_on", how)


def dated_bookings(wh: Warehouse) -> DataFrame:
    """Return appointments with a valid scheduled date, added as ``scheduled_on``."""
    return with_scheduled_date(wh["appointment"], wh)


def attended_visits(wh: Warehouse) -> DataFrame:
    """Return attended bookings with a valid scheduled date and a non-null ``patient_id``."""
    return dated_bookings(wh).filter(is_attended() & F.col("patient_id").isNotNull())


def doctor_schedule_entries(wh: Warehouse) -> DataFrame:
    """Return bookings with a ``doctor_id`` and a valid scheduled time, as UTC epoch ``second``."""
    timed_bookings = dated_bookings(wh).filter(is_valid_time("scheduled_time"))
    scheduled_epoch = epoch_seconds("scheduled_on", "scheduled_time")
    return with_doctor_specialty(
        timed_bookings.withColumn("second", scheduled_epoch), wh, "doctor_id"
    )


def patient_timeline(wh: Warehouse) -> Timeline:
    """Return a timeline that orders each patient's bookings by scheduled date, then id."""
    is_hot = wh.is_hot("appointment", "patient_id")
    return Timeline.by_day(["patient_id"], "scheduled_on", "appointment_id", is_hot)


def care_transitions(wh: Warehouse, provider_col: str, max_gap_days: int) -> DataFrame:
    """Find consecutive patient visits where ``provider_col`` (doctor_id or specialty_id) changes.

    Returns ``patient_id``, ``source``, ``target`` and ``gap_days`` (at most ``max_gap_days``).
    """
    visits = with_doctor_specialty(attended_visits(wh), wh, provider_col).select(
        "patient_id", "scheduled_on", "appointment_id", provider_col
    )
    transitions = with_previous(visits, patient_timeline(wh), provider_col).select(
        "patient_id",
        F.col(f"previous.{provider_col}").alias("source"),
        F.col(provider_col).alias("target"),
        F.datediff("scheduled_on", "previous.scheduled_on").alias("gap_days"),
    )
    return transitions.filter(
        (F.col("source") != F.col("target")) & (F.col("gap_days") <= max_gap_days)
    )
