"""Per-prescription aggregates.

Appointments, items and payments are related only through ``prescription_id``, and each may have
many rows per prescription. Aggregating them to one row per prescription before joining keeps the
joins one-to-one and avoids fan-out.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.operators.joins import is_auto_broadcast, replicate_hot_rows, with_salt
from clinilake.plans.dimensions import (
    join_parent,
    filter_covered_patients,
    with_date,
    with_doctor_specialty,
)
from clinilake.sources.warehouse import Warehouse

# Default accounting cutoff date; jobs may override it.
AS_OF_DATE = datetime.date(2024, 12, 31)


def filter_has_prescription_id(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("prescription_id").isNotNull())


def aggregate_per_prescription(rows: DataFrame, **measures: Column) -> DataFrame:
    """Group ``rows`` by non-null ``prescription_id`` and compute the given aggregates."""
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return filter_has_prescription_id(rows).groupBy("prescription_id").agg(*agg_exprs)


def prescription_costs(wh: Warehouse) -> DataFrame:
    """Return the ``cost`` of each prescription id that has items; null if no item has a price."""
    return aggregate_per_prescription(wh["prescription_item"], cost=F.sum("price"))


def prescription_medications(wh: Warehouse) -> DataFrame:
    """Return the distinct ``prescription_id`` and ``medication_id`` pairs."""
    return (
        wh["prescription_item"]
        .select("prescription_id", "medication_id")
        .dropna()
        .distinct()
    )


def prescription_patients(wh: Warehouse) -> DataFrame:
    """Return the distinct ``prescription_id`` and ``patient_id`` pairs from bookings."""
    return wh["appointment"].select("prescription_id", "patient_id").dropna().distinct()


def repriced_prescriptions(wh: Warehouse) -> DataFrame:
    """Return ``historical_cost`` and ``current_cost`` of each prescription's known medications."""
    prices = wh.dimension("medication").select("medication_id", "current_price")
    costs = aggregate_per_prescription(
        wh["prescription_item"].join(prices, "medication_id"),
        historical_cost=F.sum("price"),
        current_cost=F.sum("current_price"),
    )
    return costs.join(wh["prescription"], "prescription_id")


def dated_prescriptions(wh: Warehouse, how: str = "inner") -> DataFrame:
    """Return prescriptions with their valid date as ``prescribed_on``."""
    return with_date(wh["prescription"], wh, "date_id", "prescribed_on", how)


def dated_payments(wh: Warehouse, how: str = "inner") -> DataFrame:
    """Return payments with their valid date as ``paid_on``."""
    return with_date(wh["payment"], wh, "date_id", "paid_on", how)


def with_prescribed_date(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Add ``prescribed_on`` to items or payments, dropping rows with no valid prescription date."""
    joined = join_parent(rows, wh, "prescription", wh["prescription"])
    return with_date(joined, wh, "date_id", "prescribed_on")


def dated_items(wh: Warehouse) -> DataFrame:
    """Return the line items of prescriptions that have a valid date."""
    return with_prescribed_date(wh["prescription_item"], wh)


def priced_items(wh: Warehouse) -> DataFrame:
    """Return dated line items with a non-null ``medication_id`` and a positive price."""
    return dated_items(wh).filter(
        F.col("medication_id").isNotNull() & (F.col("price") > 0)
    )


def first_payments(wh: Warehouse) -> DataFrame:
    """Return ``first_paid_on``, the date of each prescription's earliest positive payment."""
    positive_payments = dated_payments(wh).filter(F.col("amount") > 0)
    return aggregate_per_prescription(positive_payments, first_paid_on=F.min("paid_on"))


def with_cost_and_paid(
    prescriptions: DataFrame, wh: Warehouse, payments: DataFrame | None = None
) -> DataFrame:
    """Add ``cost`` and ``paid`` totals, defaulting to zero.

    Pass ``payments`` to restrict which payments are summed; by default all are included.
    """
    paid_totals = aggregate_per_prescription(
        wh["payment"] if payments is None else payments, paid=F.sum("amount")
    )
    return (
        prescriptions.join(prescription_costs(wh), "prescription_id", "left")
        .join(paid_totals, "prescription_id", "left")
        .fillna(0, ["cost", "paid"])
    )


def left_join_payments(prescriptions: DataFrame, wh: Warehouse) -> DataFrame:
    """Left-join stored prescriptions to their payments; unpaid ones get null payment columns.

    Hot prescriptions are replicated once per salt. They are known to have payments, so their
    unmatched replicas are dropped.
    """
    payments = filter_has_prescription_id(wh["payment"])
    if is_auto_broadcast(wh["payment"]) or wh.is_bucketed("payment", "prescription_id"):
        return prescriptions.join(payments, "prescription_id", "left")
    is_hot = wh.is_hot("payment", "prescription_id")
    return (
        replicate_hot_rows(prescriptions, is_hot)
        .join(
            with_salt(payments, is_hot, "payment_id"),
            ["prescription_id", "_salt"],
            "left",
        )
        .filter(~is_hot | F.col("payment_id").isNotNull())
        .drop("_salt")
    )


def prescribing_specialties(wh: Warehouse, how: str = "inner") -> DataFrame:
    """Count bookings per ``prescription_id`` and ``specialty_id``, as ``times``."""
    bookings = with_doctor_specialty(
        filter_has_prescription_id(wh["appointment"]), wh, "specialty_id", how=how
    )
    return bookings.groupBy("prescription_id", "specialty_id").agg(
        F.count("*").alias("times")
    )


def claim_booking_values(wh: Warehouse, column: str) -> DataFrame:
    """Return ``column`` from each claimable prescription's first booking by a covered patient."""
    covered_bookings = filter_covered_patients(wh["appointment"], wh)
    return aggregate_per_prescription(
        covered_bookings, **{column: F.min_by(column, "appointment_id")}
    )
