"""Detail listings and breakdowns for tracing standard report metrics to their source rows."""

from clinilake.drilldowns.activity import (
    booking_totals,
    bookings_by_status,
    busiest_practices,
    doctors_by_specialty,
    facility_attendance_rates,
    facility_bookings_per_patient,
    facility_cancellation_reasons,
    facility_demand_and_doctors,
    facility_monthly_bookings,
    facility_monthly_cancellations,
    facility_share_of_bookings,
    facility_specialty_bookings,
    practice_monthly_demand,
    practice_months,
    practice_outcomes,
    practice_workload,
    staff_directory,
    status_spellings,
    statuses_in_use,
)
from clinilake.drilldowns.listings import (
    all_bookings,
    booking_dates,
    booking_facilities,
    booking_specialties,
    booking_wait_bands,
    booking_waits,
    cancelled_bookings,
    claimable_bookings,
    covered_patients,
    missed_bookings,
    payment_months,
    payment_register,
    payments_in_date_order,
    prescribing_bookings,
    prescription_dates,
    prescription_payment_dates,
    prescription_payments,
    specialty_items,
)
from clinilake.drilldowns.money import (
    claims_by_patient,
    cost_by_month,
    cost_by_prescription,
    medication_mean_prices,
    medication_mean_spend_ytd,
    medication_price_counts,
    medication_spend_ytd,
    price_gap_by_prescription,
    recovery_by_prescription,
)

__all__ = [
    "all_bookings",
    "booking_dates",
    "booking_facilities",
    "booking_specialties",
    "booking_totals",
    "booking_wait_bands",
    "booking_waits",
    "bookings_by_status",
    "busiest_practices",
    "cancelled_bookings",
    "claimable_bookings",
    "claims_by_patient",
    "cost_by_month",
    "cost_by_prescription",
    "covered_patients",
    "doctors_by_specialty",
    "facility_attendance_rates",
    "facility_bookings_per_patient",
    "facility_cancellation_reasons",
    "facility_demand_and_doctors",
    "facility_monthly_bookings",
    "facility_monthly_cancellations",
    "facility_share_of_bookings",
    "facility_specialty_bookings",
    "medication_mean_prices",
    "medication_mean_spend_ytd",
    "medication_price_counts",
    "medication_spend_ytd",
    "missed_bookings",
    "payment_months",
    "payment_register",
    "payments_in_date_order",
    "practice_monthly_demand",
    "practice_months",
    "practice_outcomes",
    "practice_workload",
    "prescribing_bookings",
    "prescription_dates",
    "prescription_payment_dates",
    "prescription_payments",
    "price_gap_by_prescription",
    "recovery_by_prescription",
    "specialty_items",
    "staff_directory",
    "status_spellings",
    "statuses_in_use",
]
