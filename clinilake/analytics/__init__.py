"""Analytics for attendance, wait times, patients, doctors, medications and cost recovery."""

from clinilake.analytics.attendance import (
    cancellation_rates,
    no_show_rates,
    no_show_streaks,
    no_shows_by_weekday_hour,
    return_after_no_show,
    rolling_no_show_rate,
)
from clinilake.analytics.demand import appointment_cube, demand_trend
from clinilake.analytics.doctors import (
    adjusted_doctor_no_shows,
    cancelled_slot_refills,
    continuity_of_care,
    doctor_productivity,
    doctor_referral_rank,
    overlapping_bookings,
)
from clinilake.analytics.medications import (
    early_refills,
    frequent_medication_sets,
    medication_abc_classes,
    medication_price_index,
    patient_spend_deciles,
    spend_rollup,
    top_medications_by_specialty,
)
from clinilake.analytics.patients import (
    care_episodes,
    cohort_retention,
    facility_patient_turnover,
    locality_flows,
    specialty_transitions,
    utilization_by_age,
)
from clinilake.analytics.reach import approx_distinct_patients, approx_facility_overlap
from clinilake.analytics.recovery import (
    allocated_recovery_by_specialty,
    approx_delay_quantiles,
    net_cost_recovery,
    receivables_aging,
    recovery_triangle,
    reimbursement_value_lost,
    time_to_payment_curve,
)
from clinilake.analytics.waiting import (
    wait_percentiles,
    waiting_list_backlog,
    waiting_room_delay,
)

__all__ = [
    "adjusted_doctor_no_shows",
    "allocated_recovery_by_specialty",
    "appointment_cube",
    "approx_delay_quantiles",
    "approx_distinct_patients",
    "approx_facility_overlap",
    "cancellation_rates",
    "cancelled_slot_refills",
    "care_episodes",
    "cohort_retention",
    "continuity_of_care",
    "demand_trend",
    "doctor_productivity",
    "doctor_referral_rank",
    "early_refills",
    "facility_patient_turnover",
    "frequent_medication_sets",
    "locality_flows",
    "medication_abc_classes",
    "medication_price_index",
    "net_cost_recovery",
    "no_show_rates",
    "no_show_streaks",
    "no_shows_by_weekday_hour",
    "overlapping_bookings",
    "patient_spend_deciles",
    "receivables_aging",
    "recovery_triangle",
    "reimbursement_value_lost",
    "return_after_no_show",
    "rolling_no_show_rate",
    "specialty_transitions",
    "spend_rollup",
    "time_to_payment_curve",
    "top_medications_by_specialty",
    "utilization_by_age",
    "wait_percentiles",
    "waiting_list_backlog",
    "waiting_room_delay",
]
