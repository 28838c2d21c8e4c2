"""The thirteen standard reports, the job that publishes them, and their reconciliation."""

from clinilake.reports.appointments import (
    attendance_by_facility,
    attendance_by_wait,
    cancellations_by_month,
    cancellations_by_reason,
    covered_appointments,
    monthly_demand,
    no_shows_by_specialty,
    specialty_workload,
)
from clinilake.reports.publishing import publish_reports
from clinilake.reports.reconciliation import spend_reconciliation
from clinilake.reports.spending import (
    covered_patient_spend,
    monthly_cost_recovery,
    prescribing_by_specialty,
    reimbursement_delay,
    specialty_spend_ytd,
)

__all__ = [
    "attendance_by_facility",
    "attendance_by_wait",
    "cancellations_by_month",
    "cancellations_by_reason",
    "covered_appointments",
    "covered_patient_spend",
    "monthly_cost_recovery",
    "monthly_demand",
    "no_shows_by_specialty",
    "prescribing_by_specialty",
    "publish_reports",
    "reimbursement_delay",
    "specialty_spend_ytd",
    "specialty_workload",
    "spend_reconciliation",
]
