"""Constraint checks, audits and duplicate detection."""

from clinilake.quality.audits import (
    appointment_audit,
    calendar_audit,
    duplicate_payments,
    prescription_audit_sample,
    price_outliers,
)
from clinilake.quality.cleaning import clean_warehouse
from clinilake.quality.constraints import (
    check_foreign_keys,
    check_not_null,
    check_primary_keys,
)
from clinilake.quality.identity import (
    duplicate_patient_pairs,
    merge_duplicate_patients,
    patient_identity_clusters,
)
from clinilake.quality.profile import table_scan

__all__ = [
    "appointment_audit",
    "calendar_audit",
    "check_foreign_keys",
    "check_not_null",
    "check_primary_keys",
    "clean_warehouse",
    "duplicate_patient_pairs",
    "duplicate_payments",
    "merge_duplicate_patients",
    "patient_identity_clusters",
    "prescription_audit_sample",
    "price_outliers",
    "table_scan",
]
