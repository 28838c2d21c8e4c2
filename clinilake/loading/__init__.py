"""Warehouse loading: type casting, surrogate key assignment, validation, merges and deletes."""

from clinilake.loading.append import validated_append
from clinilake.loading.conform import conform_rejects, conform_table
from clinilake.loading.coverage import covered_visits_as_of, patient_coverage_history
from clinilake.loading.deletes import restricted_deletes
from clinilake.loading.keys import assign_identity, build_calendar
from clinilake.loading.load import load_warehouse
from clinilake.loading.merge import merge_appointments, merge_medication_prices
from clinilake.loading.migration import changes_since_export, import_warehouse
from clinilake.loading.snapshot import import_csv_folder, write_warehouse
from clinilake.loading.summary import refresh_monthly_summary

__all__ = [
    "assign_identity",
    "build_calendar",
    "changes_since_export",
    "conform_rejects",
    "conform_table",
    "covered_visits_as_of",
    "import_csv_folder",
    "import_warehouse",
    "load_warehouse",
    "merge_appointments",
    "merge_medication_prices",
    "patient_coverage_history",
    "refresh_monthly_summary",
    "restricted_deletes",
    "validated_append",
    "write_warehouse",
]
