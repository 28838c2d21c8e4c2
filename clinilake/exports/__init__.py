"""Table and file exports for consumers outside the warehouse."""

from clinilake.exports.extracts import facility_extracts
from clinilake.exports.mart import appointment_mart
from clinilake.exports.outbound import export_open_claims, suppressed_activity_export
from clinilake.exports.pseudonyms import pseudonymize_warehouse

__all__ = [
    "appointment_mart",
    "export_open_claims",
    "facility_extracts",
    "pseudonymize_warehouse",
    "suppressed_activity_export",
]
