"""Spark jobs for a clinic network's data warehouse: bookings, prescriptions and reimbursements."""

from clinilake.session import build_session
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
