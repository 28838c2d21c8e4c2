"""Structured Streaming jobs that incrementally update output tables and resume after a restart."""

from clinilake.streaming.bookings import (
    stream_cancellation_alerts,
    stream_daily_attendance,
    stream_doctor_sessions,
)
from clinilake.streaming.intake import (
    stream_appointment_state,
    stream_intake_hourly,
    stream_intake_ingest,
)
from clinilake.streaming.payments import (
    stream_payment_matching,
    stream_prescription_balance,
)

__all__ = [
    "stream_appointment_state",
    "stream_cancellation_alerts",
    "stream_daily_attendance",
    "stream_doctor_sessions",
    "stream_intake_hourly",
    "stream_intake_ingest",
    "stream_payment_matching",
    "stream_prescription_balance",
]
