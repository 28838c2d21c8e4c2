"""Classify bookings by their free-text status.

Only the no-show check is case-insensitive, and no check trims whitespace.
``quality.appointment_audit`` counts the bookings that these rules miss.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values as the booking system writes them.
ATTENDED = "Atendido"
NO_SHOW = "AUSENTE"
CANCELLED = "Cancelado"

OUTCOME_COUNTS = ("appointments", "attended", "no_shows", "cancelled")


def is_attended() -> Column:
    return F.col("status") == ATTENDED


def is_no_show() -> Column:
    return F.upper("status") == NO_SHOW


def is_cancelled() -> Column:
    return F.col("status") == CANCELLED


def is_not_cancelled() -> Column:
    """Match bookings that are not cancelled, including those with a null status."""
    return ~F.col("status").eqNullSafe(CANCELLED)


def is_attended_or_no_show() -> Column:
    """Match attended and no-show bookings, which form the denominator of the no-show rate."""
    return is_attended() | is_no_show()


def outcome() -> Column:
    return (
        F.when(is_attended(), "attended")
        .when(is_no_show(), "no_show")
        .when(is_cancelled(), "cancelled")
        .otherwise("other")
    )


def outcome_counts(*names: str) -> list[Column]:
    """Return aggregates for the named ``OUTCOME_COUNTS``, defaulting to all four."""
    counts = {
        "appointments": F.count("*"),
        "attended": F.count_if(is_attended()),
        "no_shows": F.count_if(is_no_show()),
        "cancelled": F.count_if(is_cancelled()),
    }
    return [counts[name].alias(name) for name in names or OUTCOME_COUNTS]


def no_show_rate() -> Column:
    """Return ``no_shows / (attended + no_shows)``, or null if both are zero."""
    return F.try_divide("no_shows", F.col("attended") + F.col("no_shows"))
