"""Prediction and recommendation models, trained and scored on Spark."""

from clinilake.models.demand import demand_forecast
from clinilake.models.no_shows import no_show_risk, overbooking_plan
from clinilake.models.payment_delay import payment_delay_prediction
from clinilake.models.prescribers import unusual_prescribers
from clinilake.models.segments import patient_segments

__all__ = [
    "demand_forecast",
    "no_show_risk",
    "overbooking_plan",
    "patient_segments",
    "payment_delay_prediction",
    "unusual_prescribers",
]
