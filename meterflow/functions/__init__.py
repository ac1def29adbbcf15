"""Column expressions shared by the operators: trip time features, unit
revenue and the cleaning rules."""

from meterflow.functions.trip_columns import (
    duration_minutes,
    pickup_hour,
    pickup_day_of_week,
    per_unit,
)
from meterflow.functions.rules import CleaningRules, DEFAULT_RULES

__all__ = [
    "duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "per_unit",
    "CleaningRules",
    "DEFAULT_RULES",
]
