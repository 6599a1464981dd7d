"""Column expressions shared by the models: calendar parts, minute differences, safe ratios and path keys.

All are built-in Spark expressions, so they stay inside whole-stage code generation, and none depends on the
session time zone: timestamps are wall-clock values without a zone.
"""

from fareway.functions.time import (
    calendar_date,
    day_name,
    is_weekend,
    minutes_crossed,
    ntz_literal,
    part,
    year_month,
)
from fareway.functions.ratios import safe_ratio

__all__ = [
    "calendar_date",
    "day_name",
    "is_weekend",
    "minutes_crossed",
    "ntz_literal",
    "part",
    "safe_ratio",
    "year_month",
]
