"""Ratios guarded against zero and negative divisors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` when the denominator is above zero, else NULL.

    Unlike ``try_divide`` this also gives NULL for a negative divisor, and the guard keeps
    ANSI mode from raising on a zero divisor.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d > 0, n / d)
