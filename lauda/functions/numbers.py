"""Ratios and rounding for reports.

Reports use half-even rounding. Each ratio is computed with a single division of whole numbers
before rounding, so that floating-point error cannot shift an exact half in either direction.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total``, or 0 where that is undefined."""
    return F.coalesce(F.try_divide(part, total), F.lit(0.0))


def percentage(part: Column, total: Column, decimals: int) -> Column:
    """Return ``100 * part / total`` rounded to ``decimals``, or null where that is undefined."""
    return F.bround(F.try_divide(part * 100.0, total), decimals)


def round_to_long(value: Column | str) -> Column:
    """Round to the nearest integer and cast to bigint."""
    return F.bround(value).cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return F.call_function("div", dividend, F.lit(divisor))


def as_fraction(value: float) -> Fraction:
    """Convert a setting such as 0.7 to a fraction, so that comparisons at the boundary are exact."""
    return Fraction(value).limit_denominator(10**9)


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null when there are no rows."""
    return F.coalesce(F.sum(values), F.lit(0))


def lookup_value(key: Column, mapping: Mapping[Any, Any], data_type: str) -> Column:
    """Look up a key in a small literal mapping, such as one value per class."""
    result = F.lit(None)
    for map_key, value in mapping.items():
        result = F.when(key == map_key, F.lit(value)).otherwise(result)
    return result.cast(data_type)
