"""Numeric expressions that return null for unknown values instead of producing NaN or raising an error."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerances for approximate equality. The relative tolerance is scaled by the expected value, and the two are summed.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above every other number."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(100.0 * part, total)


def is_outside(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether the value is strictly below ``lower`` or strictly above ``upper``."""
    return (value < lower) | (value > upper)


def is_close(value: Column, expected: Column) -> Column:
    """Check for approximate equality, allowing for rounding in printed values. False if either input is null."""
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    return F.coalesce(F.abs(value - expected) <= tolerance, F.lit(False))


def right_closed_bucket(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bucket containing the value. Each bucket includes its upper edge."""
    bucket = F.when(value > edges[-1], labels[-1])
    for edge, label in zip(edges, labels[:-1], strict=True):
        bucket = bucket.when(value <= edge, label)
    return bucket


def log_rate(rate: Column) -> Column:
    """Transform a rate to the model's target scale, ln(1 + rate). Null unless the rate is greater than -1."""
    return F.log1p(rate)


def output_to_rate(log_prediction: Column, floor: float = 0.0) -> Column:
    """Convert a log-scale prediction back to a rate, clipped to a minimum of ``floor``."""
    return F.when(
        log_prediction.isNotNull(), F.greatest(F.expm1(log_prediction), F.lit(floor))
    )
