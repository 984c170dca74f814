"""Aggregate functions missing from Spark, composed from built-ins that support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the actual rate in percentage errors to avoid division by zero.
PERCENTAGE_ERROR_EPSILON = 1e-9


def varies(value: Column) -> Column:
    """Check for at least two distinct values. Unlike variance > 0, this is unaffected by floating-point error."""
    return F.min(value) < F.max(value)


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for a constant column."""
    return F.stddev_samp(value) * varies(value).cast("double")


def sample_skewness(value: Column) -> Column:
    """Return the bias-corrected skewness: null for fewer than three values, 0 for a constant column."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(varies(value), corrected).otherwise(0.0))


def sample_kurtosis(value: Column) -> Column:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, 0 for a constant column."""
    n = F.count(value).cast("double")
    corrected = ((n + 1) * F.kurtosis(value) + 6) * F.try_divide(
        n - 1, (n - 2) * (n - 3)
    )
    return F.when(n >= 4, F.when(varies(value), corrected).otherwise(0.0))


def percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the per-row absolute percentage error relative to the actual value."""
    return 100.0 * F.abs(
        F.try_divide(actual - predicted, actual + PERCENTAGE_ERROR_EPSILON)
    )


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``mae``, ``rmse``, ``r2`` and ``mape`` aggregates. ``r2`` is null when ``actual`` is constant."""
    error = actual - predicted
    mse = F.avg(error * error)
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(varies(actual), 1 - F.try_divide(mse, F.var_pop(actual))).alias("r2"),
        F.avg(percentage_error(actual, predicted)).alias("mape"),
    ]


def prediction_stats(predicted: Column) -> list[Column]:
    """Return the min, max, mean and population standard deviation of the predictions."""
    return [
        F.min(predicted).alias("pred_min"),
        F.max(predicted).alias("pred_max"),
        F.avg(predicted).alias("pred_mean"),
        F.stddev_pop(predicted).alias("pred_std"),
    ]
