"""Outlier detection using the interquartile range (IQR) and z-score rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.functions.aggregates import varies
from ratelane.functions.numbers import is_outside, percent
from ratelane.operators.columns import unpivot_values, complete_column_summary
from ratelane.operators.joins import join_summary
from ratelane.operators.quantiles import column_quartiles

# Outlier thresholds: the number of IQRs beyond the quartiles, and of standard deviations from the mean.
IQR_MULTIPLIER = 1.5
Z_SCORE_THRESHOLD = 3.0


def with_iqr_bounds(quartiles: DataFrame) -> DataFrame:
    """Add ``iqr_lower`` and ``iqr_upper``, computed from the ``q1`` and ``q3`` columns."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return quartiles.withColumns({"iqr_lower": q1 - margin, "iqr_upper": q3 + margin})


def mean_stddev_aggregates() -> list[Column]:
    """Return the mean and standard deviation aggregates of ``value``, aliased as ``with_outlier_flags`` expects."""
    value = F.col("value")
    return [
        F.avg(value).alias("_mean"),
        F.when(varies(value), F.stddev_pop(value)).alias("_std"),
    ]


def with_outlier_flags(values_df: DataFrame) -> DataFrame:
    """Flag IQR and z-score outliers in values already joined to their IQR bounds and ``mean_stddev_aggregates``."""
    value = F.col("value")
    abs_z = F.try_divide(F.abs(value - F.col("_mean")), "_std")
    return values_df.withColumns(
        {
            "abs_z": abs_z,
            "iqr_outlier": is_outside(value, F.col("iqr_lower"), F.col("iqr_upper")),
            "z_outlier": F.coalesce(abs_z > Z_SCORE_THRESHOLD, F.lit(False)),
        }
    )


def outlier_counts(iqr_count: Column, z_count: Column) -> list[Column]:
    """Return columns for each rule's outlier count and its percentage of ``n``."""
    return [
        iqr_count.alias("iqr_outliers"),
        percent(iqr_count, F.col("n")).alias("iqr_pct"),
        z_count.alias("z_outliers"),
        percent(z_count, F.col("n")).alias("z_pct"),
    ]


def _flag_outlier_cells(values_df: DataFrame, quartiles: DataFrame) -> DataFrame:
    stats = values_df.groupBy("column_name").agg(*mean_stddev_aggregates())
    bounds = stats.join(F.broadcast(with_iqr_bounds(quartiles)), "column_name")
    return with_outlier_flags(join_summary(values_df, bounds, ["column_name"]))


def outlier_cells(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return every value flagged as an outlier by either rule, with its row key."""
    flagged = _flag_outlier_cells(
        unpivot_values(df, columns, [key]), column_quartiles(df, columns)
    )
    outliers = flagged.filter("iqr_outlier OR z_outlier")
    return outliers.select(
        key, "column_name", "value", "abs_z", "iqr_outlier", "z_outlier"
    )


def outlier_summary(
    df: DataFrame, columns: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Return each column's IQR bounds and the number of non-null values flagged by each rule."""
    flagged = _flag_outlier_cells(
        unpivot_values(df, columns), quartiles or column_quartiles(df, columns)
    )
    counts = outlier_counts(F.count_if("iqr_outlier"), F.count_if("z_outlier"))
    summary = flagged.groupBy("column_name", "n", "iqr_lower", "iqr_upper").agg(*counts)
    return complete_column_summary(
        summary, columns, counts=["n", "iqr_outliers", "z_outliers"]
    )


def out_of_range_summary(
    new_df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's range in ``reference_df`` and the number of ``new_df`` values below and above it.

    Only columns with values in both DataFrames are included.
    """
    value, keys = F.col("value"), ["column_name"]
    ranges = (
        unpivot_values(reference_df, columns)
        .groupBy(keys)
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
    )
    joined = join_summary(unpivot_values(new_df, columns), ranges, keys)
    return joined.groupBy(*ranges.columns).agg(
        F.count("*").alias("n"),
        F.count_if(value < F.col("low")).alias("n_below"),
        F.count_if(value > F.col("high")).alias("n_above"),
    )
