"""Distribution drift between new data and a baseline table, per column and period.

Both inputs are first aggregated to value counts. Nulls are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.operators.columns import unpivot_values, union_by_name
from ratelane.operators.joins import join_summary
from ratelane.operators.ranking import with_exclusive_prefix_sum
from ratelane.sources.scratch import checkpoint, materialize_summary


def drift(
    baseline_df: DataFrame,
    new_df: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    string_cols: Sequence[str],
) -> DataFrame:
    """Compute both sample sizes and a drift score in [0, 1] per period and column; null if either sample is empty.

    The score is the exact Kolmogorov-Smirnov distance for numeric columns and the total variation distance for strings.
    """
    columns = [*numeric_cols, *string_cols]
    keys = [period_col, "column_name"]
    sizes_df = materialize_summary(
        join_summary(
            _count_by_column(new_df, [period_col], columns, "n_new"),
            _count_by_column(baseline_df, [], columns, "n_seen"),
            keys[1:],
        )
    )

    def proportion_diff(new_count: Column, baseline_count: Column) -> Column:
        return F.try_divide(new_count, "n_new") - F.try_divide(baseline_count, "n_seen")

    # The new data's empirical CDF is a step function, so the maximum difference is at or just before one of its values.
    numeric_counts_df = with_exclusive_prefix_sum(
        _value_counts(baseline_df, new_df, period_col, numeric_cols, "double"),
        keys[1:],
        ["value"],
        F.col("seen"),
    )
    cdf_df = numeric_counts_df.selectExpr(
        "column_name", "value", "seen", "before AS seen_before", "inline(periods)"
    )
    cdf_df = join_summary(
        with_exclusive_prefix_sum(cdf_df, keys, ["value"], F.col("n")), sizes_df, keys
    )
    n = F.col("n")
    new_before = F.col("before")
    baseline_before = F.col("seen_before")
    cdf_diff = F.greatest(
        F.abs(proportion_diff(new_before, baseline_before)),
        F.abs(proportion_diff(new_before + n, baseline_before + F.col("seen"))),
    )

    # Proportion differences sum to zero, so the positive ones alone add up to the total variation distance.
    string_counts_df = _value_counts(
        baseline_df, new_df, period_col, string_cols, "string"
    )
    frequencies_df = join_summary(
        string_counts_df.selectExpr("column_name", "seen", "inline(periods)"),
        sizes_df,
        keys,
    )
    total_variation = F.least(
        F.sum(F.greatest(proportion_diff(n, F.col("seen")), F.lit(0.0))), F.lit(1.0)
    )

    distances_df = union_by_name(
        [
            cdf_df.groupBy(keys).agg(F.max(cdf_diff).alias("drift")),
            frequencies_df.groupBy(keys).agg(total_variation.alias("drift")),
        ]
    )
    return sizes_df.join(distances_df, keys, "left").withColumn(
        "drift", F.when(F.col("n_seen") > 0, F.col("drift"))
    )


def _count_by_column(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], count_col: str
) -> DataFrame:
    counts_df = df.groupBy(*group_cols).agg(
        *(F.count(column).alias(column) for column in columns)
    )
    return counts_df.unpivot(list(group_cols), list(columns), "column_name", count_col)


def _value_counts(
    baseline_df: DataFrame,
    new_df: DataFrame,
    period_col: str,
    columns: Sequence[str],
    data_type: str,
) -> DataFrame:
    """Count each column value in the baseline (``seen``) and in each period where it occurs (``n`` in ``periods``)."""
    values_df = union_by_name(
        [
            unpivot_values(baseline_df, columns, as_type=data_type),
            unpivot_values(new_df, columns, [period_col], data_type),
        ]
    )
    counts_df = values_df.groupBy("column_name", "value", period_col).agg(
        F.count("*").alias("n")
    )
    baseline_count = F.sum(F.when(F.isnull(period_col), F.col("n")).otherwise(0)).alias(
        "seen"
    )
    period_counts = F.collect_list(
        F.when(F.isnotnull(period_col), F.struct(period_col, "n"))
    ).alias("periods")
    return checkpoint(
        counts_df.groupBy("column_name", "value").agg(baseline_count, period_counts)
    )
