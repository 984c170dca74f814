"""Single-pass approximate statistics that merge fixed-size sketches instead of shuffling values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.functions.numbers import is_outside
from ratelane.operators.columns import unpivot_values, complete_column_summary, named
from ratelane.operators.joins import join_summary
from ratelane.operators.outliers import with_iqr_bounds

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 5_000
# 2^14 registers give distinct counts a standard error of 0.8 %.
HLL_PRECISION_BITS = 14
# With this many counters, the error of an estimated frequency is below 0.1 % of the row count.
FREQUENCY_COUNTERS = 4_096


def estimated_quantiles(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact count, min and max of ``value`` and the named approximate quantiles for each group."""
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return values.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min("value").alias("min"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        F.max("value").alias("max"),
    )


def estimated_outlier_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return IQR bounds from approximate quartiles, and the exact number of values outside them."""
    values = unpivot_values(df, columns)
    bounds = with_iqr_bounds(
        estimated_quantiles(values, ["column_name"], {"q1": 0.25, "q3": 0.75})
    ).drop("min", "max")
    outlier_count = F.count_if(
        is_outside(F.col("value"), F.col("iqr_lower"), F.col("iqr_upper"))
    )
    summary = (
        join_summary(values, bounds, ["column_name"])
        .groupBy(*bounds.columns)
        .agg(outlier_count.alias("iqr_outliers"))
    )
    return complete_column_summary(summary, columns, counts=["n", "iqr_outliers"])


def estimated_distinct_counts(
    df: DataFrame, period: Column, overall_label: str = "all"
) -> DataFrame:
    """Estimate each column's distinct count per period, and overall by merging the per-period HyperLogLog sketches."""
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(named(name)).alias("n"),
            F.hll_sketch_agg(
                F.when(F.isnotnull(named(name)), F.xxhash64(named(name))),
                HLL_PRECISION_BITS,
            ).alias("sketch"),
        )
        for name in df.columns
    ]
    per_period = df.groupBy(period.alias("period")).agg(
        F.array(*sketches).alias("sketches")
    )
    return (
        per_period.withColumn(
            "period", F.explode(F.array("period", F.lit(overall_label)))
        )
        .select("period", F.inline("sketches"))
        .groupBy("period", "column_name")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def estimated_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return all values whose relative frequency in their column is at least ``min_support``, and none below half that."""
    threshold = 0.75 * min_support
    max_frequent_items = int(1 / threshold) + 1
    num_counters = max(FREQUENCY_COUNTERS, 16 * max_frequent_items)
    top_k = (
        unpivot_values(df, columns, as_type="string")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k(value, {max_frequent_items}, {num_counters}) AS top"),
        )
    )
    frequent = top_k.select("column_name", "n", F.inline("top")).filter(
        F.col("count") >= threshold * F.col("n")
    )
    return frequent.select(
        "column_name",
        F.col("item").alias("value"),
        F.col("count").alias("approx_count"),
        "n",
    )
