"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. To avoid that, this module counts values
into histogram buckets, keeps only the buckets that contain a target rank, and subdivides those until every target
rank is resolved. Each scan shuffles only bucket summaries, and two or three scans are enough even for 10^12 values.

Quantile q is interpolated linearly at zero-based position (n - 1) * q of the sorted values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelane.operators import joins
from ratelane.operators.columns import unpivot_values, named, union_by_name
from ratelane.sources.scratch import materialize_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}

# The first scan uses log-scale buckets, so the value range need not be known: fewer than 400,000 buckets
# cover all doubles. Later scans split a bucket into equal-width sub-buckets.
STEPS_PER_LOG_UNIT = 128
STEPS_PER_INTERVAL = 1 << 18


def exact_quantiles(
    values: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return ``n`` and the named quantiles of column ``value`` for each group.

    Values must be finite and group keys non-null. ``weight`` names an optional column of frequency weights.
    """
    weighted = values.select(
        *by, "value", (F.col(weight) if weight else F.lit(1)).alias("_times")
    )
    bucket_aggs = [
        F.expr("sum(_times) AS _size"),
        F.expr("min(value) AS _low"),
        F.expr("max(value) AS _high"),
    ]
    offsets = [
        _rank_offset_sql(rounding, q)
        for q in quantiles.values()
        for rounding in ("floor", "ceil")
    ]
    contains_rank = " OR ".join(
        f"({offset} >= 0 AND {offset} < _size)" for offset in offsets
    )
    strictly_inside = " OR ".join(
        f"({offset} > 0 AND {offset} < _size - 1)" for offset in offsets
    )
    is_unresolved = F.expr(f"_low < _high AND ({strictly_inside})")

    def select_target_buckets(buckets: DataFrame) -> DataFrame:
        running_total = F.sum("_size").over(
            Window.partitionBy(*by, "_start").orderBy("_low")
        )
        ranked = buckets.withColumn("_below", running_total + F.expr("_start - _size"))
        return materialize_summary(
            ranked.filter(contains_rank).select(
                *by, "n", "_below", "_size", "_low", "_high"
            )
        )

    log_bucket = F.expr(f"floor(ln(abs(value)) * {STEPS_PER_LOG_UNIT})")
    coarse = weighted.groupBy(*by, F.expr("value > 0"), log_bucket).agg(*bucket_aggs)
    levels = [
        select_target_buckets(
            coarse.withColumns(
                {"n": F.sum("_size").over(Window.partitionBy(*by)), "_start": F.lit(0)}
            )
        )
    ]
    while not levels[-1].filter(is_unresolved).isEmpty():
        candidates = (
            joins.join_summary(weighted, levels[-1], by)
            .filter("value >= _low AND value <= _high")
            .filter(is_unresolved)
        )
        sub_bucket = F.expr(
            f"floor((value - _low) / (_high - _low) * {STEPS_PER_INTERVAL})"
        )
        levels.append(
            select_target_buckets(
                candidates.groupBy(
                    *by, "n", F.expr("_below AS _start"), sub_bucket
                ).agg(*bucket_aggs)
            )
        )

    resolved = union_by_name(levels).filter(~is_unresolved)
    if all(buckets.isLocal() for buckets in levels):
        resolved = resolved.coalesce(1)
    return resolved.groupBy(*by, "n").agg(
        *(
            F.expr(f"{_interpolated_quantile_sql(q)} AS {name}")
            for name, q in quantiles.items()
        )
    )


def _quantile_position_sql(q: float) -> str:
    return f"(n - 1) * {q!r}D"


def _rank_offset_sql(rounding: str, q: float) -> str:
    """Return SQL for the offset within a bucket of the rank just below or above a quantile."""
    return f"{rounding}({_quantile_position_sql(q)}) - _below"


def _interpolated_quantile_sql(q: float) -> str:
    """Return a SQL aggregate that interpolates a quantile from resolved buckets.

    A bucket is resolved when each of its target ranks is its first or last value, or all its values are equal.
    """
    lower, upper = (
        f"max(CASE WHEN {offset} = 0 THEN _low WHEN {offset} > 0 AND {offset} < _size THEN _high END)"
        for offset in (_rank_offset_sql("floor", q), _rank_offset_sql("ceil", q))
    )
    return f"{lower} + ({upper} - {lower}) * ({_quantile_position_sql(q)} - floor({_quantile_position_sql(q)}))"


def summarise_with_quantiles(
    values: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute aggregates and exact quantiles of ``value`` for a large number of mostly small groups.

    Groups that fit in one task get their quantiles from ``percentile`` in the same shuffle as the other aggregates;
    only larger groups need the extra scans of ``exact_quantiles``.
    """

    def summarise(df: DataFrame, value: Column) -> DataFrame:
        summary = df.groupBy(*by).agg(
            *aggregates,
            F.percentile(value, list(quantiles.values())).alias("_quantiles"),
        )
        return summary.withColumns(
            {name: F.col("_quantiles")[i] for i, name in enumerate(quantiles)}
        ).drop("_quantiles")

    group_sizes = values.groupBy(*by).agg(F.count("*").alias("_crowd"))
    large_groups = materialize_summary(
        group_sizes.filter(F.col("_crowd") > joins.ROWS_PER_TASK)
    )
    if large_groups.isEmpty():
        return summarise(values, F.col("value"))

    flagged = joins.join_summary(values, large_groups, by, "left")
    summary = summarise(flagged, F.when(F.isnull("_crowd"), F.col("value")))
    prefixed_quantiles = {f"_{name}": q for name, q in quantiles.items()}
    large_group_quantiles = exact_quantiles(
        flagged.filter(F.isnotnull("_crowd")), by, prefixed_quantiles
    ).drop("n")
    joined = summary.join(
        joins.broadcast_if_small(materialize_summary(large_group_quantiles)),
        list(by),
        "left",
    )
    return joined.withColumns(
        {name: F.coalesce(name, f"_{name}") for name in quantiles}
    ).select(*summary.columns)


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and the exact quartiles of each column that has values, materialized for reuse."""
    return materialize_summary(
        exact_quantiles(unpivot_values(df, columns), ["column_name"], QUARTILES)
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no non-null values."""
    # Every value is grouped and joined by its column, and the column index is a much cheaper key than the name.
    value_array = F.array(*(named(name).cast("double") for name in columns))
    values = df.select(F.posexplode(value_array).alias("number", "value")).filter(
        "value IS NOT NULL"
    )
    medians = {
        row.number: row.median
        for row in exact_quantiles(values, ["number"], MEDIAN).collect()
    }
    return {name: medians.get(i) for i, name in enumerate(columns)}
