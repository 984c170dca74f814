"""Missing value imputation for numeric columns, and comparison of imputation strategies."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ratelane.errors import DataQualityError
from ratelane.functions.aggregates import sample_std, varies
from ratelane.functions.logic import any_null, any_of
from ratelane.operators.chained import fill_by_chained_regressions
from ratelane.operators.columns import unpivot_values, columns_of_type, union_with_tag
from ratelane.operators.distributions import histogram
from ratelane.operators.joins import broadcast_if_small
from ratelane.operators.neighbours import nearest_neighbours
from ratelane.operators.quantiles import MEDIAN, column_medians, exact_quantiles
from ratelane.operators.ranking import top_n_per_group
from ratelane.session import run_concurrently
from ratelane.sources.scratch import checkpoint, materialize_summary, create_local_df

N_NEIGHBOURS = 5
# An outage is a multi-column missingness pattern whose row count exceeds this fraction of the donor count.
OUTAGE_SHARE = 0.005
MAX_OUTAGES = 8
STRATEGIES = ["mean", "median", "mode", "knn", "iterative"]
# Number of histogram bins for observed and imputed values.
OBSERVED_BINS = 40
IMPUTED_BINS = 20

Fills = Mapping[str, float | None]


def column_means(df: DataFrame, columns: Sequence[str]) -> Fills:
    """Return the mean of each column, or None for an all-null column."""
    return dict(zip(columns, df.agg(*map(F.avg, columns)).first()))


def column_modes(df: DataFrame, columns: Sequence[str]) -> Fills:
    """Return the mode of each column, or None for an all-null column. Ties resolve to the smallest value."""
    return _collect_fills(_most_frequent_values(_value_counts(df, columns)), columns)


CONSTANT_STRATEGIES = {
    "mean": column_means,
    "median": column_medians,
    "mode": column_modes,
}


def constant_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, Fills]:
    """Compute each column's mean, median and mode from value counts gathered in a single scan."""
    counts_df = checkpoint(_value_counts(df, columns))
    tasks = [
        lambda: _collect_fills(
            counts_df.groupBy("column_name").agg(
                F.expr("sum(value * count) / sum(count) value")
            ),
            columns,
        ),
        lambda: _collect_fills(
            exact_quantiles(
                counts_df, ["column_name"], {"value": MEDIAN["median"]}, "count"
            ),
            columns,
        ),
        lambda: _collect_fills(_most_frequent_values(counts_df), columns),
    ]
    return dict(zip(CONSTANT_STRATEGIES, run_concurrently(df.sparkSession, tasks)))


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_values(df, columns).groupBy("column_name", "value").count()


def _most_frequent_values(counts_df: DataFrame) -> DataFrame:
    return top_n_per_group(counts_df, ["column_name"], [F.desc("count"), "value"], 1)


def _collect_fills(values_df: DataFrame, columns: Sequence[str]) -> Fills:
    return dict.fromkeys(columns) | dict(
        values_df.select("column_name", "value").collect()
    )


def coalesce_double(name: str, fill_value: float | None) -> Column:
    """Cast the column to double and replace nulls with ``fill_value``."""
    return F.expr(
        f"coalesce(double({name}), {'NULL' if fill_value is None else f'{float(fill_value)!r}D'})"
    )


def fill_nulls(df: DataFrame, fills: Fills) -> DataFrame:
    """Replace nulls with a constant per column. The fill values may come from another table."""
    return df.withColumns(
        {name: coalesce_double(name, fill_value) for name, fill_value in fills.items()}
    )


def with_missing_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_missing`` indicators to distinguish imputed values from observed ones."""
    return df.withColumns({f"{name}_missing": F.isnull(name) for name in columns})


def count_nulls(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the nulls in each column."""
    return dict(
        zip(
            columns,
            df.selectExpr(*(f"count_if({name} IS NULL)" for name in columns)).first(),
        )
    )


def require_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``DataQualityError`` listing the columns that contain nulls, if there are any."""
    if null_counts := {
        name: count for name, count in count_nulls(df, columns).items() if count
    }:
        raise DataQualityError(f"gaps remain after filling: {null_counts}")


def stddev_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return population standard deviations for weighting columns equally in a distance, omitting constant columns."""
    stddevs = df.agg(
        *(F.when(varies(F.col(name)), F.stddev_pop(name)) for name in columns)
    ).first()
    return {name: stddev for name, stddev in zip(columns, stddevs) if stddev}


def neighbour_fills(
    df: DataFrame,
    columns: Sequence[str],
    *,
    donors: DataFrame | None = None,
    scales: Mapping[str, float] | None = None,
    within: Sequence[str] = (),
    reach_share: float = 1.0,
) -> DataFrame:
    """Return a KNN imputation per null: ``load_id``, ``column_name``, ``donor_ids`` and their mean ``filled_value``.

    Donors are rows of ``donors`` (default: ``df``) that are non-null in the column and match on ``within``.
    Distance is computed over the columns in ``scales``. The default is all double columns, unscaled, which
    includes the label if present. Values with no neighbours fall back to the overall donor mean.
    """
    donors = df if donors is None else donors
    scales = (
        dict.fromkeys(columns_of_type(df, DoubleType), 1.0)
        if scales is None
        else scales
    )
    donor_stats_df = donors.agg(*map(F.avg, columns), sum(map(F.count, columns)))
    incomplete_df = df.filter(any_null(columns)).select(
        "load_id", *dict.fromkeys([*columns, *scales, *within])
    )
    (*means, n_donors), incomplete_df = run_concurrently(
        df.sparkSession, [donor_stats_df.first, partial(checkpoint, incomplete_df)]
    )
    top_patterns = (
        incomplete_df.groupBy(_missing_axes(scales))
        .count()
        .orderBy(F.desc("count"))
        .take(MAX_OUTAGES)
    )
    outages = [
        missing_cols
        for missing_cols, n_rows in top_patterns
        if len(missing_cols) > 1 and n_rows > OUTAGE_SHARE * n_donors
    ]

    queries_df, candidates_df = _build_search_inputs(
        incomplete_df, donors, columns, list(scales), within, outages
    )
    join_keys = ["column_name", "outage", *within]
    neighbours_df = nearest_neighbours(
        queries_df,
        candidates_df,
        join_keys,
        scales,
        N_NEIGHBOURS,
        reach_share,
        n_donors,
    )
    fallback_means = [
        F.when(F.col("column_name") == name, mean) for name, mean in zip(columns, means)
    ]
    joined_df = queries_df.select("column_name", "id").join(
        neighbours_df, ["column_name", "id"], "left"
    )
    return checkpoint(
        joined_df.select(
            F.col("id").alias("load_id"),
            "column_name",
            F.coalesce("donor_ids", F.array()).alias("donor_ids"),
            F.coalesce("donor_mean", *fallback_means).alias("filled_value"),
        )
    )


def _missing_axes(axes: Iterable[str]) -> Column:
    names_sql = ", ".join(f"if({axis} IS NULL, '{axis}', NULL)" for axis in axes)
    return F.expr(f"array_compact(array({names_sql}))")


def _build_search_inputs(
    df: DataFrame,
    donors: DataFrame,
    columns: Sequence[str],
    axes: Sequence[str],
    within: Sequence[str],
    outages: Sequence[list[str]],
) -> tuple[DataFrame, DataFrame]:
    """Build the query and donor rows for each search, masking on both sides the axes that are null in all its queries.

    An index is ineffective for rows that are null on its partitioning axes, so each outage (many rows
    missing the same set of columns) is searched separately.
    """
    searches = [
        (name, masked_axes)
        for name in columns
        for masked_axes in [*outages, [name]]
        if name in masked_axes
    ]

    def select_by_search(choices: Iterable[Column | str | None]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("search") == search_id, choice)
                for search_id, choice in enumerate(choices)
            )
        )

    # Every donor is replicated for every search, so resolve per-search values once here rather than per row.
    search_cols = {
        "column_name": select_by_search(name for name, _ in searches),
        "outage": select_by_search(
            " ".join(masked_axes) for _, masked_axes in searches
        ),
        "value": select_by_search(F.col(name) for name, _ in searches),
        **{
            axis: select_by_search(
                F.when(F.lit(axis not in masked_axes), F.col(axis))
                for _, masked_axes in searches
            )
            for axis in axes
        },
    }

    def explode_searches(source_df: DataFrame, condition: Column) -> DataFrame:
        exploded_df = source_df.withColumn(
            "search", F.explode(F.lit(list(range(len(searches)))))
        ).filter(condition)
        return exploded_df.select(
            *within,
            F.col("load_id").alias("id"),
            *(search_cols[name].alias(name) for name in search_cols),
        )

    def matches_null_pattern(name: str, masked_axes: list[str]) -> Column:
        if masked_axes in outages:
            return _missing_axes(axes) == F.lit(masked_axes)
        return ~any_of(
            _missing_axes(axes) == F.lit(outage) for outage in outages if name in outage
        )

    matches_search = select_by_search(
        matches_null_pattern(*search) for search in searches
    )
    return explode_searches(
        df, F.isnull(search_cols["value"]) & matches_search
    ), explode_searches(donors, F.isnotnull(search_cols["value"]))


def apply_fills(
    df: DataFrame, fills_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply the output of ``neighbour_fills`` to the DataFrame without shuffling complete rows."""
    pivot_exprs = [
        F.expr(f"max(if(column_name = '{name}', filled_value, NULL)) AS _{name}")
        for name in columns
    ]
    pivoted_df = materialize_summary(fills_df.groupBy("load_id").agg(*pivot_exprs))

    def join_and_fill(source_df: DataFrame) -> DataFrame:
        joined_df = source_df.join(broadcast_if_small(pivoted_df), "load_id", "left")
        return joined_df.withColumns(
            {name: F.coalesce(name, f"_{name}") for name in columns}
        ).select(*df.columns)

    if pivoted_df.isLocal():
        return join_and_fill(df)
    return df.filter(~any_null(columns)).unionByName(
        join_and_fill(df.filter(any_null(columns)))
    )


def impute(df: DataFrame, columns: Sequence[str], strategy: str) -> DataFrame:
    """Impute nulls in ``columns`` using one of ``STRATEGIES``, leaving all other values unchanged."""
    if strategy in CONSTANT_STRATEGIES:
        return fill_nulls(df, CONSTANT_STRATEGIES[strategy](df, columns))
    if strategy == "knn":
        return apply_fills(df, neighbour_fills(df, columns), columns)
    if strategy == "iterative":
        return fill_by_chained_regressions(
            df, columns_of_type(df, DoubleType), columns
        ).rows
    raise ValueError(
        f"unknown strategy {strategy!r}; choose one of {', '.join(STRATEGIES)}"
    )


def get_imputed_values(
    df: DataFrame, columns: Sequence[str], strategy: str
) -> DataFrame:
    """Return one row per value imputed by the strategy, with ``load_id``, ``column_name`` and ``filled_value``."""
    if strategy == "knn":
        return neighbour_fills(df, columns).drop("donor_ids")
    return _select_imputed_cells(
        impute(with_missing_indicators(df, columns), columns, strategy), columns
    )


def _select_imputed_cells(imputed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}, {name}_missing" for name in columns)
    unpivoted_df = imputed_df.filter(
        " OR ".join(f"{name}_missing" for name in columns)
    ).selectExpr(
        "load_id",
        f"stack({len(columns)}, {stack_args}) AS (column_name, filled_value, was_gap)",
    )
    return unpivoted_df.filter("was_gap").drop("was_gap")


def impute_with_all_strategies(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Return ``get_imputed_values`` per strategy, fitted on all rows but applied only to checkpointed incomplete rows."""
    double_cols = columns_of_type(df, DoubleType)
    incomplete_df = checkpoint(
        with_missing_indicators(
            df.filter(any_null(double_cols)).select("load_id", *double_cols), columns
        )
    )
    constants, knn_df, iterative_df = run_concurrently(
        df.sparkSession,
        [
            lambda: constant_fills(df, columns),
            lambda: neighbour_fills(incomplete_df, columns, donors=df).drop(
                "donor_ids"
            ),
            lambda: fill_by_chained_regressions(
                df, double_cols, columns, only=incomplete_df
            ).rows,
        ],
    )
    constant_dfs = {
        strategy: _select_imputed_cells(fill_nulls(incomplete_df, fills), columns)
        for strategy, fills in constants.items()
    }
    return constant_dfs | {
        "knn": knn_df,
        "iterative": _select_imputed_cells(iterative_df, columns),
    }


def compare_fills(fills: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation and range of imputed values per strategy and column."""
    combined_df = union_with_tag(fills, "strategy")
    summary_df = combined_df.groupBy("strategy", "column_name").agg(
        F.count("*").alias("n_filled"),
        F.avg("filled_value").alias("imputed_mean"),
        sample_std(F.col("filled_value")).alias("imputed_std"),
        F.min("filled_value").alias("imputed_min"),
        F.max("filled_value").alias("imputed_max"),
    )
    pairs = [(strategy, name) for strategy in fills for name in columns]
    pairs_df = create_local_df(
        combined_df.sparkSession, pairs, "strategy string, column_name string"
    )
    return pairs_df.join(F.broadcast(summary_df), pairs_df.columns, "left").fillna(
        0, ["n_filled"]
    )


def fill_densities(
    df: DataFrame, columns: Sequence[str], fills: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute density histograms for the ``observed`` series and each named series of imputed values."""
    series = {"observed": unpivot_values(df, columns)}
    for name, fills_df in fills.items():
        series[name] = fills_df.selectExpr(
            "column_name", "filled_value AS value"
        ).filter("value IS NOT NULL")
    bins = F.when(F.col("series") == "observed", OBSERVED_BINS).otherwise(IMPUTED_BINS)
    histogram_df = histogram(
        union_with_tag(series, "series"), ["column_name", "series"], bins
    )
    return histogram_df.select(
        "column_name", "series", "bin", "bin_lower", "bin_width", "n", "density"
    )
