"""Data profiling plans: missing values, categories, distributions, outliers and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.operators import distributions, outliers, profiles, rates
from ratelane.operators.columns import union_with_tag
from ratelane.operators.features import route_haversine_miles
from ratelane.schemas import (
    CATEGORICAL_COLUMNS,
    LOAD_NON_NUMERIC_COLUMNS,
    LOAD_MEASURES,
)
from ratelane.sources.tables import read_as_stored, read_table


def table_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count, column names and stored data types of the priced and open loads."""
    summaries = {
        name: profiles.overview(read_as_stored(spark, input_dir, name))
        for name in ("loads", "open_loads")
    }
    return union_with_tag(summaries, "source")


def missing_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each column's data type and missing values for the priced and open loads, most missing first."""
    summaries = {
        name: profiles.gaps(read_table(spark, input_dir, name))
        for name in ("loads", "open_loads")
    }
    return union_with_tag(summaries, "source")


def missing_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values per day and column to distinguish outages from sporadic nulls."""
    return profiles.gaps_by(read_table(spark, input_dir, "loads"), "date").selectExpr(
        "date", "column_name", "n_rows AS n_loads", "missing_count", "missing_pct"
    )


def describe_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each non-numeric column."""
    return profiles.describe_text(
        read_table(spark, input_dir, "loads"), LOAD_NON_NUMERIC_COLUMNS
    )


def profile_by_type(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = ("lineitem", "events")
) -> DataFrame:
    """Profile tables of any schema, choosing each column's statistics by its stored data type."""
    summaries = {
        name: profiles.describe_by_type(read_as_stored(spark, input_dir, name))
        for name in tables
    }
    return union_with_tag(summaries, "source")


def top_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 20 most frequent pickup cities, delivery cities and equipment types."""
    return profiles.top_values(
        read_table(spark, input_dir, "loads"), CATEGORICAL_COLUMNS
    )


def numeric_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 50-bin equal-width histogram, mean and median for every numeric column."""
    return distributions.column_histograms(
        read_table(spark, input_dir, "loads"), LOAD_MEASURES
    )


def rate_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the histogram and skewness of the rate before and after the log transform."""
    return rates.raw_and_log_histograms(read_table(spark, input_dir, "loads"))


def rate_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate a smoothed density estimate of the posted rate at 100 points."""
    return rates.density(read_table(spark, input_dir, "loads"))


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute all pairwise correlations; the ``posted_rate`` rows rank columns by correlation with the rate."""
    return profiles.correlations(read_table(spark, input_dir, "loads"), LOAD_MEASURES)


def numeric_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics for every numeric column."""
    return distributions.column_box_stats(
        read_table(spark, input_dir, "loads"), LOAD_MEASURES
    )


def rate_box_by_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics of the rate by equipment type and by weight bucket."""
    return rates.spread_by(
        read_table(spark, input_dir, "loads"), ["equipment", "weight_bucket"]
    )


def outlier_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the individual outlier values with their load IDs."""
    return outliers.outlier_cells(
        read_table(spark, input_dir, "loads"), LOAD_MEASURES, "load_id"
    )


def seasonal_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean posted rate by month of year and by day of week."""
    return rates.by_season(read_table(spark, input_dir, "loads"))


def distance_scatter_grids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 2D histograms of road distance against posted rate and against great-circle distance."""
    series = {
        "posted_rate": F.col("posted_rate"),
        "haversine_miles": route_haversine_miles(),
    }
    return distributions.scatter_grids(
        read_table(spark, input_dir, "loads"), F.col("distance"), series
    )


def lane_rate_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise historical rates per lane and equipment type as a benchmark for scenario prices."""
    return rates.by_lane(read_table(spark, input_dir, "loads"))
