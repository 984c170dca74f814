"""Cheaper, approximate versions of the profiling plans and the KNN search, each with a documented error tolerance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.functions.dates import year_month
from ratelane.operators import sketches
from ratelane.operators.columns import unpivot_values
from ratelane.operators.imputation import neighbour_fills
from ratelane.schemas import CATEGORICAL_COLUMNS, IMPUTABLE_MEASURES, LOAD_MEASURES
from ratelane.sources.tables import read_table

CITY_MEASURES = ["distance", "weight", "market_index", "quote_signal", "posted_rate"]
# The approximate search prunes leaves beyond this fraction of the exact search radius.
NEIGHBOUR_RADIUS_FRACTION = 0.5


def approx_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quartiles of the load measures per pickup city, with a rank error of at most 0.1% of the city's rows."""
    loads = read_table(spark, input_dir, "loads").filter("pickup IS NOT NULL")
    values = unpivot_values(loads, CITY_MEASURES, ["pickup"])
    return sketches.estimated_quantiles(
        values, ["pickup", "column_name"], {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    )


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, per month and overall, to within a few percent."""
    return sketches.estimated_distinct_counts(
        read_table(spark, input_dir, "loads"), year_month(F.col("date"))
    )


def approx_outlier_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise outliers in every numeric column, using IQR fences from approximate quartiles."""
    return sketches.estimated_outlier_summary(
        read_table(spark, input_dir, "loads"), LOAD_MEASURES
    )


def approx_frequent_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cities and equipment types that appear in at least 1% of loads, with approximate counts."""
    return sketches.estimated_frequent_values(
        read_table(spark, input_dir, "loads"), CATEGORICAL_COLUMNS
    )


def approx_impute_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return five donors and their mean for each missing value; the donors are nearly always its nearest neighbours."""
    return neighbour_fills(
        read_table(spark, input_dir, "loads"),
        IMPUTABLE_MEASURES,
        reach_share=NEIGHBOUR_RADIUS_FRACTION,
    )
