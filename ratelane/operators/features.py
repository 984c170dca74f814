"""Feature engineering for loads. Priced, open and what-if loads all use the same expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.functions.aggregates import varies
from ratelane.functions.dates import calendar_parts
from ratelane.functions.geo import great_circle_miles
from ratelane.functions.logic import flag
from ratelane.functions.numbers import log_rate, right_closed_bucket
from ratelane.operators.outliers import Z_SCORE_THRESHOLD
from ratelane.operators.profiles import describe_by_type

# Upper bounds of the weight buckets in pounds, and the bucket labels in ascending order.
WEIGHT_EDGES = [10_000, 20_000, 30_000, 40_000]
WEIGHT_LABELS = ["lt10k", "10_20k", "20_30k", "30_40k", "gt40k"]

# The 24 input features of every model, grouped by type and listed in feature vector order.
RAW_FEATURES = [
    "distance",
    "weight",
    "market_index",
    "quote_signal",
    "pickup_lat",
    "pickup_lon",
    "delivery_lat",
    "delivery_lon",
]
ROUTE_FEATURES = ["haversine_miles", "distance_diff", "lat_diff", "lon_diff"]
RATIO_FEATURES = ["mkt_x_quote", "weight_per_mile"]
CALENDAR_FEATURES = [
    "year",
    "month",
    "day",
    "dayofweek",
    "weekofyear",
    "quarter",
    "is_weekend",
]
CODE_FEATURES = ["equipment_enc", "pickup_enc", "delivery_enc"]
# Only these features can be null, since every load has a date and missing categories are also encoded.
MEASURED_FEATURES = [*RAW_FEATURES, *ROUTE_FEATURES, *RATIO_FEATURES]
UNCODED_FEATURES = [*MEASURED_FEATURES, *CALENDAR_FEATURES]
MODEL_FEATURES = [*UNCODED_FEATURES, *CODE_FEATURES]

ROW_FEATURES = [
    *CALENDAR_FEATURES,
    *ROUTE_FEATURES,
    "weight_per_mile",
    "mkt_x_quote",
    "weight_bucket",
]
FLAGS = ["weight_neg_flag", "target_outlier_flag"]


def route_haversine_miles() -> Column:
    """Return the great-circle distance from pickup to delivery."""
    return great_circle_miles(
        *map(F.col, ("pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon"))
    )


def weight_bucket() -> Column:
    """Return the load's weight bucket label. Negative weights fall into the lowest bucket."""
    return right_closed_bucket(F.col("weight"), WEIGHT_EDGES, WEIGHT_LABELS)


def rate_per_mile() -> Column:
    """Return dollars per road mile, or null at distance 0. Never use this as a model feature: it leaks the target."""
    return F.try_divide("posted_rate", "distance")


def with_row_features(loads_df: DataFrame) -> DataFrame:
    """Add ``ROW_FEATURES``. Each row is computed independently, and nulls propagate."""
    haversine_miles = route_haversine_miles()
    return loads_df.withColumns(
        {
            **calendar_parts(F.col("date")),
            "haversine_miles": haversine_miles,
            "distance_diff": F.col("distance") - haversine_miles,
            "lat_diff": F.col("delivery_lat") - F.col("pickup_lat"),
            "lon_diff": F.col("delivery_lon") - F.col("pickup_lon"),
            "weight_per_mile": F.try_divide("weight", "distance"),
            "mkt_x_quote": F.col("market_index") * F.col("quote_signal"),
            "weight_bucket": weight_bucket(),
        }
    )


def with_quality_flags(loads_df: DataFrame) -> DataFrame:
    """Flag negative weights and log rate outliers, using z-scores based on the sample standard deviation."""
    log_rate_col = log_rate(F.col("posted_rate"))
    mean, std = loads_df.agg(
        F.avg(log_rate_col), F.when(varies(log_rate_col), F.stddev_samp(log_rate_col))
    ).first()
    is_outlier = (
        F.lit(False)
        if std is None
        else F.abs(log_rate_col - mean) > Z_SCORE_THRESHOLD * std
    )
    return loads_df.withColumns(
        {
            "weight_neg_flag": flag(F.col("weight") < 0),
            "log_rate": log_rate_col,
            "target_outlier_flag": flag(is_outlier),
        }
    )


def summarise_features(features_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of numeric columns, distinct counts of strings, and flag totals."""
    n_flagged = F.when(
        F.col("column_name").isin(FLAGS),
        F.coalesce(F.round(F.col("mean") * F.col("n")), F.lit(0)),
    )
    return describe_by_type(features_df).select(
        F.col("column_name").alias("feature"),
        "n",
        "mean",
        "std",
        "n_distinct",
        n_flagged.cast("long").alias("n_flagged"),
    )
