"""Standalone plans for each feature engineering step: derived columns, lookup tables and chronological splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.functions.dates import year_month
from ratelane.models.preparation import Preparation
from ratelane.operators import features, market, outliers, splits
from ratelane.operators.columns import union_with_tag
from ratelane.operators.drift import drift
from ratelane.operators.encoding import build_codebook
from ratelane.schemas import CATEGORICAL_COLUMNS, OPEN_LOAD_MEASURES
from ratelane.sources.tables import read_table


def row_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the same calendar, route, ratio and weight-bucket features for priced and open loads."""
    all_loads = union_with_tag(
        {name: read_table(spark, input_dir, name) for name in ("loads", "open_loads")},
        "source",
    )
    return features.with_row_features(all_loads).select(
        "source", "load_id", *features.ROW_FEATURES
    )


def quality_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag negative weights and outlier rates without dropping any loads."""
    flagged = features.with_quality_flags(read_table(spark, input_dir, "loads"))
    return flagged.select(
        "load_id", "weight_neg_flag", "log_rate", "target_outlier_flag"
    )


def feature_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each derived feature and count flagged rows as a sanity check before training."""
    derived = features.with_quality_flags(
        features.with_row_features(read_table(spark, input_dir, "loads"))
    )
    rate_per_mile = features.rate_per_mile().alias("rate_per_mile")
    return features.summarise_features(
        derived.select(*features.ROW_FEATURES, *features.FLAGS, rate_per_mile)
    )


def features_beyond_training(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count open loads outside each feature's range in the priced loads, since tree models cannot extrapolate."""
    priced, open_loads = (
        features.with_row_features(read_table(spark, input_dir, name))
        for name in ("loads", "open_loads")
    )
    return outliers.out_of_range_summary(open_loads, priced, features.UNCODED_FEATURES)


def open_load_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure per-column drift between each month's open loads and the priced loads, from 0 (no drift) to 1."""
    open_loads = read_table(spark, input_dir, "open_loads").withColumn(
        "month", year_month(F.col("date"))
    )
    drift_scores = drift(
        read_table(spark, input_dir, "loads"),
        open_loads,
        "month",
        OPEN_LOAD_MEASURES,
        CATEGORICAL_COLUMNS,
    )
    return drift_scores.selectExpr(
        "month", "column_name", "n_seen AS n_priced", "n_new AS n_open", "drift"
    )


def city_coordinates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the city coordinate lookup table, counting distinct points to expose conflicting coordinates."""
    return market.city_coordinates(
        [read_table(spark, input_dir, name) for name in ("loads", "open_loads")]
    )


def recent_market(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest market level, which scenario pricing uses in place of unknown future conditions."""
    return market.recent_level(read_table(spark, input_dir, "open_loads"))


def chronological_splits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the train and holdout sets of the 80/20 and 70/30 chronological splits."""
    return splits.split_summary(read_table(spark, input_dir, "loads"))


def contiguous_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each split's training loads to five contiguous folds in date order."""
    return splits.fold_assignments(read_table(spark, input_dir, "loads"))


def scoring_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the feature matrix for open loads with the same preprocessing used to train the final model."""
    open_loads = read_table(spark, input_dir, "open_loads")
    preparation, _ = Preparation.learn(
        read_table(spark, input_dir, "loads"), open_loads
    )
    return preparation.apply(open_loads).select("load_id", *features.MODEL_FEATURES)


def scenario_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build model features for scenarios from city coordinates, the recent market level and the shared codebook."""
    priced = read_table(spark, input_dir, "loads")
    open_loads = read_table(spark, input_dir, "open_loads")
    codebook = build_codebook(
        {"priced": priced, "open": open_loads}, CATEGORICAL_COLUMNS
    )
    enriched = market.complete_scenarios(
        read_table(spark, input_dir, "scenarios"), priced, open_loads, codebook
    )
    return enriched.select("scenario_id", "date", "status", *features.MODEL_FEATURES)
