"""Feature matrices without missing values, for model training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelane.errors import InputError
from ratelane.functions.numbers import log_rate
from ratelane.operators.columns import available_columns
from ratelane.operators.encoding import build_codebook, with_codes
from ratelane.operators.features import (
    MEASURED_FEATURES,
    MODEL_FEATURES,
    RATIO_FEATURES,
    with_row_features,
)
from ratelane.operators.imputation import coalesce_double
from ratelane.operators.moments import Moments
from ratelane.operators.quantiles import column_medians
from ratelane.operators.splits import MAIN_SPLIT, Timeline
from ratelane.schemas import CATEGORICAL_COLUMNS
from ratelane.session import run_concurrently


@dataclass(frozen=True)
class FeatureMatrix:
    """A dataset of ``load_id``, ``date``, ``posted_rate``, ``target`` and median-imputed features."""

    rows: DataFrame
    features: list[str]
    medians: dict[str, float]
    timeline: Timeline

    def train(self, split: str = MAIN_SPLIT) -> DataFrame:
        """Return the rows before the split's cutoff."""
        return self.rows.filter(self.timeline.is_train(split))

    def holdout(self, split: str = MAIN_SPLIT) -> DataFrame:
        """Return the rows at or after the split's cutoff."""
        return self.rows.filter(~self.timeline.is_train(split))

    def side_sizes(self, split: str, min_train_rows: int = 1) -> tuple[int, int]:
        """Return the training and holdout row counts, raising ``InputError`` if the training set is too small."""
        train_rows = self.timeline.train_rows(split)
        if train_rows < min_train_rows:
            raise InputError(
                f"split {split} leaves {train_rows} loads to train on; {min_train_rows} are needed"
            )
        return train_rows, self.timeline.rows - train_rows

    def with_side(self, split: str = MAIN_SPLIT) -> DataFrame:
        """Return all rows with a ``side`` column set to ``train`` or ``holdout``."""
        return self.rows.withColumn(
            "side", F.when(self.timeline.is_train(split), "train").otherwise("holdout")
        )


def with_target(loads_df: DataFrame) -> DataFrame:
    """Filter to loads whose log rate is defined and add it as ``target``."""
    return loads_df.filter("posted_rate > -1").withColumn(
        "target", log_rate(F.col("posted_rate"))
    )


def _build_matrix(
    df: DataFrame, timeline: Timeline, reference_df: DataFrame
) -> FeatureMatrix:
    features = available_columns(df, MODEL_FEATURES)
    raw_medians = column_medians(
        reference_df, [name for name in features if name in MEASURED_FEATURES]
    )
    medians = {name: median or 0.0 for name, median in raw_medians.items()}
    imputed_cols = [
        coalesce_double(name, medians.get(name)).alias(name) for name in features
    ]
    return FeatureMatrix(
        df.select("load_id", "date", "posted_rate", "target", *imputed_cols),
        features,
        medians,
        timeline,
    )


def from_loads(loads_df: DataFrame) -> FeatureMatrix:
    """Build a feature matrix from raw loads, imputing with training set medians to avoid data leakage."""
    labelled_df = with_target(loads_df)
    codebook, timeline = run_concurrently(
        loads_df.sparkSession,
        [
            lambda: build_codebook({"priced": labelled_df}, CATEGORICAL_COLUMNS),
            lambda: Timeline.of(labelled_df),
        ],
    )
    features_df = with_codes(
        with_row_features(labelled_df), codebook, CATEGORICAL_COLUMNS
    )
    return _build_matrix(
        features_df, timeline, features_df.filter(timeline.is_train(MAIN_SPLIT))
    )


def from_engineered(
    engineered_df: DataFrame, *, fill_from_all_rows: bool = False
) -> FeatureMatrix:
    """Build a feature matrix from the engineered table, imputing any remaining nulls.

    ``fill_from_all_rows`` computes medians over training and holdout rows, so the matrix can be reused across splits.
    """
    labelled_df = with_target(engineered_df)
    timeline = Timeline.of(labelled_df)
    return _build_matrix(
        labelled_df,
        timeline,
        (
            labelled_df
            if fill_from_all_rows
            else labelled_df.filter(timeline.is_train(MAIN_SPLIT))
        ),
    )


def complete_cases(loads_df: DataFrame) -> DataFrame:
    """Return the loads that have a target and all ``UNCODED_FEATURES``, so no row's values depend on other rows."""
    # Only these features can be undefined for finite inputs, and checking all would compute each feature twice.
    abs_sum_sql = " + ".join(
        f"abs({name})" for name in [*RATIO_FEATURES, "lat_diff", "lon_diff"]
    )
    return with_row_features(with_target(loads_df)).filter(
        f"{abs_sum_sql} < double('Infinity')"
    )


def standardize(df: DataFrame, features: Sequence[str], moments: Moments) -> DataFrame:
    """Standardize the features using the means and population standard deviations in ``moments``."""
    scaling = zip(features, moments.mean.tolist(), moments.scale.tolist())
    return df.withColumns(
        {
            name: F.expr(f"({name} - {mean!r}D) / {scale!r}D")
            for name, mean, scale in scaling
        }
    )
