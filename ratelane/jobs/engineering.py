"""Feature engineering jobs that build model input tables from raw priced loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ratelane.errors import InputError
from ratelane.models.matrix import from_loads, standardize
from ratelane.operators import features, imputation, rates
from ratelane.operators.columns import columns_of_type
from ratelane.operators.encoding import build_codebook, with_codes
from ratelane.operators.moments import compute_moments
from ratelane.schemas import CATEGORICAL_COLUMNS, IMPUTABLE_MEASURES, LOADS
from ratelane.session import run_concurrently
from ratelane.sources.outputs import Outputs
from ratelane.sources.progress import Progress
from ratelane.sources.scratch import materialize_summary, create_local_df
from ratelane.sources.tables import require_tables, table_fingerprints

ENGINEERED = "engineered"
CODED = [*CATEGORICAL_COLUMNS, "weight_bucket"]
NEW_COLUMNS = [
    *features.FLAGS,
    *features.CALENDAR_FEATURES,
    *features.ROUTE_FEATURES,
    "rate_per_mile",
    "weight_per_mile",
    "mkt_x_quote",
    "weight_bucket",
    *(f"{name}_enc" for name in CODED),
]
REPORT_DECIMALS = 4


def engineer_loads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the engineered table, with reports on the imputation strategies and derived features."""
    [loads] = require_tables(spark, input_dir, "loads")
    publisher = Outputs(spark, output_dir)
    imputations = imputation.impute_with_all_strategies(loads, IMPUTABLE_MEASURES)
    engineered, _ = run_concurrently(
        spark,
        [
            lambda: publish_engineered(publisher, loads, imputations["knn"]),
            lambda: _publish_comparison(publisher, imputations),
        ],
    )
    publisher.reports(
        feature_summary=lambda: features.summarise_features(
            engineered.select(*NEW_COLUMNS)
        ),
        seasonal_rates=lambda: rates.by_season(engineered),
        rate_by_weight_bucket=lambda: rates.spread_by(engineered, ["weight_bucket"]),
    )
    return engineered


def publish_engineered(
    publisher: Outputs, loads: DataFrame, knn_imputations: DataFrame
) -> DataFrame:
    """Publish imputed loads with flags, features and category codes. Fail before writing if imputation leaves nulls."""
    imputed = imputation.apply_fills(loads, knn_imputations, IMPUTABLE_MEASURES)
    features_df = features.with_row_features(imputed).withColumn(
        "rate_per_mile", features.rate_per_mile()
    )
    flagged, codebook, _ = run_concurrently(
        publisher.spark,
        [
            lambda: features.with_quality_flags(features_df),
            lambda: build_codebook({"priced": features_df}, CODED),
            lambda: imputation.require_no_nulls(imputed, IMPUTABLE_MEASURES),
        ],
    )
    return publisher.table(
        ENGINEERED,
        with_codes(flagged, codebook, CODED).select(*LOADS.names, *NEW_COLUMNS),
    )


def locate_engineered(input_dir: str, publisher: Outputs) -> Outputs:
    """Return the publisher holding the engineered table, using ``input_dir`` if ``engineer_loads`` published it there.

    If ``input_dir`` contains raw loads instead, build the table once in the job's own output directory.
    """
    spark = publisher.spark
    upstream = Outputs(publisher.spark, input_dir)
    if upstream.current(ENGINEERED):
        return upstream
    try:
        [loads] = require_tables(spark, input_dir, "loads")
    except InputError as exc:
        raise InputError(
            f"the engineered table is missing from {input_dir} and can't be built: {exc}"
        ) from exc

    def build() -> None:
        publish_engineered(
            publisher, loads, imputation.neighbour_fills(loads, IMPUTABLE_MEASURES)
        )

    progress = Progress(
        spark,
        publisher.path("progress/engineering"),
        table_fingerprints(spark, input_dir, "loads"),
    )
    progress.once(ENGINEERED, build)
    return publisher


def _publish_comparison(
    publisher: Outputs, imputations: dict[str, DataFrame]
) -> DataFrame:
    comparison = materialize_summary(
        imputation.compare_fills(imputations, IMPUTABLE_MEASURES)
    )
    rounded_columns = {
        name: F.round(name, REPORT_DECIMALS)
        for name in columns_of_type(comparison, DoubleType)
    }
    publisher.report("imputation_comparison", comparison.withColumns(rounded_columns))
    return comparison


def imputation_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a comparison of five imputation strategies for missing weight and market index values."""
    [loads] = require_tables(spark, input_dir, "loads")
    return _publish_comparison(
        Outputs(spark, output_dir),
        imputation.impute_with_all_strategies(loads, IMPUTABLE_MEASURES),
    )


def category_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a shared codebook for priced and open loads, avoiding unseen categories at scoring time."""
    priced_loads, open_loads = require_tables(spark, input_dir, "loads", "open_loads")
    codebook = build_codebook(
        {"priced": priced_loads, "open": open_loads}, CATEGORICAL_COLUMNS
    )
    return Outputs(spark, output_dir).table("category_codes", codebook)


def training_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return imputed features with the log target and train/holdout split, and publish the imputation medians."""
    matrix = from_loads(*require_tables(spark, input_dir, "loads"))
    imputation.require_no_nulls(matrix.rows, matrix.features)
    medians = create_local_df(
        spark, matrix.medians.items(), "feature string, median double"
    )
    Outputs(spark, output_dir).report("training_medians", medians)
    return matrix.with_side().select(
        "load_id", "date", "side", "target", *matrix.features
    )


def standardize_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return features standardized with the training set's means and standard deviations; publish those statistics."""
    matrix = from_loads(*require_tables(spark, input_dir, "loads"))
    features_df = matrix.with_side().select("load_id", "side", *matrix.features)
    train_moments = compute_moments(matrix.train(), matrix.features)
    if train_moments is None:
        return features_df.filter(F.lit(False))
    scaling_params = zip(
        matrix.features, train_moments.mean.tolist(), train_moments.scale.tolist()
    )
    scaling_df = create_local_df(
        spark, scaling_params, "feature string, mean double, scale double"
    )
    Outputs(spark, output_dir).report("scaling", scaling_df)
    return standardize(features_df, matrix.features, train_moments)
