"""Linear model plans for the log rate: coefficients, regularisation grid searches and backtesting."""

from pyspark.sql import DataFrame, SparkSession

from ratelane.models import linear
from ratelane.models.matrix import complete_cases, from_loads
from ratelane.models.scores import Validation, best_first
from ratelane.operators.features import MODEL_FEATURES, UNCODED_FEATURES
from ratelane.operators.moments import Moments, compute_moments
from ratelane.operators.splits import MAIN_SPLIT
from ratelane.sources.scratch import create_local_df
from ratelane.sources.tables import read_table


def _train_moments(spark: SparkSession, input_dir: str) -> Moments | None:
    return compute_moments(
        from_loads(read_table(spark, input_dir, "loads")).train(),
        [*MODEL_FEATURES, "target"],
    )


def _run_grid_search(
    spark: SparkSession, input_dir: str, model_name: str
) -> list[Validation]:
    folds = linear.fold_moments(
        from_loads(read_table(spark, input_dir, "loads")), [MAIN_SPLIT]
    )[MAIN_SPLIT]
    return (
        linear.cross_validate(folds, model_name, linear.GRIDS[model_name])
        if folds
        else []
    )


def ridge_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the ridge baseline to the log rate and return its coefficients on standardised features."""
    moments = _train_moments(spark, input_dir)
    terms = (
        linear.fit(moments, "ridge", linear.BASELINE).terms(MODEL_FEATURES)
        if moments
        else []
    )
    return create_local_df(spark, terms, "term string, coefficient double")


def ridge_fold_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-fold cross-validation scores for each ridge alpha, flagging the best alpha."""
    cv_results = _run_grid_search(spark, input_dir, "ridge")
    rows = [
        (
            result.params["alpha"],
            fold,
            *score,
            result.mean_rmse,
            result.r2_mean,
            result.r2_std,
            rank == 0,
        )
        for rank, result in enumerate(best_first(cv_results))
        for fold, score in enumerate(result.folds)
    ]
    schema = """alpha double, fold int, n long, rmse double, r2 double,
                mean_rmse double, r2_mean double, r2_std double, is_best boolean"""
    return create_local_df(spark, rows, schema)


def lasso_path(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the lasso regularisation path, showing which coefficients remain non-zero at each alpha."""
    moments = _train_moments(spark, input_dir)
    rows = []
    for params in linear.GRIDS["lasso"] if moments else []:
        model = linear.fit(moments, "lasso", params)
        objective = linear.lasso_objective(model, moments, params["alpha"])
        for feature, coefficient in zip(MODEL_FEATURES, model.coefficients.tolist()):
            rows.append(
                (params["alpha"], feature, coefficient, model.intercept, objective)
            )
    schema = "alpha double, feature string, coefficient double, intercept double, objective double"
    return create_local_df(spark, rows, schema)


def elastic_net_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank every parameter combination in the elastic net grid by cross-validation error."""
    rows = [
        (
            result.params["alpha"],
            result.params["l1_ratio"],
            result.mean_rmse,
            result.worst_rmse,
            rank,
        )
        for rank, result in enumerate(
            best_first(_run_grid_search(spark, input_dir, "elastic_net")), start=1
        )
    ]
    return create_local_df(
        spark,
        rows,
        "alpha double, l1_ratio double, mean_rmse double, worst_rmse double, place int",
    )


def monthly_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refit the ridge baseline before each month and evaluate it on that month to check stability over time."""
    return linear.monthly_backtest(
        complete_cases(read_table(spark, input_dir, "loads")), UNCODED_FEATURES
    )
