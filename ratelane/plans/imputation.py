"""Imputation plans for missing weight and market index values, with one row per load."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ratelane.operators import imputation
from ratelane.operators.chained import fill_by_chained_regressions
from ratelane.operators.quantiles import column_medians
from ratelane.schemas import IMPUTABLE_MEASURES, LOAD_MEASURES, OPEN_LOAD_MEASURES
from ratelane.sources.tables import read_table

log = logging.getLogger(__name__)

MISSING_FLAG_COLUMNS = [f"{name}_missing" for name in IMPUTABLE_MEASURES]
OUTPUT_COLUMNS = ["load_id", *IMPUTABLE_MEASURES, *MISSING_FLAG_COLUMNS]


def _read_with_missing_flags(
    spark: SparkSession, input_dir: str, table: str
) -> DataFrame:
    return imputation.with_missing_indicators(
        read_table(spark, input_dir, table), IMPUTABLE_MEASURES
    )


def impute_constants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing values with the column mean, median and mode, returning one column per strategy."""
    loads = _read_with_missing_flags(spark, input_dir, "loads")
    constants = imputation.constant_fills(loads, IMPUTABLE_MEASURES)
    imputed_columns = [
        imputation.coalesce_double(name, fill_values[name]).alias(
            f"{name}_by_{statistic}"
        )
        for name in IMPUTABLE_MEASURES
        for statistic, fill_values in constants.items()
    ]
    return loads.select("load_id", *imputed_columns, *MISSING_FLAG_COLUMNS)


def impute_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing values with the mean of the five nearest neighbours, measured over all numeric columns."""
    return imputation.impute(
        _read_with_missing_flags(spark, input_dir, "loads"), IMPUTABLE_MEASURES, "knn"
    ).select(*OUTPUT_COLUMNS)


def impute_neighbours_scaled(spark: SparkSession, input_dir: str) -> DataFrame:
    """KNN-impute open loads from priced loads with the same equipment, standardising columns and excluding rates."""
    priced = read_table(spark, input_dir, "loads")
    open_loads = _read_with_missing_flags(spark, input_dir, "open_loads")
    scales = imputation.stddev_scales(priced, OPEN_LOAD_MEASURES)
    fill_values = imputation.neighbour_fills(
        open_loads,
        IMPUTABLE_MEASURES,
        donors=priced,
        scales=scales,
        within=["equipment"],
    )
    return imputation.apply_fills(open_loads, fill_values, IMPUTABLE_MEASURES).select(
        *OUTPUT_COLUMNS
    )


def impute_chained(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing values by iteratively regressing each incomplete column on the others (chained equations)."""
    result = fill_by_chained_regressions(
        _read_with_missing_flags(spark, input_dir, "loads"),
        LOAD_MEASURES,
        IMPUTABLE_MEASURES,
    )
    log.info(
        "chained regressions ran %d sweeps; the last changed a row by %g",
        result.sweeps,
        result.last_change,
    )
    return result.rows.select(*OUTPUT_COLUMNS)


def impute_open_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute open loads with the medians of the KNN-imputed priced loads to avoid data leakage."""
    priced = read_table(spark, input_dir, "loads")
    open_loads = _read_with_missing_flags(spark, input_dir, "open_loads")
    medians = column_medians(
        imputation.impute(priced, IMPUTABLE_MEASURES, "knn"), IMPUTABLE_MEASURES
    )
    log.info(
        "cells filled from neighbours in loads: %s",
        imputation.count_nulls(priced, IMPUTABLE_MEASURES),
    )
    log.info(
        "cells filled in open_loads: %s, with %s",
        imputation.count_nulls(open_loads, IMPUTABLE_MEASURES),
        medians,
    )
    return imputation.fill_nulls(open_loads, medians).select(*OUTPUT_COLUMNS)


def imputation_densities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the distributions of KNN-imputed and observed values."""
    loads = read_table(spark, input_dir, "loads")
    fill_values = imputation.get_imputed_values(loads, IMPUTABLE_MEASURES, "knn")
    return imputation.fill_densities(
        loads, IMPUTABLE_MEASURES, {"imputed": fill_values}
    )


def strategy_densities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the distributions of imputed and observed values for each of the five imputation strategies."""
    loads = read_table(spark, input_dir, "loads")
    return imputation.fill_densities(
        loads,
        IMPUTABLE_MEASURES,
        imputation.impute_with_all_strategies(loads, IMPUTABLE_MEASURES),
    )
