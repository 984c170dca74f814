"""Evaluation plans: external quote accuracy against posted rates, and metrics from past experiments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ratelane.operators import leaderboards, quotes
from ratelane.sources.scratch import materialize_summary
from ratelane.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_quotes_and_loads(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "rate_quotes"), read_table(
        spark, input_dir, "loads"
    )


def quote_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each pricer's error metrics against posted rates, logging counts of quotes that cannot be evaluated."""
    outcomes = materialize_summary(
        quotes.pricer_outcomes(*_read_quotes_and_loads(spark, input_dir))
    )
    log.info(
        "distinct quotes by outcome: %s",
        dict(outcomes.groupBy("outcome").sum("n").collect()),
    )
    return outcomes.filter("outcome = 'paired'").drop("outcome")


def quote_metrics_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank pricers by MAE for each pickup city and equipment type."""
    return quotes.rank_pricers_by_segment(
        quotes.quote_pairs(*_read_quotes_and_loads(spark, input_dir))
    )


def residual_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each pricer's residual histogram and the combined range of posted and quoted rates."""
    return quotes.residual_histograms(
        quotes.quote_pairs(*_read_quotes_and_loads(spark, input_dir)),
        "pricer",
        "quoted_rate",
    )


def quote_scatter_grids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin posted rates and residuals against quoted rates to reveal price-dependent error variance or bias."""
    return quotes.prediction_scatter(
        quotes.quote_pairs(*_read_quotes_and_loads(spark, input_dir)), "quoted_rate"
    )


def metric_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each model's metrics into one column per train/holdout split."""
    return leaderboards.splits_side_by_side(read_table(spark, input_dir, "past_runs"))


def top_models_normalised(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five models per experiment, with metrics normalised so that higher is better."""
    return leaderboards.top_normalised(read_table(spark, input_dir, "past_runs"))
