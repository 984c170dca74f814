"""Histograms, box plot statistics and outlier counts for multiple series, in two scans plus the quartile computation.

If only one chart type is needed, ``distributions`` and ``outliers`` are cheaper.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.functions.aggregates import sample_skewness
from ratelane.operators import distributions, outliers
from ratelane.operators.joins import join_summary
from ratelane.operators.quantiles import QUARTILES, exact_quantiles
from ratelane.session import run_concurrently
from ratelane.sources.scratch import materialize_summary


@dataclass(frozen=True)
class Charts:
    """Summary statistics per series and counts per non-empty bin."""

    by: list[str]
    statistics: DataFrame
    tallies: DataFrame

    @classmethod
    def of(cls, df: DataFrame, group_cols: list[str], bins: Column) -> "Charts":
        """Aggregate a DataFrame with a finite ``value`` column into series identified by ``group_cols``."""
        value = F.col("value")
        moments = [
            *outliers.mean_stddev_aggregates(),
            sample_skewness(value).alias("skewness"),
        ]
        ranges_df, quartiles_df = run_concurrently(
            df.sparkSession,
            [
                lambda: distributions.bin_ranges(df, group_cols, bins, moments),
                lambda: materialize_summary(
                    outliers.with_iqr_bounds(exact_quantiles(df, group_cols, QUARTILES))
                ),
            ],
        )
        stats_df = materialize_summary(
            join_summary(ranges_df, quartiles_df, group_cols)
        )
        flagged_df = outliers.with_outlier_flags(join_summary(df, stats_df, group_cols))
        bin_counts_df = flagged_df.groupBy(*group_cols, distributions.bin_number()).agg(
            F.count("*").alias("in_bin"),
            F.count_if("z_outlier").alias("far"),
            *distributions.box_aggregates(),
        )
        return cls(group_cols, stats_df, materialize_summary(bin_counts_df))

    def histograms(self) -> DataFrame:
        """Return the ``distributions.histogram`` columns plus each series' ``mean``, ``median`` and ``skewness``."""
        ranges_df = self.statistics.drop("n").withColumnRenamed("_mean", "mean")
        return distributions.all_bins(
            ranges_df, self.tallies.selectExpr(*self.by, "bin", "in_bin AS n"), self.by
        )

    def boxes(self) -> DataFrame:
        """Return the ``distributions.box_stats`` columns plus those of ``outliers.outlier_summary``."""
        totals_df = self.tallies.groupBy(*self.by).agg(
            F.min("whisker_low").alias("whisker_low"),
            F.max("whisker_high").alias("whisker_high"),
            *(F.sum(name).alias(name) for name in ("fliers_low", "fliers_high", "far")),
        )
        count_cols = outliers.outlier_counts(
            F.col("fliers_low") + F.col("fliers_high"), F.col("far")
        )
        return materialize_summary(
            join_summary(totals_df, self.statistics, self.by).select("*", *count_cols)
        )
