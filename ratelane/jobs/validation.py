"""Validate externally submitted prediction files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.operators import submissions
from ratelane.schemas import SCENARIO_FILE
from ratelane.session import run_concurrently
from ratelane.sources.outputs import Outputs
from ratelane.sources.scratch import checkpoint
from ratelane.sources.tables import require_tables


def validate_submissions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each submission's validation result, and publish rejection messages and accepted price curves."""
    submissions_df, rates, days, template = require_tables(
        spark,
        input_dir,
        "submissions",
        "submission_rates",
        "submission_days",
        "rate_template",
    )
    verdicts = submissions.verdicts(submissions_df, rates, days, template)
    results = publish_validation_results(
        Outputs(spark, output_dir), verdicts, days, "submission_id"
    )
    return results.select("submission_id", "verdict")


def publish_validation_results(
    publisher: Outputs, verdicts: DataFrame, days: DataFrame, id_col: str
) -> DataFrame:
    """Publish rejections, accepted price curves and totals. Return ``verdicts`` with its ID renamed to ``id_col``."""
    verdicts = checkpoint(verdicts)
    results = verdicts.withColumnRenamed("submission_id", id_col)
    is_accepted = F.col("verdict") == submissions.ACCEPTED

    def publish_rejections() -> None:
        publisher.report(
            "refusals",
            results.filter(~is_accepted).select(id_col, "verdict", "message"),
        )

    def publish_curves() -> None:
        curves = submissions.accepted_curves(verdicts, days).withColumnRenamed(
            "submission_id", id_col
        )
        sorted_curves = curves.repartition(id_col).sortWithinPartitions(id_col, "date")
        publisher.csv(
            "accepted_curves", sorted_curves.select(id_col, *SCENARIO_FILE.names)
        )

    def publish_totals() -> None:
        totals = results.agg(
            F.count("*").alias("submissions"),
            F.count_if(is_accepted).alias("accepted"),
            F.sum("rate_rows").alias("rate_rows"),
            F.sum("day_rows").alias("day_rows"),
        )
        publisher.note("validated", **totals.first().asDict())

    run_concurrently(
        publisher.spark, [publish_rejections, publish_curves, publish_totals]
    )
    return results
