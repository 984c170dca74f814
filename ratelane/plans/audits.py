"""Data quality audits of delivered files, submitted predictions and load ids, listing issues for senders to fix."""

from pyspark.sql import DataFrame, SparkSession

from ratelane.operators import ingest, keys, submissions
from ratelane.sources.tables import read_table

# Open loads are numbered TE-000000001, TE-000000002, and so on.
OPEN_ID_PREFIX = "TE-"
OPEN_ID_DIGITS = 9


def _read_rate_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, input_dir, name)
        for name in ("submissions", "submission_rates", "rate_template")
    ]


def _read_day_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, input_dir, name)
        for name in ("submissions", "submission_days")
    ]


def rejected_load_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every delivered CSV line that cannot be loaded, with the rejection reason."""
    return ingest.rejected(
        ingest.judge_lines(read_table(spark, input_dir, "load_lines"))
    )


def infer_file_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered CSV file to detect schema drift."""
    return ingest.infer_types(read_table(spark, input_dir, "load_lines"))


def rate_file_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the violations of every check in each submitted rate file."""
    return submissions.unpivot_violations(
        submissions.rate_violations(*_read_rate_inputs(spark, input_dir)),
        submissions.RATE_CHECKS,
    )


def scenario_file_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the violations of every check in each submitted price curve."""
    return submissions.unpivot_violations(
        submissions.day_violations(*_read_day_inputs(spark, input_dir)),
        submissions.DAY_CHECKS,
    )


def submission_id_differences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the missing, extra and duplicate load ids in each rate file."""
    return submissions.id_differences(*_read_rate_inputs(spark, input_dir))


def submission_calendar_differences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the missing, extra and duplicate dates in each price curve."""
    return submissions.calendar_differences(*_read_day_inputs(spark, input_dir))


def accepted_scenario_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the typed December price curve of every submission that passes all checks."""
    (submitted, rates, template), days = _read_rate_inputs(
        spark, input_dir
    ), read_table(spark, input_dir, "submission_days")
    curves = submissions.accepted_curves(
        submissions.verdicts(submitted, rates, days, template), days
    )
    return curves.select(
        "submission_id", "date", "day_no", "predicted_rate", "chart_floor"
    )


def load_id_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps in the open load ids, which should form a contiguous sequence."""
    return keys.find_id_gaps(
        read_table(spark, input_dir, "open_loads"), OPEN_ID_PREFIX, OPEN_ID_DIGITS
    )


def repeated_load_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find missing and duplicate load ids in the feed, distinguishing redeliveries from price conflicts."""
    return keys.find_duplicate_ids(read_table(spark, input_dir, "load_updates"))
