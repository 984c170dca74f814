"""Import and validate a pricing desk's CSV files, read from paths or from a table of whole-file contents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.errors import DataQualityError
from ratelane.jobs.validation import publish_validation_results
from ratelane.operators.columns import union_with_tag
from ratelane.operators.plain_files import (
    DELIVERY,
    FORM,
    IMPORTED,
    COLUMNS_BY_SIDE,
    WHAT_IF,
    validate_incoming_lines,
    validate_submission_pairs,
)
from ratelane.schemas import TABLES
from ratelane.session import run_concurrently, ensure_parallelism
from ratelane.sources.outputs import Outputs
from ratelane.sources.plain_files import read_lines, split_into_lines
from ratelane.sources.scratch import checkpoint, create_local_df
from ratelane.sources.tables import require_tables

# Maps each file type to the input table it is imported into.
TARGET_TABLES = {DELIVERY: "load_lines", FORM: "rate_template", WHAT_IF: "scenarios"}


def import_plain_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: str | None = None,
    forms: str | None = None,
    what_if: str | None = None,
) -> DataFrame:
    """Import deliveries, blank forms and what-if files as input tables, and return every line with its import status.

    Files are read from the given paths, or from the ``plain_files`` table if none are given. Each form becomes a batch
    and each what-if file a scenario. Lines that can't be imported are quarantined in ``unimported_lines`` with a
    reason. All four tables are fully overwritten, so reruns are idempotent.
    """
    paths = {
        kind: path
        for kind, path in zip(TARGET_TABLES, (deliveries, forms, what_if))
        if path
    }
    if paths:
        lines_by_kind = {
            kind: read_lines(spark, path, f"the {kind} input")
            for kind, path in paths.items()
        }
        lines = union_with_tag(lines_by_kind, "kind")
    else:
        lines = split_into_lines(
            ensure_parallelism(*require_tables(spark, input_dir, "plain_files")),
            "content",
        )
    validated = checkpoint(
        validate_incoming_lines(lines.select("file_id", "kind", "line_no", "line"))
    )

    extra_columns = {
        "batch_id": F.col("file_id"),
        "scenario_id": F.col("file_id"),
        "predicted_rate": F.lit(None).cast("double"),
    }
    imported = validated.filter(F.col("status") == IMPORTED).withColumns(extra_columns)
    tables = {
        name: imported.filter(F.col("kind") == kind).select(TABLES[name].names)
        for kind, name in TARGET_TABLES.items()
    }
    tables["unimported_lines"] = validated.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "line", "reason"
    )
    publisher = Outputs(spark, output_dir)
    run_concurrently(
        spark, (partial(publisher.table, name, df) for name, df in tables.items())
    )
    return validated.drop("reason")


def validate_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file pair in ``prediction_files`` and return its first failed check, or ``accepted``.

    Publishes an error message for each rejected pair and the price curves of the accepted pairs.
    """
    files, template, scenarios = require_tables(
        spark, input_dir, "prediction_files", "rate_template", "scenarios"
    )
    files = files.withColumnRenamed("pair_id", "submission_id")
    presence_flags = (
        F.isnotnull(f"{side}_text").alias(f"has_{side}") for side in COLUMNS_BY_SIDE
    )
    pairs = files.select("submission_id", "batch_id", "scenario_id", *presence_flags)
    contents = files.unpivot(
        "submission_id",
        [F.col(f"{side}_text").alias(side) for side in COLUMNS_BY_SIDE],
        "side",
        "text",
    )
    lines = split_into_lines(ensure_parallelism(contents), "text")
    results = publish_validation_results(
        Outputs(spark, output_dir),
        *validate_submission_pairs(pairs, lines, template, scenarios),
        "pair_id",
    )
    return results.drop("message")


def validate_file_pair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rate_file: str,
    curve_file: str,
    batch_id: int,
    scenario_id: int,
) -> DataFrame:
    """Run the ``validate_files`` checks on two CSV files against one form and one scenario; raise if rejected."""
    template, scenarios = require_tables(spark, input_dir, "rate_template", "scenarios")
    lines_by_side = {
        "rates": read_lines(spark, rate_file, "the rate file"),
        "days": read_lines(spark, curve_file, "the curve"),
    }
    lines = union_with_tag(lines_by_side, "side").withColumn(
        "submission_id", F.lit(0).cast("long")
    )
    schema = "submission_id long, batch_id long, scenario_id long, has_rates boolean, has_days boolean"
    pair = create_local_df(spark, [(0, batch_id, scenario_id, True, True)], schema)
    reference_tables = template.filter(F.col("batch_id") == batch_id), scenarios.filter(
        F.col("scenario_id") == scenario_id
    )
    results = publish_validation_results(
        Outputs(spark, output_dir),
        *validate_submission_pairs(pair, lines, *reference_tables),
        "pair_id",
    )
    if message := results.first().message:
        raise DataQualityError(message)
    return results.select("verdict", "rate_rows", "day_rows")
