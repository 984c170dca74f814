"""Line-level parsing and validation of plain CSV files: rate templates, what-if files and submission pairs.

As in ``ingest``, each line is joined to a small per-file summary, so no file is ever collected into one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.functions.logic import any_of, first_matching_label, flag
from ratelane.functions.text import (
    csv_fields,
    parse_day,
    parse_number,
    without_carriage_return,
)
from ratelane.operators import submissions
from ratelane.operators.columns import with_columns_evaluated_once
from ratelane.operators.ingest import BAD_HEADER, NOT_A_NUMBER, is_blank
from ratelane.operators.joins import join_summary, salted_join
from ratelane.schemas import RATE_FILE, SCENARIO_FILE
from ratelane.sources.scratch import checkpoint, materialize_summary

# Incoming file kinds and their required header columns. Deliveries are validated later, by ``ingest``.
DELIVERY = "delivery"
FORM = "form"
WHAT_IF = "what_if"
REQUIRED_COLUMNS = {
    FORM: ["load_id"],
    WHAT_IF: [name for name in SCENARIO_FILE.names if name != "predicted_rate"],
}
IMPORTED, REJECTED = "imported", "rejected"

# Expected columns of the two files in a submission pair.
COLUMNS_BY_SIDE = {"rates": RATE_FILE.names, "days": SCENARIO_FILE.names}
UNREADABLE_MESSAGE = (
    "is empty, has broken quotes, or has a line with more fields than its header"
)
PAIR_CHECKS = {
    "rates_absent": submissions.RATE_CHECKS["rates_absent"],
    "rates_unreadable": f"the rate file {UNREADABLE_MESSAGE}",
    **submissions.RATE_CHECKS,
    "days_absent": submissions.DAY_CHECKS["days_absent"],
    "days_unreadable": f"the price curve {UNREADABLE_MESSAGE}",
    **submissions.DAY_CHECKS,
}


def _parse_fields() -> Column:
    return csv_fields(without_carriage_return(F.col("line")))


def _get_field(index: Column | int) -> Column:
    return F.nullif(F.get("fields", index), F.lit(""))


def validate_incoming_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` to (file_id, kind, line_no, line) rows, plus typed columns if imported or a ``reason`` if invalid."""
    kind = F.col("kind")
    names = REQUIRED_COLUMNS[FORM] + REQUIRED_COLUMNS[WHAT_IF]
    lines = lines.filter(kind.isin(DELIVERY, *REQUIRED_COLUMNS))
    with_positions = join_summary(
        lines, _find_column_positions(lines), ["file_id"], "left"
    )
    parsed = with_columns_evaluated_once(
        with_positions, fields=F.when(F.isnotnull("width"), _parse_fields())
    )
    raw_values = with_columns_evaluated_once(
        parsed, **{name: _get_field(F.col(f"{name}_at")) for name in names}
    )

    numbers = {name: parse_number(F.col(name)) for name in ("distance", "weight")}
    typed = (
        {name: F.col(name) for name in names}
        | numbers
        | {"date": parse_day(F.col("date"))}
    )
    reason = first_matching_label(
        {
            BAD_HEADER: F.isnull("width"),
            "bad_quotes": F.isnull("fields"),
            "field_count": F.size("fields") != F.col("width"),
            "bad_number": any_of(
                number.isNull() & (F.col(name) != NOT_A_NUMBER)
                for name, number in numbers.items()
            ),
            "bad_date": (kind == WHAT_IF) & typed["date"].isNull(),
            "missing_required": (kind == FORM) & F.isnull("load_id"),
        }
    )
    priority_rules = {
        IMPORTED: kind == DELIVERY,
        "skipped": is_blank(),
        BAD_HEADER: F.isnull("width"),
    }
    line_rules = {"header": F.col("line_no") == 1, REJECTED: F.isnotnull("reason")}
    validated = with_columns_evaluated_once(raw_values, reason=reason)
    validated = validated.withColumn(
        "status",
        F.coalesce(first_matching_label(priority_rules | line_rules), F.lit(IMPORTED)),
    )
    return validated.select(
        *lines.columns,
        "status",
        *(
            F.when(F.col("status") == IMPORTED, value).alias(name)
            for name, value in typed.items()
        ),
        F.when(F.col("status").isin(BAD_HEADER, REJECTED), F.col("reason")).alias(
            "reason"
        ),
    )


def _find_column_positions(lines: DataFrame) -> DataFrame:
    """Return ``width`` and required column indexes for files whose first line has each required column exactly once."""
    headers = with_columns_evaluated_once(
        lines.filter((F.col("line_no") == 1) & (F.col("kind") != DELIVERY)),
        fields=_parse_fields(),
    )
    positions, is_valid = {}, F.isnotnull("fields")
    for kind, names in REQUIRED_COLUMNS.items():
        is_kind = F.col("kind") == kind
        for name in names:
            positions[f"{name}_at"] = F.when(
                is_kind, F.array_position("fields", name).cast("int") - 1
            )
            is_valid &= ~is_kind | (
                F.size(F.array_remove("fields", name)) == F.size("fields") - 1
            )
    return (
        headers.filter(is_valid)
        .withColumns(positions)
        .select("file_id", F.size("fields").alias("width"), *positions)
    )


def validate_submission_pairs(
    pairs: DataFrame, lines: DataFrame, template: DataFrame, scenarios: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each pair's verdict under ``PAIR_CHECKS``, and the rows of all readable price curves as strings.

    A pair has a ``submission_id``, a ``batch_id``, a ``scenario_id`` and the booleans ``has_rates`` and ``has_days``.
    Lines have a ``submission_id``, a ``side``, a ``line_no`` and the ``line``. Row counts are null for missing or
    unreadable files.
    """
    file_keys = ["submission_id", "side"]
    parsed = checkpoint(
        lines.filter(~is_blank()).select(
            *file_keys, "line_no", _parse_fields().alias("fields")
        )
    )
    file_summaries = parsed.groupBy(*file_keys).agg(
        F.min("line_no").alias("header_no"),
        F.min_by("fields", "line_no").alias("header"),
        F.bool_and(F.isnotnull("fields")).alias("well_formed"),
        F.max(F.size("fields")).alias("widest"),
    )
    readable = materialize_summary(
        file_summaries.filter("well_formed AND widest <= size(header)")
    )
    rows = join_summary(
        parsed, readable.select(*file_keys, "header_no"), file_keys
    ).filter("line_no > header_no")
    rates, days = (
        rows.filter(F.col("side") == side).select(
            file_keys[0], *(_get_field(i).alias(name) for i, name in enumerate(names))
        )
        for side, names in COLUMNS_BY_SIDE.items()
    )

    headers = readable.groupBy("submission_id").agg(
        F.expr("max(if(side = 'rates', header, NULL)) AS rate_header"),
        F.expr("max(if(side = 'days', header, NULL)) AS day_header"),
    )
    submitted = materialize_summary(pairs.join(headers, "submission_id", "left"))
    violations = submissions.rate_violations(submitted, rates, template).join(
        submitted, "submission_id"
    )
    violations = violations.join(
        submissions.count_day_violations(
            submitted, _with_required_values(days, pairs, scenarios)
        ),
        file_keys[0],
    )
    for side, prefix in ("rates", "rate"), ("days", "day"):
        violations = violations.withColumns(
            {
                f"{side}_absent": flag(~F.col(f"has_{side}")),
                f"{side}_unreadable": flag(F.isnull(f"{prefix}_header")),
                f"{prefix}_rows": F.when(
                    F.isnotnull(f"{prefix}_header"), F.col(f"{prefix}_rows")
                ),
            }
        )
    return submissions.first_failures(violations, PAIR_CHECKS), days


def _with_required_values(
    days: DataFrame, pairs: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Add the values that the pair's scenario requires for each row's date."""
    with_scenario_id = join_summary(
        days, pairs.select("submission_id", "scenario_id"), ["submission_id"]
    )
    required = scenarios.selectExpr(
        "scenario_id", "date AS day", *submissions.REQUIRED_VALUE_EXPRS
    )
    return salted_join(
        with_scenario_id.withColumn("day", parse_day(F.col("date"))),
        required,
        ["scenario_id", "day"],
        "left",
    )
