"""Validation of submitted file pairs: a rate for every load in a batch, and a December price curve.

Files arrive as unparsed text rows tagged with their ``submission_id``, so any number of submissions can be validated
at once, and the rows of a large file are partially aggregated across many tasks before being combined.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelane.functions.logic import first_matching_label, flag
from ratelane.functions.numbers import is_close
from ratelane.functions.text import parse_day, parse_number
from ratelane.operators.joins import join_summary, salted_join, tiled_join
from ratelane.schemas import RATE_FILE, SCENARIO_FILE
from ratelane.sources.scratch import materialize_summary

# The date range that a price curve must cover.
FIRST_DAY = date(2025, 12, 1)
LAST_DAY = date(2025, 12, 31)
CALENDAR_DAYS = (LAST_DAY - FIRST_DAY).days + 1

# A chart's y-axis starts below the curve's minimum rate by this many dollars or this fraction, whichever is larger.
CHART_MARGIN_DOLLARS = 10.0
CHART_MARGIN_FRACTION = 0.02

# The checks for each file in order of precedence, mapped to the error message shown to the submitter.
RATE_CHECKS = {
    "rates_absent": "no rate file was handed in",
    "rates_header": f"the rate file's columns are not exactly {', '.join(RATE_FILE.names)}",
    "row_count": "the rate file does not have one row for each line of its form",
    "bad_ids": "the rate file has blank or repeated load ids",
    "id_mismatch": "the rate file lists other loads than its form",
    "bad_rate": "the rate file has rates that are not numbers",
    "rate_not_positive": "the rate file has rates of zero or less",
}
DAY_CHECKS = {
    "days_absent": "no price curve was handed in",
    "days_header": f"the price curve's columns are not exactly {', '.join(SCENARIO_FILE.names)}",
    "bad_date": "the price curve has dates that are not real days written yyyy-MM-dd",
    "bad_distance": "the price curve has distances that are not numbers",
    "bad_weight": "the price curve has weights that are not numbers",
    "bad_day_rate": "the price curve has rates that are not numbers",
    "repeated_date": "the price curve has a day twice",
    "calendar": f"the price curve does not run from {FIRST_DAY} to {LAST_DAY} without a break",
    "wrong_pickup": "the price curve is for another pickup city",
    "wrong_delivery": "the price curve is for another delivery city",
    "wrong_distance": "the price curve is for another distance",
    "wrong_equipment": "the price curve is for other equipment",
    "wrong_weight": "the price curve is for another weight",
    "day_rate_not_positive": "the price curve has rates of zero or less",
}
ACCEPTED = "accepted"
# The price curve columns that must match required values.
GIVEN_TEXTS = ["pickup", "delivery", "equipment"]
GIVEN_NUMBERS = ["distance", "weight"]
REQUIRED_VALUE_EXPRS = [
    f"{name} AS required_{name}" for name in GIVEN_TEXTS + GIVEN_NUMBERS
]


def _header_checks(
    side: str, header_col: str, expected: list[str]
) -> dict[str, Column]:
    return {
        f"{side}_absent": flag(F.isnull(header_col)),
        f"{side}_header": flag(F.col(header_col) != F.lit(expected)),
    }


def _as_counts(columns: dict[str, Column]) -> list[Column]:
    return [count.cast("long").alias(name) for name, count in columns.items()]


def _summarise_rate_ids(rates: DataFrame, template: DataFrame) -> DataFrame:
    """Count rows and invalid rates per submission and load id, and look up the batch whose template lists that id."""
    rate = parse_number(F.col("predicted_rate"))
    per_id = rates.groupBy("submission_id", "load_id").agg(
        F.count("*").alias("n"),
        F.count_if(rate.isNull()).alias("bad_rate"),
        F.count_if(rate <= 0).alias("rate_not_positive"),
    )
    return salted_join(
        per_id,
        template.selectExpr("load_id", "batch_id AS listed_in"),
        ["load_id"],
        "left",
        keys=rates,
    )


def rate_violations(
    submissions: DataFrame, rates: DataFrame, template: DataFrame
) -> DataFrame:
    """Count violations of ``RATE_CHECKS`` per submission, plus ``missing_ids``, ``extra_ids`` and ``rate_rows``.

    Missing ids are computed as the template size minus the matched ids, which avoids replicating the template per file.
    """
    sum_cols = ["n", "bad_rate", "rate_not_positive"]
    per_template = (
        _summarise_rate_ids(rates, template)
        .groupBy("submission_id", "listed_in")
        .agg(
            F.count("load_id").alias("ids"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    with_batch_id = join_summary(
        per_template, submissions.select("submission_id", "batch_id"), ["submission_id"]
    )
    totals = with_batch_id.groupBy("submission_id").agg(
        F.expr("sum(if(listed_in = batch_id, ids, 0)) AS matched"),
        *(F.sum(name).alias(name) for name in ["ids", *sum_cols]),
    )
    template_sizes = template.groupBy("batch_id").agg(F.count("*").alias("lines"))
    files = join_summary(submissions, template_sizes, ["batch_id"], "left").join(
        totals, "submission_id", "left"
    )

    n, ids, lines, matched = map(F.col, ("n", "ids", "lines", "matched"))
    counts = {
        **_header_checks("rates", "rate_header", RATE_FILE.names),
        "row_count": F.abs(n - lines),
        "bad_ids": n - ids,
        "id_mismatch": (lines - matched) + (ids - matched),
        "bad_rate": F.col("bad_rate"),
        "rate_not_positive": F.col("rate_not_positive"),
        "missing_ids": lines - matched,
        "extra_ids": ids - matched,
        "rate_rows": n,
    }
    return files.fillna(0, ["ids", "lines", "matched", *sum_cols]).select(
        "submission_id", *_as_counts(counts)
    )


def day_violations(submissions: DataFrame, days: DataFrame) -> DataFrame:
    """Count violations of ``DAY_CHECKS`` per submission, plus ``day_rows``."""
    required = submissions.selectExpr("submission_id", *REQUIRED_VALUE_EXPRS)
    return count_day_violations(
        submissions, join_summary(days, required, ["submission_id"])
    )


def count_day_violations(submissions: DataFrame, days: DataFrame) -> DataFrame:
    """Compute ``day_violations`` for rows that already have the ``REQUIRED_VALUE_EXPRS`` columns.

    A null required value never matches.
    """
    parsed = days.withColumns(
        {name: parse_number(F.col(name)) for name in [*GIVEN_NUMBERS, "predicted_rate"]}
    )
    row_checks = {
        "bad_day_rate": F.isnull("predicted_rate"),
        "day_rate_not_positive": F.col("predicted_rate") <= 0,
    }
    for name in GIVEN_TEXTS:
        row_checks[f"wrong_{name}"] = F.expr(f"({name} = required_{name}) IS NOT TRUE")
    for name in GIVEN_NUMBERS:
        row_checks[f"bad_{name}"] = F.isnull(name)
        row_checks[f"wrong_{name}"] = F.isnotnull(name) & ~is_close(
            F.col(name), F.col(f"required_{name}")
        )
    per_day = parsed.groupBy(
        "submission_id", parse_day(F.col("date")).alias("day")
    ).agg(
        F.count("*").alias("n"),
        *(
            F.count_if(is_violation).alias(name)
            for name, is_violation in row_checks.items()
        ),
    )

    day, n = F.col("day"), F.col("n")
    in_calendar = day.between(FIRST_DAY, LAST_DAY)
    per_file = per_day.groupBy("submission_id").agg(
        F.sum(n).alias("day_rows"),
        F.sum(F.when(day.isNull(), n)).alias("bad_date"),
        F.sum(F.when(day.isNotNull(), n - 1)).alias("repeated_date"),
        (F.count_if(~in_calendar) - F.count_if(in_calendar)).alias(
            "stray_less_covered"
        ),
        *(F.sum(name).alias(name) for name in row_checks),
    )
    files = (
        submissions.select("submission_id", "day_header")
        .join(per_file, "submission_id", "left")
        .fillna(0)
    )
    counts = {
        **{name: F.col(name) for name in [*DAY_CHECKS, "day_rows"]},
        **_header_checks("days", "day_header", SCENARIO_FILE.names),
        "calendar": CALENDAR_DAYS + F.col("stray_less_covered"),
    }
    return files.select("submission_id", *_as_counts(counts))


def unpivot_violations(violations: DataFrame, checks: dict[str, str]) -> DataFrame:
    """Unpivot violation counts to one row per submission and check."""
    unpivoted = violations.unpivot(
        "submission_id", list(checks), "check_name", "violations"
    )
    return unpivoted.withColumn("passed", F.col("violations") == 0)


def verdicts(
    submissions: DataFrame, rates: DataFrame, days: DataFrame, template: DataFrame
) -> DataFrame:
    """Validate both files of each submission and return the ``first_failures`` result."""
    violations = rate_violations(submissions, rates, template).join(
        day_violations(submissions, days), "submission_id"
    )
    return first_failures(violations, RATE_CHECKS | DAY_CHECKS)


def first_failures(violations: DataFrame, checks: dict[str, str]) -> DataFrame:
    """Return each submission's first failed check or ``accepted``, a ``message`` if rejected, and its counts."""
    verdict = F.coalesce(
        first_matching_label({name: F.col(name) > 0 for name in checks}),
        F.lit(ACCEPTED),
    )
    base_message = F.map_from_arrays(F.lit(list(checks)), F.lit(list(checks.values())))[
        F.col("verdict")
    ]
    id_counts = F.format_string(": %d missing, %d extra", "missing_ids", "extra_ids")
    is_id_mismatch = F.col("verdict") == "id_mismatch"
    message = F.concat(
        base_message, F.when(is_id_mismatch, id_counts).otherwise("")
    ).alias("message")
    counts = [
        "rate_rows",
        "day_rows",
        *(
            F.when(is_id_mismatch, F.col(n)).alias(n)
            for n in ("missing_ids", "extra_ids")
        ),
    ]
    return violations.withColumn("verdict", verdict).select(
        "submission_id", "verdict", message, *counts
    )


def accepted_curves(validated: DataFrame, days: DataFrame) -> DataFrame:
    """Return the typed price curve of each accepted submission, with the lower bound of its chart's y-axis.

    An accepted curve has exactly one row per calendar day, which bounds the window partition size.
    """
    accepted = validated.filter(F.col("verdict") == ACCEPTED).select("submission_id")
    curves = join_summary(days, accepted, ["submission_id"], "left_semi").withColumns(
        {
            "date": parse_day(F.col("date")),
            **{
                name: parse_number(F.col(name))
                for name in ("distance", "weight", "predicted_rate")
            },
        }
    )
    min_rate = F.min("predicted_rate").over(Window.partitionBy("submission_id"))
    return curves.withColumns(
        {
            "day_no": F.datediff("date", F.lit(FIRST_DAY)) + 1,
            "chart_floor": min_rate
            - F.greatest(F.lit(CHART_MARGIN_DOLLARS), CHART_MARGIN_FRACTION * min_rate),
        }
    )


def _item_differences(
    expected: DataFrame, actual: DataFrame, item_col: str
) -> DataFrame:
    """Compare the items expected exactly once in each file with their actual counts (``n``)."""
    combined = expected.selectExpr(
        "submission_id", item_col, "0L AS n", "true AS expected"
    ).unionByName(
        actual.selectExpr("submission_id", item_col, "n", "false AS expected")
    )
    items = combined.groupBy("submission_id", item_col).agg(
        F.sum("n").alias("n"), F.bool_or("expected").alias("expected")
    )
    problem = first_matching_label(
        {
            "missing": F.col("n") == 0,
            "extra": ~F.col("expected"),
            "repeated": F.col("n") > 1,
        }
    )
    return items.select(
        "submission_id", item_col, problem.alias("problem"), "n"
    ).filter("problem IS NOT NULL")


def id_differences(
    submissions: DataFrame, rates: DataFrame, template: DataFrame
) -> DataFrame:
    """Return the missing, extra and duplicate load ids in each rate file.

    A template is replicated once per file that must cover it; each replicated row is either matched or reported.
    """
    submitted = materialize_summary(
        submissions.filter("rate_header IS NOT NULL").select(
            "submission_id", "batch_id"
        )
    )
    id_counts = (
        rates.filter("load_id IS NOT NULL")
        .groupBy("submission_id", "load_id")
        .agg(F.count("*").alias("n"))
    )
    actual = join_summary(id_counts, submitted, ["submission_id"], "left_semi")
    return _item_differences(
        tiled_join(template.select("batch_id", "load_id"), submitted, ["batch_id"]),
        actual,
        "load_id",
    )


def calendar_differences(submissions: DataFrame, days: DataFrame) -> DataFrame:
    """Return the missing, extra and duplicate dates in each price curve."""
    submitted = submissions.filter("day_header IS NOT NULL").select("submission_id")
    calendar = submitted.withColumn(
        "date", F.explode(F.sequence(F.lit(FIRST_DAY), F.lit(LAST_DAY)))
    )
    parsed = days.select(
        "submission_id", parse_day(F.col("date")).alias("date"), F.lit(1).alias("n")
    )
    actual = join_summary(
        parsed.filter("date IS NOT NULL"), submitted, ["submission_id"], "left_semi"
    )
    return _item_differences(calendar, actual, "date")
