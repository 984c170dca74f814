"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from math import inf, nan, pi

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratelane.functions import aggregates, dates, geo, numbers
from ratelane.operators.features import WEIGHT_EDGES, WEIGHT_LABELS
from ratelane.sources.scratch import create_local_df


def assert_function_results(spark, function, data_type, cases):
    rows = (
        create_local_df(spark, [(value,) for value, _ in cases], f"x {data_type}")
        .select(function(F.col("x")))
        .collect()
    )
    assert [row[0] for row in rows] == [expected for _, expected in cases]


def test_non_finite_values_become_null(spark):
    assert_function_results(
        spark,
        numbers.finite,
        "double",
        [(1e308, 1e308), (nan, None), (inf, None), (-inf, None), (None, None)],
    )


def test_bucket_upper_bound_is_inclusive(spark):
    cases = [
        (-5, "lt10k"),
        (10_000, "lt10k"),
        (10_000.5, "10_20k"),
        (40_000, "30_40k"),
        (5e4, "gt40k"),
        (None, None),
    ]
    assert_function_results(
        spark,
        lambda x: numbers.right_closed_bucket(x, WEIGHT_EDGES, WEIGHT_LABELS),
        "double",
        cases,
    )


def test_output_to_rate_inverts_log_rate_and_clamps_to_floor(spark):
    cases = [(799.0, pytest.approx(799.0)), (-0.5, 0.01), (-1.0, None), (None, None)]
    assert_function_results(
        spark,
        lambda x: numbers.output_to_rate(numbers.log_rate(x), floor=0.01),
        "double",
        cases,
    )


def test_calendar_parts_use_iso_weeks_and_monday_as_day_zero(spark):
    def extract_week_parts(day):
        parts = dates.calendar_parts(day)
        return F.array(parts["weekofyear"], parts["dayofweek"], parts["is_weekend"])

    cases = [
        (date(2025, 12, 28), [52, 6, 1]),
        (date(2025, 12, 29), [1, 0, 0]),
        (date(2027, 1, 1), [53, 4, 0]),
    ]
    assert_function_results(spark, extract_week_parts, "date", cases)


def test_timestamp_is_converted_to_date_in_utc(spark):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    assert_function_results(
        spark,
        dates.utc_day,
        "timestamp",
        [(timestamp, timestamp.date()) for timestamp in timestamps],
    )


def test_great_circle_miles(spark):
    half_circumference = pi * geo.EARTH_RADIUS_KM * geo.MILES_PER_KM
    cases = [
        ([0, 0, 0, 90], pytest.approx(half_circumference / 2)),
        ([12, 10, -12, -170], pytest.approx(half_circumference)),
        ([38.1, -76.8, 38.1, -76.8], 0),
        ([38.1, None, 38.1, -76.8], None),
    ]
    assert_function_results(
        spark,
        lambda x: geo.great_circle_miles(x[0], x[1], x[2], x[3]),
        "array<double>",
        cases,
    )


@pytest.mark.parametrize(
    "values",
    [[1.0], [1.0, 4.0], [1.0, 2.0, 9.0], [0.1] * 7, [3.0, -1.0, 4.0, 1.0, 50.0]],
)
def test_sample_moments_match_pandas(spark, values):
    statistics = [
        aggregates.sample_std,
        aggregates.sample_skewness,
        aggregates.sample_kurtosis,
    ]
    actual = (
        create_local_df(spark, zip(values), "x double")
        .agg(*(f(F.col("x")) for f in statistics))
        .first()
    )
    expected = pd.Series(values).agg(["std", "skew", "kurt"])
    assert list(actual) == [
        None if pd.isna(value) else pytest.approx(value) for value in expected
    ]
