"""Tests that every command with a reference SQL query matches it on realistic and edge-case tables."""

import re

import pytest

from ratelane.cli import discover_commands
from ratelane.jobs import plain_files_sql
from ratelane.jobs import results_sql as jobs_sql
from ratelane.plans import (
    audits_sql,
    evaluation_sql,
    features_sql,
    imputation_sql,
    profiling_sql,
)
from ratelane.streaming import results_sql as streaming_sql
from tests.support import assert_same_rows, load, physical_plan, run_sql, write_table

COMMANDS = discover_commands()
PLANS_SQL = audits_sql, evaluation_sql, features_sql, imputation_sql, profiling_sql
REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (*PLANS_SQL, jobs_sql, plain_files_sql, streaming_sql)
    for name in COMMANDS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_result_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(folder, REFERENCE_QUERIES[name])
    assert expected.num_rows > 0
    result = COMMANDS[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name",
    [
        "category_codes",
        "contiguous_folds",
        "import_plain_files",
        "impute_neighbours",
        "lane_rate_summary",
        "open_load_drift",
        "quote_metrics_by_segment",
        "rate_box_by_group",
        "rejected_load_lines",
        "scenario_features",
        "submission_id_differences",
        "validate_files",
        "validate_submissions",
    ],
)
def test_large_table_code_paths_match_reference_sql(
    spark, awkward_dir, as_if_huge, name
):
    assert_same_rows(
        COMMANDS[name](spark, awkward_dir),
        run_sql(awkward_dir, REFERENCE_QUERIES[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "correlation_matrix",
        "describe_categories",
        "feature_summary",
        "impute_neighbours_scaled",
        "numeric_box_stats",
        "numeric_histograms",
        "rate_density",
        "rate_histograms",
        "scoring_matrix",
        "standardize_features",
        "training_matrix",
    ],
)
def test_constant_and_all_null_columns_match_reference_sql(spark, tmp_path, name):
    rows = [load(f"TR-{i}", weight=None, equipment=None) for i in range(5)]
    folder = write_table(
        write_table(tmp_path, "loads", rows),
        "open_loads",
        [load("TE-1", market_index=None)],
    )
    assert_same_rows(
        COMMANDS[name](spark, folder), run_sql(folder, REFERENCE_QUERIES[name])
    )


@pytest.mark.parametrize(
    "name, rows",
    {
        "correlation_matrix": 81,
        "engineer_loads": 0,
        "contiguous_folds": 0,
        "stream_daily_rates": 0,
    }.items(),
)
def test_empty_input_returns_expected_row_count(spark, tmp_path, name, rows):
    assert COMMANDS[name](spark, write_table(tmp_path, "loads", [])).count() == rows
