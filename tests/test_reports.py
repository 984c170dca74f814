"""Tests for job side outputs, table profiling and the CLI."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ratelane import cli
from ratelane.jobs.validation import validate_submissions
from ratelane.plans import audits_sql, profiling
from tests.support import (
    load,
    physical_plan,
    read_published_csv,
    published_folder,
    read_pandas,
    run_sql,
    write_table,
)


def test_profile_by_type_supports_arbitrary_tables(spark, tmp_path):
    (tmp_path / "stock.csv").write_text(
        "unit.price,item name,sold\n1,a,true\n3,A,false\nNaN,a,true\n,,true\n"
    )
    (tmp_path / "ids.csv").write_text("id\n7\n")
    assert sorted(
        map(
            tuple,
            profiling.profile_by_type(spark, str(tmp_path), ["stock", "ids"]).collect(),
        )
    ) == [
        ("ids", "id", "numeric", 1, 0, None, 7, None, 7, 7),
        ("stock", "item name", "string", 3, 1, 2, None, None, None, None),
        ("stock", "unit.price", "numeric", 2, 2, None, 2, pytest.approx(2**0.5), 1, 3),
    ]


def test_stored_table_profiles_match_pandas(spark, sample_dir):
    rows = profiling.profile_by_type(spark, sample_dir).collect()
    tables = {
        name: read_pandas(sample_dir, name).select_dtypes(["number", "object"])
        for name, *_ in rows
    }
    assert len(rows) == sum(len(table.columns) for table in tables.values())
    for source, name, column_type, n, n_missing, n_distinct, *stats in rows:
        column = tables[source][name]
        assert (n, n_missing) == (column.count(), column.isna().sum())
        if column_type == "numeric":
            assert stats == pytest.approx(
                list(column.agg(["mean", "std", "min", "max"]))
            )
        else:
            assert n_distinct == column.nunique()


def test_table_overview_lists_columns_in_schema_order(spark, awkward_dir):
    overview = (
        profiling.table_overview(spark, awkward_dir).toPandas().sort_values("column_no")
    )
    for name, column_info in overview.groupby("source"):
        table = read_pandas(awkward_dir, name)
        assert list(column_info.column_name) == list(table) and set(
            column_info.n_rows
        ) == {len(table)}


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(profiling.seasonal_rates(spark, sample_dir))
    assert "ReadSchema: struct<date:date,posted_rate:double>" in plan


def test_validation_publishes_rejection_reasons_and_date_sorted_curves(
    spark, awkward_dir, tmp_path
):
    results = validate_submissions(spark, awkward_dir, str(tmp_path)).toPandas()
    rejections = read_published_csv(tmp_path, "refusals")
    curves = read_published_csv(tmp_path, "accepted_curves")
    assert len(rejections.message.dropna()) + len(curves) / 31 == len(results)
    assert curves.groupby("submission_id").date.is_monotonic_increasing.all()
    id_differences = run_sql(
        awkward_dir, audits_sql.SUBMISSION_ID_DIFFERENCES
    ).to_pandas()
    mismatches = rejections[rejections.verdict == "id_mismatch"]
    assert len(mismatches)
    for rejection in mismatches.itertuples():
        problems = list(
            id_differences[
                id_differences.submission_id == rejection.submission_id
            ].problem
        )
        assert rejection.message.endswith(
            f"{problems.count('missing')} missing, {problems.count('extra')} extra"
        )


def test_cli_writes_analysis_result_as_table(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            [
                "profile_by_type",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path),
                "--tables",
                "loads",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(published_folder(tmp_path, "profile_by_type"))).count()
        == 13
    )
