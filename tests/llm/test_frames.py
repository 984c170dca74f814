"""Test scratch table cleanup and resumption for multi-stage pipelines."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratelane.llm.frames import run_resumable_stages, run_stages, store
from ratelane.sources.outputs import Outputs
from ratelane.sources.scratch import get_checkpoint_dir
from tests.support import SimulatedInterruption, fail_on_call


@pytest.fixture
def given(spark):
    return store(spark.range(3))


@pytest.fixture
def new_tables(spark, given):
    """Return a function that counts the remaining scratch tables created after ``given``."""
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_tables = set(checkpoint_dir.glob("table-*"))
    return lambda: len(set(checkpoint_dir.glob("table-*")) - existing_tables)


def test_retains_only_latest_result_between_stages(given, new_tables):
    table_counts = []

    def double_ids(df):
        table_counts.append(new_tables())
        return store(df).withColumn("id", 2 * F.col("id"))

    result = run_stages(given, [double_ids] * 3)
    assert table_counts == [0, 1, 1] and new_tables() == 1
    assert (
        sorted(row.id for row in result.collect()) == [0, 8, 16] and given.count() == 3
    )


def test_cleans_up_scratch_tables_on_stage_failure(given, new_tables):
    def failing_stage(df):
        store(df)
        raise ValueError("stage failed")

    with pytest.raises(ValueError, match="stage failed"):
        run_stages(given, [lambda df: df, failing_stage])
    assert new_tables() == 0 and given.count() == 3


def test_interrupted_pipeline_resumes_unless_inputs_changed(
    spark, given, new_tables, tmp_path, monkeypatch
):
    seen_max_ids = []

    def double_ids(df):
        seen_max_ids.append(max(row.id for row in df.collect()))
        return store(df).withColumn("id", 2 * F.col("id"))

    def run_pipeline(inputs):
        result = run_resumable_stages(
            given,
            {"one": double_ids, "two": double_ids},
            Outputs(spark, str(tmp_path)),
            inputs,
        )
        return sorted(row.id for row in result.collect())

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        fail_on_call(patch, Outputs, "table", when=lambda _, name, df: name == "two")
        run_pipeline(["old"])
    assert run_pipeline(["old"]) == [0, 4, 8] and seen_max_ids == [2, 4, 4]
    assert (
        run_pipeline(["new"]) == [0, 4, 8]
        and seen_max_ids == [2, 4, 4, 2, 4]
        and new_tables() == 0
    )
