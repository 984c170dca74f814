"""Tests for incrementally merging load updates and rewriting only the affected month partitions."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from ratelane.jobs import corrections
from ratelane.jobs.results_sql import MERGE_LOAD_UPDATES
from ratelane.sources import versions
from ratelane.sources.outputs import Outputs
from ratelane.sources.partitioned import PartitionedTable
from tests.support import (
    SimulatedInterruption,
    assert_same_rows,
    fail_on_call,
    load,
    run_sql,
    write_table,
)


def message(update_id, month, load_id, **overrides):
    return {
        **load(load_id, **overrides),
        "update_id": update_id,
        "received_at": datetime(2025, month, 1, tzinfo=UTC),
    }


def test_incremental_merge_with_replay_matches_full_merge(spark, awkward_dir, tmp_path):
    for run_index, part in enumerate(["odd", "even", "odd"]):
        input_dir = write_table(
            tmp_path / f"in-{run_index}",
            "loads",
            pq.read_table(f"{awkward_dir}/loads.parquet"),
        )
        write_table(
            input_dir,
            "load_updates",
            pq.read_table(f"{awkward_dir}/load_updates.parquet/{part}.parquet"),
        )
        merged = corrections.merge_load_updates(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(merged, run_sql(awkward_dir, MERGE_LOAD_UPDATES))


def test_incremental_merge_rewrites_only_affected_partitions(spark, tmp_path):
    input_dir = write_table(
        tmp_path / "in",
        "loads",
        [load("stays"), load("changes", date=date(2025, 2, 1))],
    )
    for update_id in 1, 2:
        write_table(
            input_dir,
            "load_updates",
            [message(update_id, 3, "changes", date=date(2025, 2, 2))],
            f"feed-{update_id}",
        )
        corrections.merge_load_updates(spark, input_dir, str(tmp_path))
    partition_dirs = PartitionedTable(
        spark, str(tmp_path / "merged_loads"), "load_month"
    ).folders
    assert {month: int(name[1:10]) for month, name in partition_dirs.items()} == {
        "2025-01": 1,
        "2025-02": 2,
    }


def test_invalid_messages_are_quarantined_once_with_a_reason(spark, tmp_path):
    updates = [
        message(1, 1, None),
        message(2, 1, "a", date=None),
        message(3, 1, "a", posted_rate=float("nan")),
    ]
    input_dir = write_table(
        write_table(tmp_path / "in", "loads", [load("a")]), "load_updates", updates * 2
    )
    assert (
        corrections.merge_load_updates(spark, input_dir, str(tmp_path)).first().action
        == "kept"
    )
    quarantined = (
        Outputs(spark, str(tmp_path))
        .stored_table("invalid_updates")
        .orderBy("update_id")
        .collect()
    )
    assert [row.reason for row in quarantined] == [
        "missing_load_id",
        "missing_date",
        "missing_posted_rate",
    ]


def test_refresh_rewrites_only_affected_partitions_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    loads = [
        load(load_id, date=date(2025, month, 5))
        for month, load_id in enumerate(["moves", "stays", "changes"], start=1)
    ]
    updates = [
        message(1, 3, "moves", date=date(2025, 4, 5)),
        message(2, 4, "changes", date=date(2025, 3, 6)),
    ]
    input_dir = write_table(
        write_table(tmp_path / "in", "loads", loads), "load_updates", updates
    )

    def refresh():
        summary = corrections.refresh_monthly_features(spark, input_dir, str(tmp_path))
        return {
            row.load_month: (row.n_loads, row.n_changed) for row in summary.collect()
        }

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        fail_on_call(
            patch,
            versions,
            "finish",
            when=lambda _, __, details: len(details["progress"]) == 2,
        )
        refresh()
    assert refresh() == {"2025-02": (1, 0), "2025-03": (1, 1), "2025-04": (1, 1)}
    partition_dirs = PartitionedTable(
        spark, str(tmp_path / "monthly_features"), "load_month"
    ).folders
    assert {month: int(name[1:10]) for month, name in partition_dirs.items()} == {
        "2025-02": 1,
        "2025-04": 2,
        "2025-03": 4,
    }

    write_table(
        input_dir,
        "load_updates",
        [message(3, 2, "changes"), message(4, 2, "new")],
        "late",
    )
    assert refresh() == {
        "2025-01": (1, 1),
        "2025-02": (1, 0),
        "2025-03": (1, 1),
        "2025-04": (1, 1),
    }
