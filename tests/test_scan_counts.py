"""Tests that jobs scan their input a bounded number of times."""

import pytest

from ratelane.jobs import engineering
from ratelane.operators import imputation
from ratelane.schemas import IMPUTABLE_MEASURES
from ratelane.sources.scratch import materialize_summary
from ratelane.sources.tables import read_table


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_large_summary_is_computed_once(spark, as_if_huge):
    df, rows_read = with_read_counter(spark.range(400))
    assert (
        materialize_summary(df.groupBy("id").count()).count() == rows_read.value == 400
    )


@pytest.mark.parametrize("module, job, most", [(engineering, "engineer_loads", 10)])
def test_job_stays_within_scan_limit(spark, sample_dir, monkeypatch, module, job, most):
    loads = read_table(spark, sample_dir, "loads")
    df, rows_read = with_read_counter(loads)
    monkeypatch.setattr(module, "require_tables", lambda *_: [df])
    getattr(module, job)(spark, sample_dir).collect()
    assert rows_read.value <= most * loads.count()


def test_knn_imputation_scans_input_at_most_five_times(spark, sample_dir):
    df, rows_read = with_read_counter(read_table(spark, sample_dir, "loads"))
    assert (
        5 * len(imputation.impute(df, IMPUTABLE_MEASURES, "knn").collect())
        >= rows_read.value
    )
