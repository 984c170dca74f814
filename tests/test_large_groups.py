"""Tests that quantiles, row numbering and joins are exact for any group size and spread skewed keys across tasks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratelane.operators import joins, quantiles, ranking
from ratelane.sources.scratch import materialize_summary, create_local_df
from tests.support import assert_same_rows, fail_on_call, physical_plan

QUANTILE_LEVELS = {
    "least": 0.0,
    "tenth": 0.1,
    "middle": 0.5,
    "upper": 0.75,
    "greatest": 1.0,
}


def assert_quantiles_match_numpy(spark, groups):
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    actual = quantiles.exact_quantiles(
        create_local_df(spark, rows, "key int, value double"), ["key"], QUANTILE_LEVELS
    ).collect()
    assert len(actual) == len(groups)
    for key, n, *values in actual:
        assert n == len(groups[key])
        tolerance = 1e-14 * np.abs(groups[key]).max()
        assert values == pytest.approx(
            np.quantile(groups[key], list(QUANTILE_LEVELS.values())),
            rel=0,
            abs=tolerance,
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e300, 1e300, allow_subnormal=False), min_size=1),
        min_size=1,
    )
)
def test_quantiles_match_numpy(spark, groups):
    assert_quantiles_match_numpy(spark, groups)


def test_multi_pass_quantiles_are_exact_for_close_and_duplicate_values(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "STEPS_PER_INTERVAL", 8)
    rng = np.random.default_rng(0)
    assert_quantiles_match_numpy(
        spark,
        [
            1e9 + rng.random(2000),
            rng.integers(-2, 3, 999),
            [0.0, -0.0, 5e-324, 1.0],
            [7],
        ],
    )


def test_quantiles_treat_weights_as_frequencies(spark):
    df = create_local_df(
        spark,
        [(0, 1.0, 3), (0, 1.001, 1), (0, 1.002, 4)],
        "key int, value double, times long",
    )
    actual = quantiles.exact_quantiles(
        df, ["key"], quantiles.MEDIAN, weight="times"
    ).first()
    assert (actual.n, actual.median) == (8, pytest.approx(1.0015))


@pytest.fixture
def lopsided(spark):
    """A skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "hash(id) AS score"
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_distributed_row_position_matches_window_row_number(lopsided, as_if_huge, by):
    order = [F.desc("score"), "id"]
    position = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long") - 1
    )
    assert_same_rows(
        ranking.with_row_position(lopsided, by, order),
        lopsided.withColumn("position", position),
    )


def test_top_n_applies_partial_limit_before_shuffle(lopsided):
    plan = physical_plan(ranking.top_n_per_group(lopsided, ["key"], ["score"], 2))
    assert plan.index("Exchange") < plan.index("row_number(), 2, Partial")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, lopsided, as_if_huge, how):
    right = spark.range(600).selectExpr("id % 400 AS key", "-id AS detail")
    salted = joins.salted_join(lopsided, right, ["key"], how)
    assert "_share" in physical_plan(salted)
    assert_same_rows(salted, lopsided.join(right, "key", how))


def test_salted_join_spreads_duplicate_hot_key_rows_across_tasks(spark, as_if_huge):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    duplicates = session.range(0, 800, 1, 16).selectExpr("id DIV 1000 AS key")
    joined = joins.salted_join(duplicates, session.range(5).toDF("key"), ["key"])
    task_counts = joined.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert task_counts.sum() == 800 and task_counts.max() <= 400


def test_tiled_join_balances_key_skewed_on_both_sides(spark):
    left = spark.range(0, 4500, 1, 1).selectExpr(
        "if(id < 1500, 0, id) AS key", "id AS line"
    )
    right = spark.range(0, 3000, 1, 1).selectExpr(
        "if(id < 1000, 0, id) AS key", "id AS file"
    )
    task_counts = (
        joins.tiled_join(left, right, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert (
        task_counts.sum() == 1500 * 1000 + 1500
        and len(task_counts) == 8
        and task_counts.max() < 2 * task_counts.median()
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_distributed_prefix_sum_matches_window_sum(lopsided, by):
    prefix_sum = F.sum("score").over(Window.partitionBy(*by).orderBy("id")) - F.col(
        "score"
    )
    actual = ranking.with_exclusive_prefix_sum(lopsided, by, ["id"], F.col("score"))
    assert_same_rows(actual, lopsided.withColumn("before", prefix_sum))


def test_materialize_summary_keeps_only_small_results_local(spark, as_if_huge):
    assert materialize_summary(spark.range(3)).isLocal()
    large_summary = materialize_summary(spark.range(4))
    assert not large_summary.isLocal() and large_summary.count() == 4


def test_column_medians_are_exact_and_keyed_by_column_index(spark, monkeypatch):
    dtypes = []
    fail_on_call(
        monkeypatch,
        quantiles,
        "exact_quantiles",
        when=lambda unpivoted, *_: dtypes.extend(unpivoted.dtypes),
    )
    df = spark.range(1000).selectExpr(
        "id AS `a.b`", "if(id < 7, 1e9 + id, NULL) AS gappy", "double(NULL) AS empty"
    )
    assert quantiles.column_medians(df, df.columns) == {
        "a.b": 499.5,
        "gappy": 1e9 + 3,
        "empty": None,
    }
    assert [dtype for _, dtype in dtypes] == ["int", "double"]
