"""Tests for trees against a recursive reference implementation, and for forest and boosting holdout accuracy."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelane.jobs import engineering
from ratelane.jobs.results_sql import TRAINING_MATRIX
from ratelane.models import boosting
from ratelane.models.boosting import Boosting
from ratelane.sources.outputs import Outputs
from ratelane.sources.scratch import create_local_df
from tests.support import run_sql

CASE_SCHEMA = "fit int, load_id string, known boolean, target double, bins array<short>"
ARROW_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
FAST_BOOSTING_PARAMS = Boosting(
    n_trees=12, max_depth=4, learning_rate=0.25, row_share=0.7, feature_share=0.7
)


def reference_tree_predictions(bins, targets, params, depth=0):
    """Return each row's leaf mean, using an exhaustive split search at every node."""
    splits = [
        bins[:, feature] <= bin
        for feature in range(bins.shape[1])
        for bin in np.unique(bins[:, feature])
    ]
    splits = [
        left
        for left in splits
        if min(left.sum(), (~left).sum()) >= params.min_leaf_rows
    ]
    predictions = np.full(len(targets), targets.mean())
    if splits and depth != params.max_depth and len(targets) >= params.min_split_rows:
        left = min(
            splits,
            key=lambda left: sum(
                child.sum() * targets[child].var() for child in (left, ~left)
            ),
        )
        for child in left, ~left:
            predictions[child] = reference_tree_predictions(
                bins[child], targets[child], params, depth + 1
            )
    return predictions


@pytest.fixture(scope="module")
def curved(spark):
    """A dataset whose target is nonlinear in two features, plus a noise feature and a constant feature."""
    rng = np.random.default_rng(4)
    a, b, noise = rng.uniform(-2, 2, (3, 2500))
    targets = a * a + np.sign(b) + rng.normal(0, 0.3, 2500)
    rows = zip(
        map(str, range(2500)),
        np.arange(2500) < 2000,
        targets,
        a,
        b,
        noise,
        [1.0] * 2500,
    )
    schema = "load_id string, train boolean, target double, a double, b double, noise double, constant double"
    return create_local_df(spark, rows, schema)


def rmse(predictions):
    return predictions.selectExpr("sqrt(avg(pow(target - output, 2)))").first()[0]


@pytest.fixture(scope="module")
def vectors(curved):
    return boosting.training_vectors(curved, curved.columns[3:], 2500)


def test_boosting_with_deep_leaf_limited_trees_approaches_noise_floor(curved, vectors):
    params = Boosting(
        n_trees=25, max_depth=6, learning_rate=0.2, max_leaves=31, max_bins=256
    )
    model = boosting.fit(vectors.where("train"), params)
    assert rmse(model.with_output(vectors.where("NOT train"))) < 0.35
    train_rmses = model.rmse_by_round(vectors.where("train"))
    assert len(train_rmses) == model.n_trees == 25 and (np.diff(train_rmses) < 0).all()
    max_leaves, max_depth = model.largest_shape()
    assert 17 <= max_leaves <= 31 and max_depth == 6
    counts = model.split_counts(curved.columns[3:])
    assert (
        sum(counts.values()) == sum(tree.numNodes // 2 for tree in model.model.trees)
        and counts["constant"] == 0
    )


def test_max_leaves_has_no_effect_when_implied_by_max_depth(vectors):
    base = Boosting(n_trees=3, max_depth=3, learning_rate=0.3)
    limited = replace(base, max_leaves=8)
    assert boosting.fit(vectors, limited).rmse_by_round(vectors) == boosting.fit(
        vectors, base
    ).rmse_by_round(vectors)
    assert limited.lineage() == base.lineage() != replace(base, max_leaves=7).lineage()


def test_boosting_round_adds_learning_rate_times_mean_leaf_residual(vectors):
    params = Boosting(n_trees=4, max_depth=2, learning_rate=0.3)
    round_3, round_4 = (
        boosting.fit(vectors, replace(params, n_trees=n)).with_output(vectors)
        for n in (3, 4)
    )
    previous = round_3.selectExpr("load_id", "output AS before")
    leaves = round_4.join(previous, "load_id").groupBy(
        F.expr("round(output - before, 9)")
    )
    updates, residuals = np.array(
        leaves.agg(F.expr("avg(target - before)")).collect()
    ).T
    np.testing.assert_allclose(updates, 0.3 * residuals, atol=1e-8)


@pytest.fixture(scope="module")
def errors_of_the_median(sample_dir):
    matrix = run_sql(sample_dir, TRAINING_MATRIX).to_pandas()
    rates = np.expm1(matrix.target)
    train = matrix.side == "train"
    return (rates[~train] - rates[train].median()).abs()


@pytest.fixture(scope="module")
def engineered_dir(spark, sample_dir, tmp_path_factory):
    return engineering.locate_engineered(
        sample_dir, Outputs(spark, str(tmp_path_factory.mktemp("engineered")))
    ).folder


def test_large_training_set_is_partitioned_into_few_full_task_waves(spark, curved):
    cores = spark.sparkContext.defaultParallelism
    for rows_per_core, waves in (1_300_000, 1), (2_100_000, 2):
        partitioned = boosting.training_vectors(
            curved, curved.columns[3:], rows_per_core * cores
        )
        assert (
            partitioned.rdd.getNumPartitions() == waves * cores
            and partitioned.count() == 2500
        )
