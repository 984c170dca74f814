"""Tests for KNN and regression imputation against brute-force reference implementations."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelane.errors import DataQualityError
from ratelane.jobs.engineering import engineer_loads, imputation_comparison
from ratelane.operators import imputation, kd_tree, neighbours
from ratelane.plans.estimates import approx_impute_neighbours
from ratelane.plans.imputation import impute_chained, strategy_densities
from ratelane.schemas import IMPUTABLE_MEASURES, LOAD_MEASURES
from ratelane.sources.scratch import create_local_df
from ratelane.sources.tables import read_table
from tests.support import (
    SimulatedInterruption,
    fail_on_call,
    create_input_df,
    load,
    physical_plan,
    read_published_csv,
    read_pandas,
    write_table,
)


def distances(points, query, scales=1):
    squared_diffs = np.square((points - query) / scales)
    with np.errstate(invalid="ignore"):
        return sum(np.nan_to_num(squared_diffs).T) / np.isfinite(squared_diffs).sum(
            axis=1
        )


def nearest_donors(loads):
    """For each missing value, yield (load_id, column) and the donor distances indexed by id, nearest first."""
    measures = loads.set_index("load_id").sort_index()[LOAD_MEASURES]
    for name in IMPUTABLE_MEASURES:
        donors = measures[measures[name].notna()]
        for load_id, query in measures[measures[name].isna()].iterrows():
            donor_distances = donors.assign(
                apart=distances(donors.to_numpy(), query.to_numpy())
            )["apart"]
            yield (load_id, name), donor_distances.dropna().sort_values(kind="stable")


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    size=st.integers(1, 700),
    values=st.sampled_from([2, 5, 1000]),
    count=st.integers(1, 70),
    seed=st.integers(0),
)
def test_kd_tree_matches_brute_force(size, values, count, seed):
    rng = np.random.default_rng(seed)
    scales = np.array([1, 3, 0.1, 7])
    points, queries = (
        rng.integers(0, values, (n, 4)).astype(float) for n in (size, 20)
    )
    points[:, 3] = np.nan
    queries[rng.random(queries.shape) < 0.3] = np.nan
    matches = kd_tree.KdTree(points, scales).nearest(
        queries, count, np.full(20, np.inf), reach_share=1
    )
    for i, query in enumerate(queries):
        point_distances = distances(points, query, scales)
        expected = point_distances.argsort(kind="stable")[
            : min(count, np.isfinite(point_distances).sum())
        ]
        assert matches.point[matches.seeker == i].tolist() == expected.tolist()


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Loads on a coarse grid to force distance ties, with random nulls, a multi-column outage and 1/3 duplicates."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(4000):
        row = load(f"L{rng.integers(10**9)}-{i}")
        if i % 3:
            row |= {
                name: row[name] + 100.0 * rng.integers(-9, 9)
                for name in ("distance", "weight", "posted_rate")
            }
            row["market_index"] = rng.random()
        if i % 20 == 0:
            row |= dict.fromkeys(["weight", "market_index", "distance"])
        rows.append(row | {name: None for name in LOAD_MEASURES if rng.random() < 0.03})
    rows.append(load("knows nothing", **dict.fromkeys(LOAD_MEASURES)))
    return write_table(tmp_path_factory.mktemp("crowded"), "loads", rows)


@pytest.mark.parametrize(
    "region_donors", [400, 60], ids=["whole regions", "regions divided again"]
)
def test_knn_join_is_exact_across_many_regions(
    spark, crowded_dir, as_if_huge, monkeypatch, region_donors
):
    monkeypatch.setattr(neighbours, "REGION_DONORS", (region_donors, region_donors))
    imputed = imputation.neighbour_fills(
        read_table(spark, crowded_dir, "loads"), IMPUTABLE_MEASURES
    ).collect()
    expected = {
        cell: list(dists.index[:5])
        for cell, dists in nearest_donors(read_pandas(crowded_dir, "loads"))
    }
    assert {
        (row.load_id, row.column_name): row.donor_ids for row in imputed
    } == expected


def test_query_fanout_and_region_size_stay_bounded_as_donors_outgrow_sample(
    spark, monkeypatch
):
    limits = {
        "REGION_DONORS": (256, 256),
        "SAMPLE_ROWS": (160, 160),
        "SAMPLE_ROWS_PER_REGION": 128,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(neighbours, name, limit)
    cogroup_calls = []
    fail_on_call(
        monkeypatch,
        neighbours,
        "bounded_cogroup",
        when=lambda *args: cogroup_calls.append(args),
    )

    def measure_fanout_and_max_region_size(n_donors):
        points = spark.range(n_donors).selectExpr(
            "string(id)", "hash(id) AS x", "hash(-id, 1) AS y", "1D AS value"
        )
        matches = neighbours.nearest_neighbours(
            points.where("id < 300"), points, [], {"x": 1.0, "y": 1.0}, 5
        )
        assert matches.where("donor_ids[0] = id").count() == 300
        queries, donors, region_key = cogroup_calls[-1]
        return (
            queries.count() / 300,
            donors.groupBy(region_key).count().groupBy().max("count").first()[0],
        )

    (base_fanout, _), (scaled_fanout, max_region_size) = map(
        measure_fanout_and_max_region_size, [3000, 30_000]
    )
    assert scaled_fanout < 1.3 * base_fanout and max_region_size < 2 * 256


@pytest.mark.parametrize("tables", ["sample_dir", "crowded_dir"])
def test_approximate_knn_has_high_recall(spark, request, monkeypatch, tables):
    monkeypatch.setattr(neighbours, "REGION_DONORS", (300, 300))
    folder = request.getfixturevalue(tables)
    loads = read_pandas(folder, "loads")
    ground_truth = dict(nearest_donors(loads))
    loads_by_id = loads.set_index("load_id")
    imputed = approx_impute_neighbours(spark, folder).collect()
    hits = []
    assert len(imputed) == len(ground_truth)
    for load_id, name, donor_ids, filled_value in imputed:
        donor_distances = ground_truth[load_id, name]
        assert len(set(donor_ids)) == min(5, len(donor_distances))
        assert donor_distances[donor_ids].is_monotonic_increasing
        assert filled_value == pytest.approx(
            loads_by_id.loc[donor_ids or loads_by_id.index, name].mean()
        )
        hits += list(donor_distances[donor_ids] <= donor_distances[:5].max())
    assert np.mean(hits) > 0.95


def test_impute_with_few_or_no_donors(spark):
    rows = [load("a", weight=None), load("b", weight=10.0), load("c", weight=30.0)]
    loads = create_input_df(
        spark, "loads", [row | {"market_index": None} for row in rows]
    )
    for strategy, expected in {
        "mean": 20,
        "median": 20,
        "mode": 10,
        "knn": 20,
        "iterative": 20,
    }.items():
        imputed = (
            imputation.impute(loads, IMPUTABLE_MEASURES, strategy)
            .orderBy("load_id")
            .collect()
        )
        assert [(row.weight, row.market_index) for row in imputed] == [
            (expected, None),
            (10, None),
            (30, None),
        ]


def test_engineer_loads_fails_without_writing_if_missing_values_remain(spark, tmp_path):
    folder = write_table(
        tmp_path / "in",
        "loads",
        [load("a", weight=None), load("b", weight=float("nan"))],
    )
    with pytest.raises(DataQualityError, match="weight"):
        engineer_loads(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "engineered").exists()


def reference_bayesian_ridge(x, y):
    x, y = x - x.mean(axis=0), y - y.mean()
    noise_precision = 1 / max(y.var(), 1e-12)
    prior_precision = 1.0
    for _ in range(300):
        covariance = np.linalg.inv(
            noise_precision * x.T @ x + prior_precision * np.eye(x.shape[1])
        )
        weights = noise_precision * covariance @ x.T @ y
        effective_dof = x.shape[1] - prior_precision * np.trace(covariance)
        prior_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            np.sum((y - x @ weights) ** 2) + 2e-6
        )
    return weights


def reference_chained_imputation(measures, tolerance=1e-3):
    """Run chained regression imputation in memory, updating the matrix after every fit."""
    missing = measures.isna().to_numpy()
    matrix = measures.fillna(measures.mean()).to_numpy()
    for iteration in range(1, 11):
        previous = matrix.copy()
        for column in missing.sum(axis=0).argsort(kind="stable"):
            predictors = np.delete(matrix, column, axis=1)
            observed = ~missing[:, column]
            weights = reference_bayesian_ridge(
                predictors[observed], matrix[observed, column]
            )
            centred = predictors[~observed] - predictors[observed].mean(axis=0)
            matrix[~observed, column] = (
                matrix[observed, column].mean() + centred @ weights
            )
        if (
            np.abs(matrix - previous).sum(axis=1).max()
            < tolerance * measures.abs().max().max()
        ):
            break
    return measures.assign(**dict(zip(measures, matrix.T))), iteration


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_chained_imputation_matches_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected, _ = reference_chained_imputation(
        read_pandas(folder, "loads").set_index("load_id")[LOAD_MEASURES]
    )
    actual = (
        impute_chained(spark, folder)
        .toPandas()
        .set_index("load_id")
        .loc[expected.index]
    )
    np.testing.assert_allclose(
        actual[IMPUTABLE_MEASURES], expected[IMPUTABLE_MEASURES], rtol=1e-6
    )


def test_imputation_comparison_reports_stats_per_strategy(spark, awkward_dir, tmp_path):
    loads = read_pandas(awkward_dir, "loads")
    measures = loads.set_index("load_id")[LOAD_MEASURES]
    donors = dict(nearest_donors(loads))
    chained_imputed, _ = reference_chained_imputation(measures)
    rows = imputation_comparison(spark, awkward_dir, str(tmp_path)).collect()
    assert len(rows) == 10
    for strategy, name, *stats in rows:
        column = measures[name]
        missing_ids = column.index[column.isna()]
        imputed = {
            "mean": [column.mean()] * len(missing_ids),
            "median": [column.median()] * len(missing_ids),
            "mode": [column.mode()[0]] * len(missing_ids),
            "knn": [
                column[donors[load_id, name].index[:5]].mean()
                for load_id in missing_ids
            ],
            "iterative": chained_imputed.loc[missing_ids, name],
        }[strategy]
        expected = [
            len(missing_ids),
            np.mean(imputed),
            np.std(imputed, ddof=1),
            min(imputed),
            max(imputed),
        ]
        assert stats == pytest.approx(expected, rel=1e-5, abs=1e-9)
    assert {
        row.imputed_std
        for row in rows
        if row.strategy in imputation.CONSTANT_STRATEGIES
    } == {0}
    written = read_published_csv(tmp_path, "imputation_comparison")
    assert sorted(written.imputed_mean) == pytest.approx(
        sorted(round(row.imputed_mean, 4) for row in rows), abs=1e-9
    )


def test_strategy_densities_count_every_imputed_value(spark, awkward_dir):
    loads = read_pandas(awkward_dir, "loads")
    series = (
        strategy_densities(spark, awkward_dir)
        .toPandas()
        .groupby(["column_name", "series"])
    )
    assert len(series) == 12
    for (name, strategy), bins in series:
        assert (
            bins.n.sum()
            == (
                loads[name].notna() if strategy == "observed" else loads[name].isna()
            ).sum()
        )
        area = 0 if strategy in imputation.CONSTANT_STRATEGIES else 1
        assert (bins.density * bins.bin_width).sum() == pytest.approx(area)


@pytest.mark.parametrize("n_donors", [10**8, 10**10])
def test_region_and_sample_sizes_stay_bounded_for_large_donor_counts(
    spark, monkeypatch, n_donors
):
    sizes = []
    fail_on_call(
        monkeypatch,
        neighbours,
        "_draw_regions",
        when=lambda _, __, donors, search: sizes.append(donors),
    )
    fail_on_call(
        monkeypatch,
        neighbours,
        "_Regions",
        when=lambda _, sampled, search: sizes.append(sampled) or True,
    )
    points = spark.range(9).selectExpr(
        "string(id) AS id", "'van' AS kind", "double(id) AS weight", "1D AS value"
    )
    with pytest.raises(SimulatedInterruption):
        neighbours.nearest_neighbours(
            points, points, ["kind"], {"weight": 1.0}, 5, n_donors=n_donors
        )
    donors_per_region, samples_per_region = sizes
    assert (
        donors_per_region < 100_000
        and samples_per_region * n_donors / donors_per_region < 300_000
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_kd_tree_memory_is_bounded_for_queries_missing_the_split_axis():
    rng = np.random.default_rng(6)
    points = rng.random((1 << 15, 2)) * [1e9, 1]
    queries = rng.random((400, 2)) * [np.nan, 1]
    tree = kd_tree.KdTree(points, np.ones(2))
    matches, peak_bytes = measure_peak_memory(
        lambda: tree.nearest(queries, 5, np.full(400, np.inf), reach_share=1)
    )
    assert peak_bytes < 8 << 20
    for i in range(0, 400, 20):
        assert (
            matches.point[matches.seeker == i].tolist()
            == distances(points, queries[i]).argsort()[:5].tolist()
        )


def test_region_search_keeps_only_top_k_per_query_across_missingness_patterns():
    def build_points_table(x):
        ids = np.arange(len(x))
        return pa.table(
            {
                "id": ids,
                "print": ids,
                "value": ids,
                "block": [""] * len(x),
                "x": x.tolist(),
            }
        )

    # Each missingness pattern has closer donors than the previous one, so every pattern improves the running top k.
    patterns = [
        [np.nan if pattern >> axis & 1 else 50.0 - pattern for axis in range(5)]
        for pattern in range(30)
    ]
    donors = build_points_table(np.repeat(patterns, range(34, 4, -1), axis=0))
    queries = build_points_table(np.zeros((12_000, 5))).append_column(
        "reach", pa.repeat(np.inf, 12_000)
    )
    search_spec = neighbours._SearchSpec(np.ones(5), 5, 1.0)
    matches, peak_bytes = measure_peak_memory(
        lambda: neighbours._search_region(queries, donors, [], search_spec)
    )
    assert matches["donor_id"].to_pylist() == donors["id"].to_pylist()[-5:] * 12_000
    assert peak_bytes < 30 << 20


def test_kd_tree_prunes_leaves_outside_search_radius(monkeypatch):
    rng = np.random.default_rng(7)
    compared_leaves = []
    points = rng.random((1 << 14, 1)) * [1e6, 1]
    queries = points[:50] * [np.nan, 1]
    tree = kd_tree.KdTree(points, np.ones(2))
    fail_on_call(
        monkeypatch,
        tree,
        "_compare",
        when=lambda _, query, leaf, *rest: compared_leaves.extend(leaf),
    )
    matches = tree.nearest(queries, 5, np.full(50, 1e-5), reach_share=1)
    assert matches.point.reshape(50, 5).tolist() == [
        distances(points, q).argsort()[:5].tolist() for q in queries
    ]
    assert len(compared_leaves) < 50 * 10


def test_search_inputs_mask_donor_columns_without_array_lookups(spark):
    rows = [
        ("full", 1.0, 2.0, 3.0),
        ("one", None, 2.0, 3.0),
        ("out", None, 2.0, None),
        ("both", None, None, 3.0),
    ]
    df = create_local_df(spark, rows, "load_id string, a double, b double, c double")
    queries, donors = imputation._build_search_inputs(
        df, df, ["a", "b"], ["a", "b", "c"], [], [["a", "c"]]
    )
    expected_queries = {
        ("one", "a", "a"),
        ("out", "a", "a c"),
        ("both", "a", "a"),
        ("both", "b", "b"),
    }
    assert sorted(queries.select("id", "column_name", "outage").collect()) == sorted(
        expected_queries
    )
    masked = (
        donors.where("id = 'full'").select("outage", "value", "a", "b", "c").collect()
    )
    assert sorted(masked) == [
        ("a", 1.0, None, 2.0, 3.0),
        ("a c", 1.0, None, 2.0, None),
        ("b", 2.0, 1.0, None, 3.0),
    ]
    plan = physical_plan(donors)
    assert (
        donors.count() == 5
        and "array_contains" not in plan
        and "array_join" not in plan
    )
