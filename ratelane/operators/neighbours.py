"""An exact k-nearest-neighbour join that avoids a cross join.

A bounded sample of the donors partitions space into regions with equal row counts, much like Spark's range
partitioning. The sample also bounds each query's search radius, since its true neighbours are no farther away than
its neighbours in the sample. Each donor is assigned to one region, each query is replicated to the few regions
within its radius, and its best matches across those regions are its neighbours. The sample affects only how the
work is distributed, not the result.

If there are too many donors for one bounded sample to produce small enough regions, each region is subdivided in
the same way, by tasks that receive a sample of only that region.
"""

import math
import sys
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelane.operators.joins import bounded_cogroup
from ratelane.operators.kd_tree import KdTree, nearest_matches, shrink_search_radius
from ratelane.operators.ranking import top_n_per_group
from ratelane.sources.scratch import checkpoint, create_local_df

# Target (min, max) donors per region. A task holds one region or the sample, so their sizes bound its memory use.
REGION_DONORS = (1 << 11, 1 << 16)
# Sample sizing: target (min, max) total rows, target rows per region, and the maximum sampling fraction.
SAMPLE_ROWS = (1 << 14, 1 << 18)
SAMPLE_ROWS_PER_REGION = 1 << 10
LARGEST_SAMPLE_SHARE = 0.2
# Points that occur at least this often in the sample have their excess duplicates dropped before the shuffle.
CROWDED_COPIES = 16
# Queries are processed in batches of this size, keeping only the best matches from each batch.
SEEKERS_AT_ONCE = 1 << 10
# Donors whose null pattern would fill less than this fraction of a region go to the catch-all region ``REST``.
RARE_SHARE = 1 / 8
REST = -1
# The cogroup keys for donors and queries, and the number of low bits appended to a region ID when subdividing.
PLACE, PART_BITS = ["block", "region"], 24

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_neighbours(
    queries: DataFrame,
    donors: DataFrame,
    within: Sequence[str],
    scales: Mapping[str, float],
    count: int,
    reach_share: float = 1.0,
    n_donors: int | None = None,
) -> DataFrame:
    """For each query, find the ``count`` nearest donors that match it on the string columns ``within``.

    Distance is the mean squared difference over the ``scales`` columns present in both rows, with each difference
    divided by its scale. Both inputs need a string ``id``, and donors also need a ``value``. The result contains
    ``within``, ``id``, ``donor_ids`` (nearest first, ties broken by smaller ID) and ``donor_mean``. Queries that share
    no non-null column with any donor are omitted. Pass ``n_donors`` to skip counting the donors; an estimate is fine.

    With ``reach_share`` below 1 the search is cheaper but approximate: a donor may be missed, but only if its
    distance exceeds that fraction of the distance to the farthest neighbour returned.
    """
    points = _as_points(donors, within, scales, ["value"])
    search = _SearchSpec(np.array(list(scales.values())), count, reach_share)
    n_points = max(n_donors or points.count(), 1)
    cores = points.sparkSession.sparkContext.defaultParallelism
    region_size = float(np.clip(n_points / (4 * cores), *REGION_DONORS))
    regions, hot_hashes = _draw_regions(points, n_points, region_size, search)
    if hot_hashes:
        hot_df = F.broadcast(
            create_local_df(donors.sparkSession, zip(hot_hashes), "print long")
        )
        capped_duplicates = top_n_per_group(
            points.join(hot_df, "print", "left_semi"), ["block", "x"], ["id"], count
        ).drop("place")
        points = points.join(hot_df, "print", "left_anti").unionByName(
            capped_duplicates
        )

    query_points = _as_points(queries, within, scales, within).withColumn(
        "reach", F.lit(math.inf)
    )
    routed_donors = _route_rows(points, regions.house)
    routed_queries = checkpoint(_route_rows(query_points, regions.visits))
    if regions.too_coarse:
        routed_donors, routed_queries = _subdivide_regions(
            routed_donors, routed_queries, region_size, search
        )
    candidates = bounded_cogroup(routed_queries, routed_donors, PLACE).applyInArrow(
        lambda region_queries, region_donors: _search_region(
            region_queries, region_donors, within, search
        ),
        f"{query_points.select(*within, 'id').schema.toDDL()}, distance double, donor_id string, value double",
    )

    nearest = top_n_per_group(
        candidates, [*within, "id"], ["distance", "donor_id"], count
    )
    ranked = nearest.groupBy(*within, "id").agg(
        F.expr("sort_array(collect_list((place, donor_id, value))) AS finds")
    )
    return ranked.selectExpr(
        *within,
        "id",
        "finds.donor_id AS donor_ids",
        "aggregate(finds.value, 0D, (total, value) -> total + value) / size(finds) AS donor_mean",
    )


def _as_points(
    df: DataFrame, within: Sequence[str], axes: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Build points with a blocking key ``block``, coordinates ``x``, their hash ``print`` and an ID salt ``lot``."""
    block = ", ".join(f"length({name}), ':', {name}" for name in within)
    x = ", ".join(f"coalesce(double({name}), double('NaN'))" for name in axes)
    valid_df = df.dropna(subset=list(within)).dropna("all", subset=list(axes))
    points = valid_df.selectExpr(
        "id",
        *extra_cols,
        f"concat({block}) AS block",
        f"array({x})::array<double> AS x",
    )
    salt = "shiftrightunsigned(xxhash64(id), 1) AS lot"
    return points.selectExpr("xxhash64(block, x) AS print", "*", salt, "0L AS region")


def _coordinates(points: pa.Table | pa.RecordBatch, n_dims: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(points["x"])).reshape(points.num_rows, n_dims)


def _group_by_block_and_null_pattern(
    points: pa.Table | pa.RecordBatch, x: np.ndarray
) -> Iterator[tuple[str, int, np.ndarray]]:
    """Yield (block, null pattern, row indices) for each combination present in ``points``."""
    patterns = np.isnan(x) @ (1 << np.arange(x.shape[1]))
    indexed = pa.table(
        {"block": points["block"], "pattern": patterns, "row": np.arange(len(x))}
    )
    groups = indexed.group_by(["block", "pattern"], use_threads=False).aggregate(
        [("row", "list")]
    )
    for block, pattern, rows in zip(
        groups["block"], groups["pattern"], groups["row_list"]
    ):
        yield block.as_py(), pattern.as_py(), rows.values.to_numpy()


def _iter_query_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + SEEKERS_AT_ONCE]
        for start in range(0, len(rows), SEEKERS_AT_ONCE)
    )


class _SearchSpec(NamedTuple):
    """Parameters of a nearest-neighbour search."""

    scales: np.ndarray
    count: int
    reach_share: float

    def trees(self, points: pa.Table) -> Iterator[tuple[str, int, np.ndarray, KdTree]]:
        """Build a tree per block and null pattern, largest first, keeping the first ``count`` copies of each point."""
        x = _coordinates(points, len(self.scales))
        hashes = points["print"].to_numpy()
        for block, pattern, rows in sorted(
            _group_by_block_and_null_pattern(points, x),
            key=lambda group: -len(group[2]),
        ):
            sorted_rows = rows[hashes[rows].argsort(kind="stable")]
            later = sorted_rows[self.count :]
            earlier = sorted_rows[: max(len(rows) - self.count, 0)]
            same_hash = hashes[later] == hashes[earlier]
            excess_duplicates = later[same_hash][
                ~(np.abs(x[later[same_hash]] - x[earlier[same_hash]]) > 0).any(axis=1)
            ]
            rows = np.setdiff1d(rows, excess_duplicates, assume_unique=True)
            yield block, pattern, rows, KdTree(x[rows], self.scales)


class _RegionTree(NamedTuple):
    """A k-d tree over the sample whose nodes at ``depth`` are regions, with IDs starting at ``first``."""

    tree: KdTree
    depth: int
    first: int


class _Regions:
    """A spatial partitioning built from a sample. ``too_coarse`` is set if its regions exceed the target size."""

    def __init__(
        self, sample: pa.Table, sampled_per_region: float, search: _SearchSpec
    ):
        self.search = search
        self.too_coarse = False
        n_regions = 0
        self.cuts: dict[str, dict[int, _RegionTree]] = {}
        for block, pattern, rows, tree in search.trees(sample):
            depth = min(
                tree.depth, math.ceil(math.log2(max(len(rows) / sampled_per_region, 1)))
            )
            is_rare = len(rows) < RARE_SHARE * sampled_per_region
            self.cuts.setdefault(block, {})[pattern] = _RegionTree(
                tree, depth, REST if is_rare else n_regions
            )
            self.too_coarse |= len(rows) >> depth > sampled_per_region
            n_regions += 1 << depth

    def house(self, donors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Assign each donor to exactly one region."""
        x = _coordinates(donors, len(self.search.scales))
        salts = donors["lot"].to_numpy()
        region = np.full(len(x), REST)
        for block, pattern, rows in _group_by_block_and_null_pattern(donors, x):
            if region_tree := self.cuts.get(block, {}).get(pattern):
                region[rows] = region_tree.first + region_tree.tree.node_of(
                    x[rows], region_tree.depth, (salts[rows] >> 10) / 2**53
                )
        yield _assign_subregion(donors, region)

    def visits(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Replicate each query, with its search radius, to every region that may contain one of its neighbours."""
        x = _coordinates(queries, len(self.search.scales))
        for block, _, group_rows in _group_by_block_and_null_pattern(queries, x):
            for rows in _iter_query_batches(group_rows):
                region_trees = self.cuts.get(block, {}).values()
                initial_radius = queries["reach"].to_numpy()[rows]
                for query_idx, region, radius in self._destinations(
                    region_trees, x[rows], initial_radius
                ):
                    yield _assign_subregion(
                        _replace_column(queries.take(rows[query_idx]), "reach", radius),
                        region,
                    )

    def _destinations(
        self, region_trees: Collection[_RegionTree], x: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (query index, region to search, search radius in that region)."""
        _, count, reach_share = self.search
        for region_tree in region_trees:
            radius = shrink_search_radius(
                radius, region_tree.tree.nearest(x, count, radius, reach_share), count
            )
        yield np.arange(len(x)), np.full(len(x), REST), radius
        for region_tree in (
            region_tree for region_tree in region_trees if region_tree.first != REST
        ):
            for query_idx, node in region_tree.tree.nodes_within(
                x, radius * reach_share, region_tree.depth
            ):
                # An approximate search skips regions, so the remaining ones may have too few donors within the radius.
                yield query_idx, region_tree.first + node, np.where(
                    reach_share == 1, radius[query_idx], np.inf
                )


def _replace_column(
    batch: pa.RecordBatch, name: str, values: np.ndarray
) -> pa.RecordBatch:
    return batch.set_column(
        batch.schema.get_field_index(name), batch.schema.field(name), pa.array(values)
    )


def _assign_subregion(batch: pa.RecordBatch, subregion: np.ndarray) -> pa.RecordBatch:
    return _replace_column(
        batch, "region", (batch["region"].to_numpy() << PART_BITS) + subregion
    )


def _route_rows(
    df: DataFrame, route: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: chain.from_iterable(map(route, batches)), df.schema
    )


def _subdivide_regions(
    donors: DataFrame, queries: DataFrame, region_size: float, search: _SearchSpec
) -> tuple[DataFrame, ...]:
    """Split each region using its own sample, and reroute donors and queries to the resulting subregions."""
    fraction = min(SAMPLE_ROWS_PER_REGION / region_size, 1.0)
    # Rehash the salts: they were used to break ties between regions, so they are no longer uniform within one.
    donors = checkpoint(
        donors.withColumn("lot", F.shiftrightunsigned(F.xxhash64("lot"), 1))
    )
    sample = checkpoint(
        donors.sample(fraction, seed=1).select(*PLACE, "x", "print", "id")
    )

    def reroute(df: DataFrame, route: Callable) -> DataFrame:
        def route_to_subregions(group: pa.Table, region_sample: pa.Table) -> pa.Table:
            # Sort the sample so that every task splits a region identically, regardless of input order.
            subregions = _Regions(
                region_sample.sort_by("id"), region_size * fraction, search
            )
            group = group.select(columns).combine_chunks()
            routed_batches = chain.from_iterable(
                route(subregions, batch) for batch in group.to_batches()
            )
            return pa.Table.from_batches(routed_batches, group.schema)

        columns = df.columns
        return bounded_cogroup(df, sample, PLACE).applyInArrow(
            route_to_subregions, df.schema
        )

    return reroute(donors, _Regions.house), checkpoint(
        reroute(queries, _Regions.visits)
    )


def _draw_regions(
    points: DataFrame, n_points: int, region_size: float, search: _SearchSpec
) -> tuple[_Regions, list[int]]:
    """Sample the donors and return the regions along with the hashes of heavily duplicated points."""
    fraction = min(
        np.clip(SAMPLE_ROWS_PER_REGION * n_points / region_size, *SAMPLE_ROWS)
        / n_points,
        LARGEST_SAMPLE_SHARE,
    )
    sample = (
        points.sample(float(fraction), seed=0).select("block", "x", "print").toArrow()
    )
    hashes, counts = np.unique(sample["print"].to_numpy(), return_counts=True)
    regions = _Regions(sample, region_size * fraction, search)
    return regions, hashes[counts >= CROWDED_COPIES].tolist()


def _search_region(
    queries: pa.Table, donors: pa.Table, within: Sequence[str], search: _SearchSpec
) -> pa.Table:
    """Find each query's nearest donors in one region, returning one row per (query, donor) pair."""
    donors = donors.sort_by("id")
    trees = list(search.trees(donors))
    x = _coordinates(queries, len(search.scales))
    radii = queries["reach"].to_numpy()
    batch_matches = []
    for batch_idx in _iter_query_batches(np.arange(len(x))):
        radius, tree_matches = radii[batch_idx], []
        for _, _, rows, tree in trees:
            matches = tree.nearest(
                x[batch_idx], search.count, radius, search.reach_share
            )
            radius = shrink_search_radius(radius, matches, search.count)
            tree_matches.append(
                matches._replace(
                    seeker=batch_idx[matches.seeker], point=rows[matches.point]
                )
            )
        batch_matches.append(nearest_matches(tree_matches, search.count))
    query_idx, donor_idx, distance = nearest_matches(batch_matches, search.count)
    query_rows = queries.select([*within, "id"]).take(query_idx)
    donor_rows = donors.select(["id", "value"]).take(donor_idx)
    names = [*query_rows.column_names, "distance", "donor_id", "value"]
    return pa.table([*query_rows.columns, distance, *donor_rows.columns], names=names)
