"""Exact top-k nearest neighbor search over large sets of query and candidate vectors.

Both sides are hash-partitioned into bounded-size blocks, and each (query block, candidate block) pair is searched as a
separate group (see ``segment_bounds``). Neither side is broadcast, and each group emits at most k matches per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratelane.llm.segment_bounds import Block, best_matches
from ratelane.operators.ranking import top_n_per_group
from ratelane.session import task_count

METRICS = ("inner_product", "squared_distance")
# Approximate maximum number of vector components per block.
BLOCK_COMPONENTS = 1 << 20


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to k best candidates per query, as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Candidates are ranked by highest inner product or lowest squared distance, with ties broken by smaller id. A query
    never matches its own id. Integer vectors are scored as 64-bit integers, all others as doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including empty
    ones, are zero-padded. Queries are deduplicated but candidates are not; different queries with the same id share
    one ranking. Other columns are ignored, and empty input returns no rows.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(
            f"k must be at least 1, and the metric one of {', '.join(METRICS)}"
        )
    by_distance = metric == "squared_distance"
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = (
        _filter_valid_vectors(df, id_col, vector_col, numeric_type)
        for df in (queries, candidates)
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        columns = ["query_id", "match_id", "score"]
        if not (len(query_table) and len(candidate_table)):
            return pa.table(
                [
                    query_table["id"][:0],
                    candidate_table["id"][:0],
                    pc.list_flatten(query_table["vector"])[:0],
                ],
                columns,
            )
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, candidate_table)
        )
        return pa.table(
            list(
                best_matches(
                    _to_block(query_table, dim),
                    _to_block(candidate_table, dim),
                    k,
                    by_distance,
                )
            ),
            columns,
        )

    n_query_blocks = _block_count(queries, 1)
    n_candidate_blocks = _block_count(
        candidates, math.ceil(task_count(queries.sparkSession) / n_query_blocks)
    )
    query_tiles = _group_into_tiles(
        queries.distinct(),
        ("query_block", n_query_blocks),
        ("candidate_block", n_candidate_blocks),
    )
    candidate_tiles = _group_into_tiles(
        candidates,
        ("candidate_block", n_candidate_blocks),
        ("query_block", n_query_blocks),
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, f"query_id long, match_id long, score {numeric_type}"
    )
    top_matches = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "match_id"], k
    )
    score = F.abs("score") if by_distance else F.col("score")
    return top_matches.select(
        "query_id",
        F.col("place").alias("rank"),
        F.col("match_id").alias(id_col),
        score.alias("score"),
    )


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast(f"array<{numeric_type}>")
    ).toDF("id", "vector")
    return df.filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _block_count(df: DataFrame, min_blocks: int) -> int:
    n_rows, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(min_blocks, math.ceil(n_rows * (dim or 1) / BLOCK_COMPONENTS))


def _group_into_tiles(
    df: DataFrame, this_side: tuple[str, int], other_side: tuple[str, int]
) -> GroupedData:
    """Hash each row into a block, replicate it for every block of the other side, and group by block pair."""
    (block_col, n_blocks), (other_block_col, n_other_blocks) = this_side, other_side
    bucketed = df.withColumn(
        block_col, F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks)).cast("int")
    )
    replicated = bucketed.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )
    tile_cols = sorted([block_col, other_block_col])
    # This stage is CPU-bound, so set an explicit partition count to stop AQE from coalescing partitions by size.
    return replicated.repartition(task_count(df.sparkSession), *tile_cols).groupBy(
        *tile_cols
    )


def _to_block(table: pa.Table, dim: int) -> Block:
    components = pc.list_flatten(table["vector"]).to_numpy()
    vectors = np.zeros((len(table), dim), components.dtype)
    vectors[
        np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    ] = components
    return Block(table["id"].to_numpy(), vectors)
