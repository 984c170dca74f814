"""Skew-resistant joins that stay balanced when a hot key accounts for much of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from ratelane.session import task_count
from ratelane.sources.scratch import materialize_summary

# Keys with more rows than this are salted across several tasks.
ROWS_PER_TASK = 1_000_000
# Key counts are estimated from a sample that contains about this many rows for a key at that threshold.
DRAWN_PER_TASK = 200
# Approximate maximum number of probe rows in each cogroup passed to a Python UDF.
VISITORS_PER_GROUP = 1 << 15
# Cogroups vary widely in cost, so run several waves of smaller tasks to balance the load.
WAVES = 3
# Many-to-many joins are split into tiles with about this many rows from each side.
TILE_ROWS = 128
# Maximum Bloom filter size in 64-bit words, so it can be broadcast regardless of the number of keys.
SIEVE_WORDS = 1 << 18


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the result of ``materialize_summary`` if it passed the size check."""
    return (
        F.broadcast(materialized_df) if materialized_df.isLocal() else materialized_df
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Each key sets three bits in one word of a Bloom filter. The false positive rate grows with the number of keys.
    """
    word_index = F.pmod(F.xxhash64(on), F.lit(SIEVE_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({on}), {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a table with few rows per key, salting hot keys across several tasks.

    The salt combines a hash of the row with its source partition ID, so it spreads even duplicate rows and is
    stable across task retries. The ``table`` rows for a hot key are replicated once per salt value.
    ``how`` must be a join type that never emits unmatched ``table`` rows. Key counts are estimated from ``keys`` if
    given, which avoids computing ``df`` twice. The estimates affect only load balancing, not the result.
    """
    fraction = min(1.0, DRAWN_PER_TASK / ROWS_PER_TASK)
    sampled_keys = (df if keys is None else keys).select(*on).sample(fraction, seed=0)
    salt_counts = sampled_keys.groupBy(F.xxhash64(*on).alias("_key")).agg(
        F.ceil(F.count("*") / (fraction * ROWS_PER_TASK)).alias("_shares")
    )
    hot_keys = materialize_summary(salt_counts.where(F.col("_shares") > 1))
    if hot_keys.isEmpty():
        return df.join(table, list(on), how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.withColumn("_key", F.xxhash64(*on)).join(
            broadcast_if_small(hot_keys), "_key", "left"
        )

    n_salts = F.coalesce("_shares", F.lit(1))
    salt = F.pmod(F.hash(*df.columns).cast("long") + F.spark_partition_id(), n_salts)
    salted = with_salt_count(df).select(*df.columns, salt.alias("_share"))
    replicated = with_salt_count(table).select(
        *table.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_share")
    )
    return salted.join(replicated, [*on, "_share"], how).drop("_share")


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary to ``df``, using a broadcast join if it is small and a salted join otherwise."""
    materialized_df = materialize_summary(summary)
    if materialized_df.isLocal() or df.isStreaming:
        return df.join(broadcast_if_small(materialized_df), list(on), how)
    return salted_join(df, materialized_df, on, how)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join distinct rows whose keys may be skewed on both sides, balancing tasks by output size.

    On each side, the rows for a key are hashed into buckets. Each pair of buckets is joined as a separate tile.
    """

    def count_buckets(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*on).agg(F.ceil(F.count("*") / TILE_ROWS).alias(name))

    bucket_counts = materialize_summary(
        count_buckets(left, "_left").join(count_buckets(right, "_right"), list(on))
    )
    tile_keys = [*on, "_left", "_right"]

    def to_tiles(side: DataFrame, own_col: str, other_col: str) -> DataFrame:
        bucketed = join_summary(side, bucket_counts, on).withColumn(
            own_col, F.pmod(F.xxhash64(*side.columns), own_col)
        )
        replicated = bucketed.withColumn(
            other_col, F.expr(f"explode(sequence(0, {other_col} - 1))")
        )
        # An explicit partition count stops Spark from coalescing by size: tiles emit far more rows than they read.
        return replicated.repartition(task_count(side.sparkSession), *tile_keys)

    joined = to_tiles(left, "_left", "_right").join(
        to_tiles(right, "_right", "_left").hint("shuffle_hash"), tile_keys
    )
    return joined.drop("_left", "_right")


def bounded_cogroup(
    probe_df: DataFrame,
    build_df: DataFrame,
    on: Sequence[str],
    keep_unmatched: bool = False,
    per_group: int | None = None,
) -> PandasCogroupedOps:
    """Cogroup ``probe_df``, with any number of rows per key, and ``build_df``, which must have few rows per key.

    Build rows for a hot key are replicated, with the replica number in ``copy``. Probe rows are hashed across the
    replicas, up to about ``per_group`` each. Keys without probe rows are dropped unless ``keep_unmatched`` is set.
    """
    n_replicas = F.ceil(F.count("*") / (per_group or VISITORS_PER_GROUP))
    replica_counts = materialize_summary(
        probe_df.groupBy(*on).agg(n_replicas.alias("_copies"))
    )
    salted = join_summary(probe_df, replica_counts, on).withColumn(
        "copy", F.pmod(F.xxhash64(*probe_df.columns), "_copies")
    )
    replicated = join_summary(
        build_df, replica_counts, on, "left" if keep_unmatched else "inner"
    ).withColumn("copy", F.expr("explode(sequence(0, coalesce(_copies, 1) - 1))"))

    def group_by_replica(side: DataFrame) -> GroupedData:
        # toDF gives the columns new expression IDs, since both sides may derive from the same table. An explicit
        # partition count stops Spark from coalescing by size: the cost is in computation, not data volume.
        n_partitions = WAVES * task_count(side.sparkSession)
        return (
            side.toDF(*side.columns)
            .drop("_copies")
            .repartition(n_partitions, *on, "copy")
            .groupBy(*on, "copy")
        )

    return group_by_replica(salted).cogroup(group_by_replica(replicated))
