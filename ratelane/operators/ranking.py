"""Skew-tolerant ranking and prefix sums that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelane.operators import joins
from ratelane.sources.scratch import checkpoint, materialize, materialize_summary

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark limits each group to ``n`` rows per partition before the shuffle, so this is safe for large groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_row_position(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add ``position``, the zero-based row index within each group; ``order`` must have no ties.

    Uses a window when every group fits in one task. Otherwise the table is range-partitioned and sorted, and
    positions within each partition are offset by the group's row count in the preceding partitions.
    """
    if max_group_size is None:
        max_group_size = (
            0
            if df.isLocal()
            else df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
        )
    if max_group_size <= joins.ROWS_PER_TASK:
        return df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
            - 1,
        )

    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # Range boundaries come from random sampling, so checkpoint to keep the partitioning stable across both reads.
    indexed = checkpoint(
        sorted_df.withColumns(
            {"_run": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*by, "_run").agg(
        F.count("*").alias("length"), F.min("_id").alias("first_id")
    )
    rows_before = F.sum("length").over(Window.partitionBy(*by).orderBy("_run")) - F.col(
        "length"
    )
    offsets = materialize_summary(
        partition_stats.select(
            F.struct(*by, "_run").alias("_group_run"),
            (rows_before - F.col("first_id")).alias("_shift"),
        )
    )
    keyed = indexed.withColumn("_group_run", F.struct(*by, "_run"))
    with_offsets = keyed.join(joins.broadcast_if_small(offsets), "_group_run")
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("position")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, by: Sequence[str], order: SortOrder, amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows of the same group. Grouping is null-safe.

    Rows are range-partitioned, so a large group spans many partitions. Each partition is summed independently, then
    offset by the group's total in the preceding partitions. The order of tied rows is nondeterministic.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_run", F.spark_partition_id()
    )
    running_window = (
        Window.partitionBy(*by, "_run")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Range boundaries come from random sampling, so materialize to keep the partitioning stable across both reads.
    partial_sums = materialize(
        partitioned.withColumn("before", F.sum(amount).over(running_window) - amount)
    )

    join_key = F.struct(*by, "_run").alias("_group_run")
    totals = partial_sums.groupBy(*by, "_run").agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(*by).orderBy("_run")) - F.col(
        "_total"
    )
    with_offsets = partial_sums.select("*", join_key).join(
        totals.select(join_key, offset.alias("_shift")), "_group_run"
    )
    return with_offsets.withColumn("before", F.col("before") + F.col("_shift")).drop(
        "_group_run", "_run", "_shift"
    )


def with_row_number(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``place``, the one-based row number within each group."""
    return with_row_position(df, by, order).select(
        *df.columns, (F.col("position") + 1).cast("int").alias("place")
    )
