"""Data quality checks for load IDs: sequence gaps, nulls and duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelane.errors import DataQualityError

# IDs are sorted within blocks of this many numbers, which limits how much a single task has to sort.
BLOCK_SIZE = 1 << 16


def find_id_gaps(df: DataFrame, prefix: str, digits: int) -> DataFrame:
    """Return each contiguous range of missing ``load_id`` values in the given format, from 1 to the highest ID."""
    matches_format = F.col("load_id").rlike(rf"\A\Q{prefix}\E[0-9]{{{digits}}}\z")
    numbers = df.filter(matches_format).select(
        F.right("load_id", F.lit(digits)).try_cast("long").alias("number")
    )
    bucketed = numbers.distinct().withColumn(
        "block", F.floor(F.col("number") / BLOCK_SIZE)
    )
    pairs = bucketed.withColumn(
        "previous", F.lag("number").over(Window.partitionBy("block").orderBy("number"))
    )

    # The unpartitioned window sees one row per block: at most 10^digits / BLOCK_SIZE, regardless of the load count.
    block_bounds = bucketed.groupBy("block").agg(
        F.min("number").alias("number"), F.max("number").alias("last")
    )
    previous_block_max = F.lag("last", default=0).over(Window.orderBy("block"))
    cross_block_pairs = block_bounds.select(
        "number", previous_block_max.alias("previous")
    )

    gaps = (
        pairs.select("number", "previous")
        .unionByName(cross_block_pairs)
        .filter("number > previous + 1")
    )

    def format_id(number: Column) -> Column:
        return F.concat(F.lit(prefix), F.lpad(number.cast("string"), digits, "0"))

    return gaps.select(
        format_id(F.col("previous") + 1).alias("first_id"),
        format_id(F.col("number") - 1).alias("last_id"),
        (F.col("number") - F.col("previous") - 1).alias("n_missing"),
    )


def find_duplicate_ids(updates: DataFrame) -> DataFrame:
    """Return null or duplicate load IDs in the feed, with their row, message and distinct rate counts."""
    by_message = updates.groupBy("load_id", "posted_rate", "update_id").count()
    by_rate = by_message.groupBy("load_id", "posted_rate").agg(
        F.sum("count").alias("rows"), F.count("*").alias("messages")
    )
    by_id = by_rate.groupBy("load_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("messages").alias("n_messages"),
        F.count("posted_rate").alias("n_rates"),
    )
    problem = F.when(F.isnull("load_id"), "missing").when(
        F.col("n_rows") > 1, "repeated"
    )
    invalid_ids = by_id.withColumn("problem", problem).filter("problem IS NOT NULL")
    return invalid_ids.select("load_id", "problem", "n_rows", "n_messages", "n_rates")


def require_unique(df: DataFrame, key: str, label: str) -> None:
    """Raise ``DataQualityError`` with an example if any non-null key is duplicated."""
    if (
        duplicate := df.filter(F.isnotnull(key))
        .groupBy(key)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise DataQualityError(
            f"{label} repeat a {key}: {duplicate[key]!r} occurs {duplicate['count']} times"
        )
