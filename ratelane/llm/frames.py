"""Helpers for materializing intermediate DataFrames and joining results back to the input.

Aggregates are materialized before they are joined. Each side of the join then has its own shuffle, which lets
adaptive query execution split a skewed key across many tasks.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.sources.outputs import Outputs
from ratelane.sources.progress import Progress
from ratelane.sources.scratch import materialize, owned_by

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    with ExitStack() as scope:
        with owned_by(scope):
            df = build()
        return store(df)


def run_stages(df: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Run the stages in sequence, materializing each output, and return the final one.

    Once a stage's output is materialized, its intermediate tables and the previous output are deleted. Peak scratch
    usage is therefore that of the largest stage rather than the sum of all stages. The original input is left intact.
    """
    current_scope = ExitStack()
    for stage in stages:
        next_scope = ExitStack()
        with current_scope, owned_by(current_scope):
            result = stage(df)
            with owned_by(next_scope):
                df = store(result)
        current_scope = next_scope
    return df


def run_resumable_stages(
    df: DataFrame, stages: Mapping[str, Stage], outputs: Outputs, inputs: Sequence[str]
) -> DataFrame:
    """Like ``run_stages``, but publish each output under its stage name so that an interrupted job can resume.

    Completed stages are skipped if the stage names and ``inputs``, which identify everything they read, are unchanged.
    """

    def publish(name: str, input_df: DataFrame) -> None:
        with ExitStack() as scope, owned_by(scope):
            outputs.table(name, stages[name](input_df))

    progress = Progress(
        outputs.spark, outputs.path("progress/corpus"), [*inputs, *stages]
    )
    for name in stages:
        progress.once(name, partial(publish, name, df))
        df = outputs.stored_table(name)
    return df


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_{prefix}_{i}") not in existing)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join a lookup table with one row per ``key``, adding its value columns and replacing same-named ones."""
    left_key, right_key, payload = (
        unique_column_name(df, prefix) for prefix in ("own", "other", "found")
    )
    value_cols = [name for name in lookup_df.columns if name != "key"]
    right_df = lookup_df.select(
        F.col("key").alias(right_key), F.struct(*value_cols).alias(payload)
    )
    joined = df.withColumn(left_key, key).join(
        right_df, F.col(left_key) == F.col(right_key), "left"
    )
    return joined.withColumns({name: F.col(payload)[name] for name in value_cols}).drop(
        left_key, right_key, payload
    )
