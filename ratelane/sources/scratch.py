"""Materialize intermediate results so that they are computed once and survive executor loss.

Results are stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratelane.errors import InputError
from ratelane.sources import files

# A summary within both limits is safe to collect to the driver and broadcast.
SMALL_ROWS = 50_000
SMALL_BYTES = 32 << 20

_checkpoint_dir_lock = threading.Lock()
_owner: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it on first use. Only local sessions may leave it unconfigured."""
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            folder = spark.conf.get(
                "spark.checkpoint.dir", None
            ) or _create_local_checkpoint_dir(spark)
            context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def _create_local_checkpoint_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return files.create_temp_folder(
        spark, f"file://{tempfile.gettempdir()}", f"ratelane-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted on application exit, or earlier if scoped by ``owned_by``."""
    return files.create_temp_folder(
        spark, get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}", _owner.get()
    )


@contextmanager
def owned_by(owner: ExitStack) -> Iterator[None]:
    """Register scratch folders and tables that this thread creates in the block for cleanup when ``owner`` closes."""
    token = _owner.set(owner)
    try:
        yield
    finally:
        _owner.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Use when later reads need whole rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back. Use when later reads benefit from column pruning."""
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Compute a summary once, and collect it to the driver if it is small.

    ``isLocal()`` on the result indicates whether it was collected and is therefore safe to broadcast.
    """
    if summary_df.isLocal():
        return summary_df
    result_df = summary_df if _is_provably_small(summary_df) else checkpoint(summary_df)
    head = result_df.limit(SMALL_ROWS + 1).toArrow()
    if head.num_rows > SMALL_ROWS or head.nbytes > SMALL_BYTES:
        return result_df
    return summary_df.sparkSession.createDataFrame(head, summary_df.schema)


def _is_provably_small(df: DataFrame) -> bool:
    """Return whether the plan guarantees at most ``SMALL_ROWS`` rows, as for a limit or a select from a small table."""
    max_rows = df._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() <= SMALL_ROWS


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame, e.g. of coefficients, that can be read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
