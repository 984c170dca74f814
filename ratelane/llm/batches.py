"""Helpers for applying Python functions to Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Spark sizes batches by row count, so a batch of long texts is too large to convert to Python objects at once.
SLICE_BYTES = 1 << 20


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Split each batch into slices of about ``SLICE_BYTES``."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def map_slices(
    func: Callable[..., Iterable], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes one list per input column and returns one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            yield pa.array(
                list(func(*(field.to_pylist() for field in batch.flatten()))),
                arrow_type,
            )

    arguments = F.struct(
        *(column.alias(f"argument_{i}") for i, column in enumerate(columns))
    )
    return F.arrow_udf(process_batches, spark_type)(arguments)


def map_rows(func: Callable, return_type: str, *columns: Column) -> Column:
    """Return a column computed by applying ``func`` to each row's values."""
    return map_slices(lambda *values: map(func, *values), return_type, *columns)


def flat_map_rows(func: Callable, fields: dict[str, str], *columns: Column) -> Column:
    """Explode each input row into zero or more rows. ``func`` returns one sequence per entry in ``fields``."""
    return_type = (
        "struct<"
        + ", ".join(f"{name}: array<{dtype}>" for name, dtype in fields.items())
        + ">"
    )
    arrays = map_rows(func, return_type, *columns)
    return F.inline(F.arrays_zip(*(arrays[name].alias(name) for name in fields)))
