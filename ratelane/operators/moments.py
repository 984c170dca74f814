"""Per-group column means and scatter matrices, computed in a single scan.

These are sufficient statistics for fitting and scoring a linear model, and they can be merged across groups.
One scan therefore covers every fold, penalty and month of a hyperparameter search, instead of one scan per fit.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.errors import InputError
from ratelane.operators.columns import quoted

# Partial aggregates are merged on the executors to at most this many per group before being collected.
MERGE_BUCKETS = 16
# With up to this many columns, there are few enough possible null patterns to collect the moments of all of them.
MAX_COLUMNS_WITH_NULLS = 12
# With more columns, the scatter matrices of the observed patterns may total at most this many cells.
MAX_COLLECTED_CELLS = 1 << 20
PATTERN_BITS = 63
PARTIALS_SCHEMA = "group long, packed binary"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Moments:
    """Row count, per-column mean, min and max, and the scatter matrix (sums of products of deviations)."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with at least one row."""
        low, high = rows.min(axis=0), rows.max(axis=0)
        mean = np.where(low == high, low, rows.mean(axis=0))
        deviations = rows - mean
        return cls(len(rows), mean, low, high, deviations.T @ deviations)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge using the pairwise update of Chan, Golub and LeVeque, which is numerically stable for large means."""
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + delta * (other.n / n), low, high, scatter)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.low < self.high

    @property
    def scale(self) -> np.ndarray:
        """Each column's population standard deviation, or 1 for a constant column."""
        return np.where(self.varies, np.sqrt(np.diag(self.scatter) / self.n), 1.0)

    def pack(self) -> bytes:
        """Serialise to bytes for shuffling and storage."""
        matrix = np.vstack([self.mean, self.low, self.high, self.scatter])
        return np.append([self.n, len(self.mean)], matrix).tobytes()

    @classmethod
    def unpack(cls, packed: bytes) -> "Moments":
        """Deserialise the output of ``pack``."""
        values = np.frombuffer(packed)
        matrix = values[2:].reshape(-1, int(values[1]))
        return cls(int(values[0]), matrix[0], matrix[1], matrix[2], matrix[3:])


def merge_moments(partials: Iterable[Moments]) -> Moments:
    """Merge partial moments into the moments of their combined rows."""
    return reduce(Moments.__add__, partials)


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[int, Moments]:
    """Compute the moments of finite-valued ``columns`` for each value of a low-cardinality integer ``group``."""
    numeric_df = df.withColumn("_group", group.cast("long")).selectExpr(
        "_group", *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    partials = numeric_df.mapInArrow(_summarise_partition, PARTIALS_SCHEMA)
    bucket = F.pmod(F.xxhash64("packed"), F.lit(MERGE_BUCKETS))
    merged = partials.groupBy("group", bucket).applyInArrow(
        _merge_bucket, PARTIALS_SCHEMA
    )
    return merge_moments_by_group(
        (row.group, Moments.unpack(row.packed)) for row in sorted(merged.collect())
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of all rows, or return None if ``df`` is empty."""
    return compute_moments_by_group(df, columns, F.lit(0)).get(0)


def null_pattern(columns: Sequence[str]) -> Column:
    """Return a bitmask in which bit i is set when column i is null."""
    if len(columns) > PATTERN_BITS:
        raise ValueError(
            f"at most {PATTERN_BITS} columns can be told apart by their gaps"
        )
    return F.expr(
        " + ".join(
            f"if({quoted(name)} IS NULL, {1 << i}L, 0)"
            for i, name in enumerate(columns)
        )
    )


def compute_moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str]
) -> dict[int, Moments]:
    """Compute the moments for each ``null_pattern``, treating nulls as 0."""
    if len(columns) > MAX_COLUMNS_WITH_NULLS:
        n_patterns = df.select(null_pattern(columns)).distinct().count()
        if n_patterns * len(columns) ** 2 > MAX_COLLECTED_CELLS:
            raise InputError(
                f"{len(columns)} columns lack values in {n_patterns} patterns; take fewer at a time"
            )
    zero_filled = [
        F.expr(f"coalesce({quoted(name)}, 0) AS {quoted(name)}") for name in columns
    ]
    return compute_moments_by_group(
        df.select(null_pattern(columns).alias("_pattern"), *zero_filled),
        columns,
        F.col("_pattern"),
    )


def merge_moments_by_group(
    partials: Iterable[tuple[int, Moments]],
) -> dict[int, Moments]:
    """Merge partial moments that share a group key."""
    totals = {}
    for group, partial in partials:
        totals[group] = totals[group] + partial if group in totals else partial
    return totals


def _to_arrow_table(totals: dict[int, Moments]) -> pa.Table:
    packed = [total.pack() for total in totals.values()]
    return pa.table(
        {
            "group": pa.array(list(totals), pa.int64()),
            "packed": pa.array(packed, pa.binary()),
        }
    )


def _summarise_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, Moments]]:
    groups, *columns = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    rows = np.array(columns).T
    for group in np.unique(groups):
        yield int(group), Moments.of(rows[groups == group])


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _to_arrow_table(
        merge_moments_by_group(
            partial for batch in batches for partial in _summarise_batch(batch)
        )
    ).to_batches()


def _merge_bucket(partials: pa.Table) -> pa.Table:
    rows = sorted(zip(partials["group"].to_pylist(), partials["packed"].to_pylist()))
    return _to_arrow_table(
        merge_moments_by_group(
            (group, Moments.unpack(packed)) for group, packed in rows
        )
    )
