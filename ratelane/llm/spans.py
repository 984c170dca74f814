"""Utilities for byte or word spans within documents. ``start`` is zero-based and ``end`` is exclusive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.llm.expressions import let
from ratelane.llm.frames import join_lookup, store

SPANS = "array<struct<start: int, end: int>>"


def with_merged_spans(
    docs: DataFrame, key: Column, ranges: DataFrame, spans_col: str
) -> DataFrame:
    """Add a column of sorted spans by merging overlapping or adjacent (key, start, end) rows of ``ranges``."""
    ranges_by_key = ranges.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    starts, ends = (F.sort_array(F.col("ranges")[bound]) for bound in ("start", "end"))
    merged = let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: _merge_spans(sorted_starts, sorted_ends)
        ),
    )
    # The spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    joined = join_lookup(
        docs,
        key,
        store(ranges_by_key.select("key", merged.alias(spans_col))).hint(
            "shuffle_hash"
        ),
    )
    return joined.withColumn(spans_col, F.coalesce(spans_col, F.array().cast(SPANS)))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge spans given independently sorted starts and ends, splitting wherever an end precedes the next start."""
    merged_starts = F.filter(
        starts,
        lambda start, index: F.coalesce(F.get(ends, index - 1) < start, F.lit(True)),
    )
    merged_ends = F.filter(
        ends, lambda end, index: F.coalesce(end < F.get(starts, index + 1), F.lit(True))
    )
    return F.arrays_zip(merged_starts, merged_ends).cast(SPANS)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_array_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by ``spans``, which must be sorted and disjoint."""
    return let(
        items,
        lambda array: F.flatten(
            _slice_outside_spans(array, F.size(array), spans, F.slice)
        ),
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans``, which must be sorted and disjoint."""
    parts = let(
        data,
        lambda binary: _slice_outside_spans(
            binary, F.length(binary), spans, F.substring
        ),
    )
    return F.concat_ws("", parts.cast("array<string>")).cast("binary")


def _slice_outside_spans(
    sequence: Column,
    length: Column,
    spans: Column,
    slice_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(
        starts, ends, lambda start, end: slice_fn(sequence, start + 1, end - start)
    )
