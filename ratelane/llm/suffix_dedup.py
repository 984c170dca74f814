"""Find all long duplicate byte strings in a corpus by merging Burrows-Wheeler transforms.

A single corpus-wide merge would need one shuffle per byte of the match length, so suffixes are partitioned by content
first. Texts are split into pieces whose windows share an anchor (see ``winnowing``), pieces with a unique anchor are
filtered out, and identical pieces are counted rather than shuffled. Spark shuffles the rest by anchor into small
buckets. Each bucket's shards are transformed separately and then merged (see ``bwt``) to find the duplicates.

If an anchor is skewed, for example by a license pasted into a third of all documents, its pieces are split recursively
with a longer anchor. The longest anchor is the full window, so the recursion always terminates.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.llm import bwt, spans
from ratelane.llm.batches import map_rows, flat_map_rows, slice_batches
from ratelane.llm.expressions import document_key, let, utf8
from ratelane.llm.frames import store
from ratelane.llm.winnowing import anchored_pieces
from ratelane.session import task_count

MIN_BYTES = 400
# Anchors with more distinct pieces than this are treated as skewed and split with a longer anchor.
PIECES_PER_ANCHOR = 256
BUCKET_BYTES = 1 << 19
SHARDS_PER_BUCKET = 2

PLACE_FIELDS = {"anchor": "long", "offset": "int", "size": "int", "digest": "binary"}


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add merged UTF-8 byte spans covering each substring of length ``min_bytes`` that occurs more than once.

    All occurrences are marked, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Null, empty and short texts have no spans; long texts are not truncated. Ids may be null or
    duplicated and do not affect the result; a duplicate row counts as another copy of its text. All rows and columns
    are preserved, except that an existing ``spans_col`` is overwritten. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    key = document_key(id_col, text_col)
    texts = docs.select(
        key.alias("key"),
        utf8(text_col).alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    anchor_lengths = sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 16, min_bytes}
    )
    ranges = _find_repeated_ranges(
        texts.filter(F.length("data") >= min_bytes), min_bytes, anchor_lengths
    )
    return spans.with_merged_spans(docs, key, ranges, spans_col)


def text_outside(text: Column, byte_spans: Column) -> Column:
    """Remove the characters fully covered by ``byte_spans``. Returns null for null text."""
    return map_rows(_without_spans, "binary", text.cast("binary"), byte_spans).cast(
        "string"
    )


def _without_spans(
    data: bytes | None, byte_spans: list[dict[str, int]]
) -> bytes | None:
    if not byte_spans:
        return data

    def find_char_boundary(position: int, step: int) -> int:
        while position < len(data) and data[position] & 0xC0 == 0x80:
            position += step
        return position

    parts, cursor = [], 0
    for span in byte_spans:
        stop = find_char_boundary(span["start"], 1)
        parts.append(data[cursor:stop])
        cursor = max(stop, find_char_boundary(span["end"], -1))
    return b"".join([*parts, data[cursor:]])


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return the repeated ranges (key, start, end) in ``texts``, which has columns (key, data, copies)."""
    anchor_length, *remaining_lengths = anchor_lengths
    pieces_expr = flat_map_rows(
        partial(_split_by_anchors, window=window, anchor_length=anchor_length),
        PLACE_FIELDS,
        F.col("data"),
    )
    all_occurrences = store(texts.select("key", "copies", pieces_expr))
    shared_anchors = store(
        all_occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    occurrences = store(all_occurrences.join(shared_anchors, "anchor", "left_semi"))
    pieces = store(_distinct_pieces(occurrences, texts))

    skewed_anchors = (
        store(
            pieces.groupBy("anchor").count().filter(F.col("count") > PIECES_PER_ANCHOR)
        )
        if remaining_lengths
        else None
    )
    if skewed_anchors is None or skewed_anchors.isEmpty():
        piece_ranges = _merge_buckets(pieces, window)
    else:
        skewed_pieces = pieces.join(skewed_anchors, "anchor", "left_semi").select(
            F.col("digest").alias("key"), "data", "copies"
        )
        piece_ranges = _merge_buckets(
            pieces.join(skewed_anchors, "anchor", "left_anti"), window
        ).unionByName(
            _find_repeated_ranges(
                skewed_pieces, window, remaining_lengths
            ).withColumnRenamed("key", "digest")
        )
    # A piece is shorter than two windows, so all its ranges overlap and each occurrence only needs their union.
    merged_ranges = piece_ranges.groupBy("digest").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    matches = occurrences.join(store(merged_ranges), "digest")
    return matches.select(
        "key",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )


def _split_by_anchors(data: bytes, window: int, anchor_length: int) -> tuple[list, ...]:
    anchors, starts, ends = anchored_pieces(
        np.frombuffer(data, np.uint8), window, anchor_length
    )
    sizes = [end - start for start, end in zip(starts, ends)]
    return (
        anchors,
        starts,
        sizes,
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in zip(starts, ends)],
    )


def _distinct_pieces(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct pieces as (anchor, digest, copies, data), extracting each from the first text containing it."""
    deduped = occurrences.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "offset")).alias("first")
    )
    pieces_by_key = deduped.groupBy("first.key").agg(
        F.collect_list(
            F.struct("anchor", "digest", "copies", "first.offset", "size")
        ).alias("wanted")
    )

    def extract_pieces(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda piece: piece.withField(
                "data", F.substring(data, piece["offset"] + 1, piece["size"])
            ),
        )

    source_texts = (
        texts.select("key", "data").dropDuplicates(["key"]).join(pieces_by_key, "key")
    )
    return source_texts.select(F.inline(let(F.col("data"), extract_pieces))).drop(
        "offset", "size"
    )


def _merge_buckets(pieces: DataFrame, window: int) -> DataFrame:
    """Return the repeated ranges within each piece, as (digest, start, end)."""

    def search_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _bucket_by_anchor(batches):
            _, digests, copies, strings = zip(*bucket)
            piece_indices, starts, ends = (
                bwt.repeated_ranges(strings, copies, window, SHARDS_PER_BUCKET)
                .astype(np.int32)
                .T
            )
            yield pa.record_batch(
                {
                    "digest": pa.array(digests).take(piece_indices),
                    "start": starts,
                    "end": ends,
                }
            )

    # This stage is CPU-bound, so set an explicit partition count to stop AQE from coalescing partitions by size.
    repartitioned = pieces.select("anchor", "digest", "copies", "data").repartition(
        task_count(pieces.sparkSession), "anchor"
    )
    return repartitioned.sortWithinPartitions("anchor").mapInArrow(
        search_buckets, "digest binary, start int, end int"
    )


def _bucket_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group pieces sorted by anchor into buckets of about ``BUCKET_BYTES``, keeping each anchor in one bucket."""
    pieces = (
        row
        for batch in slice_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )
    bucket, size = [], 0
    for _, group in groupby(pieces, itemgetter(0)):
        for piece in group:
            bucket.append(piece)
            size += len(piece[-1])
        if size >= BUCKET_BYTES:
            yield bucket
            bucket, size = [], 0
    if bucket:
        yield bucket
