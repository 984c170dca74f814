"""Test BWT merging against sorted suffixes, and repeated spans against brute-force window counts."""

import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelane.llm import bwt, spans, suffix_dedup, winnowing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    find_true_spans,
)

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=30).map(bytes),
    min_size=1,
    max_size=8,
)


def repeated_spans(
    strings: list[bytes], min_length: int
) -> list[list[tuple[int, int]]]:
    window_counts = Counter(
        data[start : start + min_length]
        for data in strings
        for start in range(len(data) - min_length + 1)
    )
    spans_per_string = []
    for data in strings:
        mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if window_counts[data[start : start + min_length]] > 1:
                mask[start : start + min_length] = True
        spans_per_string.append(find_true_spans(mask.tolist()))
    return spans_per_string


def assert_matches_reference_spans(spark, rows: list[tuple], min_length: int) -> None:
    docs_with_spans = suffix_dedup.with_repeated_spans(
        documents(spark, rows).withColumn("spans", F.lit(0)), min_length
    )
    actual = docs_with_spans.withColumn(
        "kept", spans.remove_byte_spans(F.col("text").cast("binary"), F.col("spans"))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_extra_columns_preserved(actual)
    strings = [(row.text or "").encode() for row in actual]
    for row, data, expected in zip(
        actual, strings, repeated_spans(strings, min_length)
    ):
        assert [tuple(span) for span in row.spans] == expected
        boundaries = [0, *(offset for span in expected for offset in span), len(data)]
        assert row.kept == b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 12))
def test_merge_finds_common_prefixes_of_sorted_suffixes(collections, depth):
    interleave = bwt.merge([bwt.Shard(strings) for strings in collections], depth)
    suffixes = sorted(
        data[start:]
        for strings in collections
        for data in strings
        for start in range(len(data) + 1)
    )
    lcp_array = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
        0,
    ]
    expected = {rank: length for rank, length in enumerate(lcp_array) if length < depth}
    assert (
        dict(zip(interleave.rows_before.sum(axis=0), interleave.common_prefix))
        == expected
    )


@settings(deadline=None)
@given(STRINGS, st.integers(1, 6), st.integers(1, 4))
def test_repeated_ranges_account_for_copy_counts(strings, min_length, n_shards):
    masks = [np.zeros(len(data), bool) for data in strings]
    for string_index, start, end in bwt.repeated_ranges(
        strings, [2] + [1] * (len(strings) - 1), min_length, n_shards
    ):
        masks[string_index][start:end] = True
    assert [find_true_spans(mask.tolist()) for mask in masks] == repeated_spans(
        [*strings, strings[0]], min_length
    )[:-1]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=120), st.integers(1, 9), st.integers(0, 9))
def test_pieces_cover_each_window_once_and_equal_windows_share_an_anchor(
    symbols, anchor_length, extra_length
):
    window = anchor_length + extra_length
    starts = []
    anchor_by_content = {}
    anchors, *bounds = winnowing.anchored_pieces(
        np.array(symbols), window, anchor_length
    )
    for anchor, start, end in zip(anchors, *bounds):
        assert end - start < 2 * window
        for window_start in range(start, end - window + 1):
            starts.append(window_start)
            content = tuple(symbols[window_start : window_start + window])
            assert content not in anchor_by_content or anchors.count(anchor) > 1
            assert anchor_by_content.setdefault(content, anchor) == anchor
    assert starts == list(range(len(symbols) - window + 1))


def test_edge_case_spans_match_reference_at_production_min_length(spark):
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 200).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 50)}é{passage}è{generate_text(4, 50)}",
        f"©{passage}é",
        f"<{ascii_text[:400]}>{ascii_text[500:899]}|",
        f"[{ascii_text[:400]}]{ascii_text[500:899]}#",
        "z" * 400,
        "y" * 401,
        "ab" * 3000,
        f"{generate_text(5, 12_000)} {generate_text(6, 100)} {generate_text(7, 40)} {generate_text(6, 100)}",
    ]
    duplicate_id_rows = [
        (None, generate_text(8, 99)),
        (None, generate_text(9, 99)),
        (3, generate_text(9, 99)),
        *[(50, generate_text(10, 80))] * 2,
    ]
    assert_matches_reference_spans(
        spark, [*enumerate(texts), *duplicate_id_rows], suffix_dedup.MIN_BYTES
    )


def test_skewed_anchor_is_split_without_changing_the_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECES_PER_ANCHOR", 3)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 2000)
    max_piece_counts = []
    merge_buckets = suffix_dedup._merge_buckets

    def merge_buckets_spy(pieces, window):
        max_piece_counts.append(
            pieces.groupBy("anchor").count().agg(F.max("count")).first()[0]
        )
        return merge_buckets(pieces, window)

    monkeypatch.setattr(suffix_dedup, "_merge_buckets", merge_buckets_spy)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 6)} {generate_text(0, 4 + doc_id % 9)} {generate_text(-doc_id, 6)}",
        )
        for doc_id in range(1, 90)
    ]
    assert_matches_reference_spans(spark, rows, 48)
    assert len(max_piece_counts) == 3 and max(max_piece_counts) <= 3


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference_spans(spark, [], 400)


def test_span_removal_does_not_split_multibyte_characters(spark):
    rows = [
        ("aéxyzèb", [(2, 7)]),
        ("😀", [(1, 3)]),
        ("abc", [(0, 1), (2, 3)]),
        ("abc", []),
        (None, []),
    ]
    df = spark.createDataFrame(rows, f"text string, spans {spans.SPANS}")
    actual = df.select(
        suffix_dedup.text_outside(F.col("text"), F.col("spans"))
    ).collect()
    assert [row[0] for row in actual] == ["aéèb", "😀", "b", "abc", None]


def test_resplit_piece_yields_one_range_per_copy(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECES_PER_ANCHOR", 0)
    data = generate_text(1, 90).encode()
    window = 48
    anchor_length = 12
    texts = spark.range(20).select(
        F.col("id").alias("key"), F.lit(data).alias("data"), F.lit(1).alias("copies")
    )
    ranges = suffix_dedup._find_repeated_ranges(
        texts, window, [anchor_length, window]
    ).collect()
    _, starts, ends = winnowing.anchored_pieces(
        np.frombuffer(data, np.uint8), window, anchor_length
    )
    assert sorted(map(tuple, ranges)) == [
        (key, *piece) for key in range(20) for piece in zip(starts, ends)
    ]
