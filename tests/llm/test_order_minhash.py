"""Test Order MinHash fingerprints against a reference implementation, and their similarity under known edits."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratelane.llm.order_minhash import as_hex, fingerprint, fingerprint_similarity
from ratelane.sources.scratch import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    uses_python_workers,
)


def compute_spark_hashes(spark, rows: list[tuple], schema: str) -> list[int]:
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(F.hash("*")).collect()
    ]


def compute_similarities(
    spark, pairs: list[tuple], **fingerprint_kwargs
) -> list[float]:
    df = create_local_df(spark, pairs, "one string, other string")
    fingerprints = (fingerprint(name, **fingerprint_kwargs) for name in df.columns)
    return [
        row[0] for row in df.select(fingerprint_similarity(*fingerprints)).collect()
    ]


@pytest.mark.parametrize("n_words", [3, 400])
def test_each_slot_hashes_lowest_ranked_kmers_in_text_order(spark, n_words):
    words = random.Random(0).choices("abcde", k=n_words)
    kmers = compute_spark_hashes(
        spark, list(zip(words, words[1:])), "a string, b string"
    )
    counts = Counter()
    occurrences = []
    for kmer in kmers:
        occurrences.append((kmer << 32, counts[kmer]))
        counts[kmer] += 1
    ranks = compute_spark_hashes(spark, occurrences, "kmer long, occurrence int")
    tuples = []
    for start in range(-(1 << 31), 1 << 31, 1 << 28):
        min_rank_positions = sorted(
            range(len(kmers)),
            key=lambda position: (ranks[position] - start) % (1 << 32),
        )[:3]
        tuples.append(([kmers[position] for position in sorted(min_rank_positions)],))
    [actual] = (
        spark.range(1).select(fingerprint(F.lit(" ".join(words)), 2, 3, 16)).first()
    )
    assert actual == compute_spark_hashes(spark, tuples, "picked array<int>")


def test_similarity_decreases_with_edit_distance(spark):
    words = generate_text(1, 1000).split()
    replacements = generate_text(2, 1000).split()
    edited_texts = [
        " ".join(words[:prefix_len] + replacements[prefix_len:])
        for prefix_len in (1000, 950, 750, 400, 0)
    ]
    similarities = compute_similarities(
        spark, [(" ".join(words), text) for text in edited_texts]
    )
    assert (
        similarities[0] == 1
        and similarities[-1] < 0.05
        and similarities == sorted(set(similarities), reverse=True)
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = [f"w{index}" for index in range(500)]
    pairs = [(" ".join(words), " ".join(reversed(words))), ("a b", "a b " * 200)]
    assert compute_similarities(spark, pairs[:1], kmer_words=1, tuple_size=1) == [1]
    assert max(compute_similarities(spark, pairs, kmer_words=1)) < 0.5


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(1, 100_000),
        "la " * 50_000,
    ]
    fingerprints_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "hex", as_hex(fingerprint("text"))
    )
    rows = fingerprints_df.collect()
    hex_by_text = {row.text: row.hex for row in rows}
    assert all(
        row.hex == hex_by_text[row.text] and len(bytes.fromhex(row.hex)) == 256
        for row in rows
    )
    assert (
        hex_by_text[None] == hex_by_text[""] == hex_by_text[" \t\r\n"]
        and len(set(hex_by_text.values())) == len(hex_by_text) - 2
    )
    assert_extra_columns_preserved(rows)
    assert not uses_python_workers(fingerprints_df)
    assert documents(spark, []).select(fingerprint("text")).collect() == []
