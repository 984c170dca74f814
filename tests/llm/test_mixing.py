"""Test source targets against an iterative reference allocation, and the sampled mix against its budgets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratelane.llm import mixing
from ratelane.sources.scratch import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    uses_python_workers,
)

TARGET_SCHEMA = "source string, target double"


def reference_allocation(
    sizes: dict, weights: dict, total: float, max_epochs: float
) -> dict:
    allocated = {}
    while len(allocated) < len(sizes):
        remaining = {
            name: weight for name, weight in weights.items() if name not in allocated
        }
        shares = {
            name: (total - sum(allocated.values())) * weight / sum(remaining.values())
            for name, weight in remaining.items()
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in remaining
            if shares[name] > max_epochs * sizes[name]
        }
        allocated |= capped or shares
    return allocated


@pytest.mark.parametrize("share", [1.5, 3.0])
def test_caps_targets_and_redistributes_excess(spark, share):
    sizes = {
        "": 40,
        "B": 9000,
        "a": 0,
        "b": 700,
        "src10": 700,
        "src2": 2500,
        "\uffff": 3000,
        "😀": 10,
        None: 4000,
    }
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(sizes)}
    sources = create_local_df(
        spark, list(sizes.items())[::-1], "source string, source_size long"
    )
    actual = mixing.with_targets(
        mixing.with_round_robin_weights(sources, (3, 1, 2)), share, 2
    ).collect()
    assert {row.source: row.weight for row in actual} == weights
    expected = reference_allocation(sizes, weights, share * sum(sizes.values()), 2)
    assert {row.source: row.target for row in actual} == pytest.approx(expected)


def test_samples_exact_budget_per_source_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["hot"] * 4 + ["small", "unlisted", None]), rng.randrange(90))
        for n in range(900)
    ]
    rows += [
        (None, "hot", 5),
        (1000, "hot", None),
        (1001, "hot", -3),
        (1002, "void", 0),
        *[(7, "twins", 10)] * 2,
    ]
    budgets = {
        "hot": 9001.4,
        "small": 12_345.0,
        None: 0.0,
        "void": 5.0,
        "twins": 26.0,
        "absent": 9.0,
    }
    docs = documents(spark, rows, "doc_id long, source string, n long")
    targets = create_local_df(spark, budgets.items(), TARGET_SCHEMA)
    result = mixing.with_sampled_token_counts(docs, targets, F.col("n")).withColumn(
        "draw", F.xxhash64(F.lit(mixing.SEED), "doc_id")
    )
    actual = result.collect()
    for source in {row.source for row in actual} - {"void", "twins"}:
        sorted_rows = sorted(
            (row for row in actual if row.source == source), key=lambda row: row.draw
        )
        expected, remaining = Counter(), round(budgets.get(source, 0))
        while remaining:
            for row in sorted_rows:
                expected[row.doc_id] += (n_tokens := min(remaining, max(row.n or 0, 0)))
                remaining -= n_tokens
        assert [row.taken for row in sorted_rows] == [
            expected[row.doc_id] for row in sorted_rows
        ]
    assert sorted(row.taken for row in actual if row.source in ("void", "twins")) == [
        0,
        13,
        13,
    ]
    repartitioned = mixing.with_sampled_token_counts(
        docs.repartition(5, "n"), targets, F.col("n")
    ).collect()
    assert Counter((row.doc_id, row.taken) for row in repartitioned) == Counter(
        (row.doc_id, row.taken) for row in actual
    )
    assert_extra_columns_preserved(actual)
    assert not uses_python_workers(result)


def test_mixed_word_counts_match_budgets(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, generate_text(1, 60_000), None)
    ]
    docs = documents(spark, rows, "doc_id long, text string, source string").withColumn(
        "taken", F.lit("own")
    )
    mixed_df = mixing.mix_texts(
        docs, create_local_df(spark, [("odd", 13.0), (None, 150_001.0)], TARGET_SCHEMA)
    )
    actual = mixed_df.collect()
    word_counts = Counter()
    for row in actual:
        assert row.text.split() and {n: text for n, text, _ in rows}[
            row.doc_id
        ].startswith(row.text)
        word_counts[row.source] += len(row.text.encode().split())
    assert (
        word_counts == {"odd": 13, None: 150_001} and mixed_df.columns == docs.columns
    )
    assert_extra_columns_preserved(actual)
