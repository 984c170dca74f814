"""Test Golay join keys across bit-error patterns, and SimHash groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ratelane.llm import golay, simhash
from ratelane.llm.components import connected_components
from ratelane.llm.frames import store
from ratelane.sources.scratch import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import physical_plan


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(1, len(words))))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = generate_text(1, 300).split()
    mutated_texts = []
    for _ in range(120):
        words[rng.randrange(300)] = str(rng.random())
        mutated_texts.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *mutated_texts,
        *[generate_text(2, 50)] * 40,
        generate_text(2, 50).title(),
        generate_text(3, 40_000),
        "TWO\nWORDS",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, generate_text(2, 50)),
        *[(None, generate_text(4, 9))] * 2,
        *[(5, generate_text(5, 9))] * 2,
    ]


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_join_key(distance):
    rng = random.Random(distance)
    sampled_flips = (rng.sample(range(64), distance) for _ in range(3000))
    flips = combinations(range(64), distance) if distance < 4 else sampled_flips
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flips], np.uint64
    ).view(np.int64)
    fingerprints = np.random.default_rng(0).integers(
        -(1 << 63), 1 << 63, len(error_masks)
    )
    matched_pairs = set()
    for probe_side, build_side in (
        (fingerprints, fingerprints ^ error_masks),
        (fingerprints ^ error_masks, fingerprints),
    ):
        order = np.argsort(probe_side)
        probe_batches, build_batches = (
            golay.join_keys(side, golay.layouts(distance), side is build_side)
            for side in (probe_side, build_side)
        )
        for (probe_keys, probe_fingerprints), (build_keys, _) in zip(
            probe_batches, build_batches
        ):
            pair_indices = order[
                np.searchsorted(probe_side, probe_fingerprints, sorter=order)
            ]
            matched_pairs.update(pair_indices[probe_keys == build_keys[pair_indices]])
    assert len(matched_pairs) == len(error_masks)


def test_groups_match_brute_force_when_keys_are_split_into_blocks(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 2)
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 3
    ]
    components = reference_connected_components(range(len(rows)), edges)
    assert (
        max(
            len({fingerprints[member] for member in members})
            for members in components.values()
        )
        > 5
    )
    min_doc_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components.values()
    ]

    docs = documents(spark, rows).withColumn(
        "fingerprint", F.create_map(F.lit("a"), F.lit(1))
    )
    actual = simhash.near_duplicate_groups(docs).collect()
    expected = Counter(
        (row[0], *rest) for row, *rest in zip(rows, fingerprints, min_doc_ids)
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % (1 << 64), row.component_id)
            for row in actual
        )
        == expected
    )

    deduplicated = simhash.drop_near_duplicates(docs).collect()
    members = [rows.index((row.doc_id, row.text)) for row in deduplicated]
    assert sorted(min(components[member]) for member in members) == sorted(
        {min(members) for members in components.values()}
    )
    assert all(rows[member][0] == min_doc_ids[member] for member in members)
    assert_extra_columns_preserved(deduplicated)


def test_connected_components_of_path_star_and_pair_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(-1, n) for n in range(100, 400)]
        + [(500, 501), (501, 500), (9, 9)]
    )
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "left long, right long")
        ).collect()
    )
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(labels) == len(components) and len(set(labels.values())) == 3
    assert all(label in components[node] for node, label in labels.items())


def test_drop_near_duplicates_shuffles_text_once(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    deduplicated = simhash.drop_near_duplicates(docs)
    plan_above_scan = physical_plan(deduplicated).partition("FileScan")[0]
    assert (
        plan_above_scan.count("Exchange") == 1 and deduplicated.columns == docs.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_expanded_join_keys_of_small_input_are_not_broadcast(spark):
    fingerprints = store(spark.range(100).select(F.xxhash64("id").alias("fingerprint")))
    edges = simhash._find_near_duplicate_links(
        fingerprints, golay.layouts(simhash.MAX_DISTANCE), simhash.MAX_DISTANCE
    )
    assert "BroadcastExchange" not in physical_plan(edges)


def test_component_labels_and_representatives_are_not_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        simhash, "store", lambda df: plans.append(physical_plan(df)) or store(df)
    )
    groups = simhash.near_duplicate_groups(
        documents(
            spark, [(doc_id, generate_text(doc_id % 2, 9)) for doc_id in range(4)]
        )
    )
    assert sorted(row.component_id for row in groups.collect()) == [0, 0, 1, 1]
    assert not any(
        "BroadcastExchange" in plan
        for plan in [*plans, physical_plan(groups)]
        if "label#" in plan
    )
