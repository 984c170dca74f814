"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated before the search. Candidate pairs come from a self-join on Golay keys (see ``golay``),
which finds every pair within the distance threshold. Fingerprints with the same join key are packed into bounded-size
blocks, and each task reduces its verified pairs to a spanning forest to avoid emitting all pairs of a large group.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelane.llm import golay
from ratelane.llm.batches import map_rows, slice_batches
from ratelane.llm.components import connected_components, spanning_links
from ratelane.llm.expressions import document_key, utf8
from ratelane.llm.frames import unique_column_name, store
from ratelane.session import task_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Join keys with more fingerprints than this are split into multiple blocks.
BLOCK_SIZE = 256
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased first. Text shorter than a shingle is treated as a single shingle. Returns 0 if the
    text is null or has no words.
    """
    return map_rows(lambda data: _fingerprint(data, shingle_words), "long", utf8(text))


def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are matched normally; long texts are not truncated. Duplicate rows are preserved. Rows with a
    null id are included, and a group with only null ids has a null ``component_id``. Other columns are ignored, and
    empty input returns no rows.
    """
    grouped = _with_group_representative(
        docs, max_distance, shingle_words, id_col, text_col
    )
    return grouped.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the remaining columns.
    """
    grouped = _with_group_representative(
        docs, max_distance, shingle_words, id_col, text_col
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    representatives = grouped.select(F.col("first").alias(key_col)).distinct()
    other_cols_json = F.to_json(F.struct("*").dropFields(text_col))
    keyed = docs.withColumns(
        {key_col: document_key(id_col, text_col), rank_col: F.xxhash64(other_cols_json)}
    )
    deduped = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    ).filter(F.col(rank_col) == 1)
    return deduped.join(representatives.hint("shuffle_hash"), key_col).drop(
        key_col, rank_col
    )


def _with_group_representative(
    docs: DataFrame, distance: int, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's ``key`` and ``fingerprint``, with its group representative's key as ``first``."""
    layouts = golay.layouts(distance)
    key = document_key(id_col, text_col)
    fingerprinted = store(
        docs.select(
            key.alias("key"), fingerprint(text_col, shingle_words).alias("fingerprint")
        )
    )
    links = _find_near_duplicate_links(
        store(fingerprinted.select("fingerprint").distinct()), layouts, distance
    )
    labels = connected_components(links).toDF("fingerprint", "label")
    labelled = fingerprinted.join(labels.hint("merge"), "fingerprint", "left")
    labelled = store(labelled.withColumn("label", F.coalesce("label", "fingerprint")))
    representatives = labelled.groupBy("label").agg(
        F.min_by("key", F.struct(F.isnull("key.id"), "key")).alias("first")
    )
    return labelled.join(store(representatives).hint("merge"), "label")


def _find_near_duplicate_links(
    fingerprints: DataFrame, layouts: list[tuple[int, ...]], distance: int
) -> DataFrame:
    """Return (left, right) edges with the same connected components as all fingerprint pairs within ``distance``."""
    # Each fingerprint explodes into dozens of rows, so use more partitions than the input size suggests.
    repartitioned = fingerprints.repartition(
        task_count(fingerprints.sparkSession), "fingerprint"
    )
    home_keys, probe_keys = (
        _explode_join_keys(repartitioned, layouts, homes_only)
        for homes_only in (True, False)
    )

    skewed_keys = (
        home_keys.groupBy("key")
        .agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks")).alias("block")
    blocks = home_keys.join(store(skewed_keys), "key", "left").groupBy("key", block_id)
    blocks = store(
        blocks.agg(F.collect_list("fingerprint").alias("members")).drop("block")
    )
    # Force a sort-merge join: Spark estimates the exploded rows at their input size and would broadcast them.
    candidates = probe_keys.join(blocks.hint("merge"), "key").filter(
        "size(members) > 1 OR members[0] != fingerprint"
    )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            members = batch["members"].flatten().to_numpy()
            probes = np.repeat(
                batch["fingerprint"].to_numpy(),
                pc.list_value_length(batch["members"]).to_numpy(),
            )
            is_match = np.bitwise_count((probes ^ members).view(np.uint64)) <= distance
            yield pa.record_batch(
                list(spanning_links(probes[is_match], members[is_match])),
                ["left", "right"],
            )

    return candidates.select("fingerprint", "members").mapInArrow(
        verify_candidates, "left long, right long"
    )


def _explode_join_keys(
    fingerprints: DataFrame, layouts: list[tuple[int, ...]], homes_only: bool
) -> DataFrame:
    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, key_fingerprints in golay.join_keys(
                batch["fingerprint"].to_numpy(), layouts, homes_only
            ):
                yield pa.record_batch({"key": keys, "fingerprint": key_fingerprints})

    return fingerprints.mapInArrow(generate_keys, "key long, fingerprint long")
