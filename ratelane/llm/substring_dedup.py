"""Find word sequences duplicated from an earlier document using a compacted de Bruijn graph.

Each k-gram of words is an edge from the node of its first k - 1 words to the node of its last k - 1, so a document is
a walk. A node is a *junction* if the walks through it do not all use the same incoming and outgoing edges. Spark finds
the junctions and joins them back to the walks to split them into maximal nonbranching paths (as in Minkin, Pham and
Medvedev, 2017). An edge always occurs as part of the same complete path, so a passage of any length is compared as a
single row. An occurrence counts as a duplicate only if its words have the same 128-bit digest as the path's
occurrence in an earlier document.

The graph only includes edges whose anchor (see ``winnowing``) occurs in at least two documents, since no other edge
can be a duplicate. Identical walks are deduplicated first.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.llm import spans
from ratelane.llm.batches import flat_map_rows
from ratelane.llm.expressions import document_key, words_with_whitespace, utf8
from ratelane.llm.frames import store
from ratelane.llm.winnowing import anchored_pieces, window_hashes
from ratelane.session import task_count

MIN_WORDS = 50


def with_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add merged word spans covering each ``min_words``-gram that also occurs in a document with a smaller id.

    A passage is never marked in the first document containing it, even if repeated there. Words are compared exactly,
    ignoring the whitespace between them. Null, empty and short texts have no spans; long texts are not truncated. Rows
    with the same id, including duplicate rows, are not matched against each other, and null ids sort last. All rows
    and columns are preserved, except that an existing ``spans_col`` is overwritten. Empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    key = document_key(id_col, text_col)
    segments = store(
        _find_candidate_segments(
            docs.select(key.alias("key"), utf8(text_col).alias("data")), min_words
        )
    )
    paths = store(_nonbranching_paths(segments, min_words))

    path_keys = ["first_edge", "digest"]
    sources = paths.groupBy(path_keys).agg(
        F.min("first_id").alias("source_id"), F.sum("copies").alias("n")
    )
    repeated_paths = paths.join(
        _build_hash_lookup(sources.filter("n > 1 AND source_id IS NOT NULL")), path_keys
    )
    matches = segments.join(
        _build_hash_lookup(
            repeated_paths.select("content", "start", "end", "source_id")
        ),
        "content",
    )
    duplicates = matches.filter(~F.col("key.id").eqNullSafe(F.col("source_id")))
    ranges = duplicates.selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )
    return spans.with_merged_spans(docs, key, ranges, spans_col)


def remove_spans(text: Column, word_spans: Column) -> Column:
    """Remove the words in ``word_spans`` and their trailing whitespace. Text with no spans is returned unchanged."""
    remaining_text = F.array_join(
        spans.remove_array_spans(words_with_whitespace(text), word_spans), ""
    )
    return F.when(F.size(word_spans) > 0, remaining_text).otherwise(text)


def _build_hash_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup that grows with the corpus, hinting a shuffle hash join to avoid sorting the larger side."""
    return store(lookup).hint("shuffle_hash")


def _find_candidate_segments(texts: DataFrame, k: int) -> DataFrame:
    """Return document segments whose edges may be duplicated, as (key, offset, data) plus a ``content`` digest."""
    pieces_expr = flat_map_rows(
        partial(_split_by_anchors, k=k),
        {"anchor": "long", "start": "int", "end": "int"},
        F.col("data"),
    )
    pieces = store(texts.select("key", pieces_expr))
    id_hash = F.xxhash64("key.id")
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg((F.min(id_hash) != F.max(id_hash)).alias("shared"))
        .filter("shared")
    )
    candidates = pieces.join(
        _build_hash_lookup(shared_anchors.select("anchor")), "anchor", "left_semi"
    ).groupBy("key")
    candidates = candidates.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("pieces")
    )

    fields = {"offset": "int", "data": "binary", "content": "binary"}
    bound_cols = ("pieces.start", "pieces.end")
    segments_expr = flat_map_rows(
        partial(_merge_adjacent_pieces, k=k),
        fields,
        F.col("data"),
        *map(F.col, bound_cols)
    )
    return (
        texts.dropDuplicates(["key"])
        .join(candidates, "key")
        .select("key", segments_expr)
    )


def _nonbranching_paths(segments: DataFrame, k: int) -> DataFrame:
    """Return the compacted graph's paths for each distinct segment, as (content, start, end, first_edge, digest).

    ``copies`` is the number of segments with that content, and ``first_id`` is their smallest document id.
    """
    aggregations = F.min("key.id").alias("first_id"), F.count("*").alias("copies")
    distinct_segments = segments.groupBy("content").agg(
        F.first("data").alias("data"), *aggregations
    )
    walks = store(distinct_segments.withColumn("walk", F.monotonically_increasing_id()))

    visits_expr = flat_map_rows(
        partial(_node_visits, k=k),
        {"node": "long", "turn": "long", "step": "int"},
        F.col("data"),
    )
    # Each walk explodes into one row per word, so use more partitions than the input size suggests.
    visits = (
        walks.select("walk", "data")
        .repartition(task_count(walks.sparkSession), "walk")
        .select("walk", visits_expr)
    )
    junctions = (
        visits.groupBy("node")
        .agg((F.min("turn") != F.max("turn")).alias("branches"))
        .filter("branches")
    )
    junction_visits = visits.join(
        _build_hash_lookup(junctions.select("node")), "node", "left_semi"
    )
    split_points = junction_visits.groupBy("walk").agg(
        F.collect_list("step").alias("cuts")
    )

    fields = {"start": "int", "end": "int", "first_edge": "long", "digest": "binary"}
    paths_expr = flat_map_rows(
        partial(_split_into_paths, k=k), fields, F.col("data"), F.col("cuts")
    )
    return walks.join(split_points, "walk", "left").select(
        "content", "first_id", "copies", paths_expr
    )


def _tokens(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _split_by_anchors(data: bytes, k: int) -> tuple[list[int], ...]:
    return anchored_pieces(_tokens(data.split()), k, max(1, k // 3))


def _merge_adjacent_pieces(
    data: bytes, starts: list[int], ends: list[int], k: int
) -> tuple[list, ...]:
    """Merge each piece into the previous segment if it starts at that segment's last node."""
    words, segments = data.split(), []
    for start, end in zip(starts, ends):
        if segments and start == segments[-1][1] - (k - 1):
            start = segments.pop()[0]
        segments.append((start, end))
    texts = [b" ".join(words[start:end]) for start, end in segments]
    return (
        [start for start, _ in segments],
        texts,
        list(map(xxhash.xxh3_128_digest, texts)),
    )


def _node_visits(data: bytes, k: int) -> tuple[np.ndarray, ...]:
    """Return each node of a walk, a hash of its incoming and outgoing edges (0 if absent), and its position."""
    tokens = _tokens(data.split())
    nodes = window_hashes(tokens, k - 1)
    edges = np.concatenate([[0], window_hashes(tokens, k), [0]])
    return nodes, window_hashes(edges, 2), np.arange(len(nodes), dtype=np.int32)


def _split_into_paths(data: bytes, cuts: list[int] | None, k: int) -> tuple:
    words = data.split()
    edges = window_hashes(_tokens(words), k)
    junctions = sorted({0, len(edges), *(cuts or ())})
    starts = junctions[:-1]
    ends = [node + k - 1 for node in junctions[1:]]
    digests = [
        xxhash.xxh3_128_digest(b" ".join(words[start:end]))
        for start, end in zip(starts, ends)
    ]
    return starts, ends, edges[starts], digests
