"""Test the corpus queries against SQL or brute-force references, using the sample tables plus edge-case rows."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ratelane.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.test_bpe import WORD_BPE_PATH
from tests.llm.test_mixing import reference_allocation
from tests.llm.test_simhash import reference_connected_components, reference_simhash
from tests.llm.test_suffix_dedup import repeated_spans
from tests.support import assert_same_rows, physical_plan, run_sql, write_table

# Synthetic rows appended to the sample tables.
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ],
    "labels": [{"doc_id": -1}],
    "pages": [
        {"page_id": -1},
        {"page_id": -2, "url": "a://WWW.Example.com/en/?a"},
        {"page_id": -3, "url": "a.com/"},
    ],
    "embeddings": [
        {"vec_id": -50 * i, "embedding": vector}
        for i, vector in enumerate(
            [None, [math.nan] * 64, [math.inf] * 64, [1.0, None] * 32, [0.0] * 64],
            start=1,
        )
    ],
}


@pytest.fixture(scope="module")
def folder(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        write_table(
            corpus_dir,
            name,
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
        )
    return str(corpus_dir)


def column(input_dir, table_name, column_name):
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["repeated_passages", "url_verdicts", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    assert_same_rows(result, run_sql(folder, getattr(queries_sql, name.upper())))


def test_suffix_array_dedup(spark, folder):
    texts = {
        key: (text or "").encode()
        for key, text in column(folder, "documents", "text").items()
    }
    expected = []
    for (doc_id, data), spans in zip(
        texts.items(), repeated_spans(list(texts.values()), 400)
    ):
        deduplicated = bytearray(data)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                sha256(deduplicated),
            )
        )
    assert sorted(queries.suffix_array_dedup(spark, folder).collect()) == expected


def test_bpe_round_trip(spark, folder):
    reference_tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    expected = []
    for doc_id, text in column(folder, "documents", "text").items():
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(decoded.encode()))
        )
    assert sorted(queries.bpe_round_trip(spark, folder).collect()) == expected


def test_quality_scores_generalize_to_held_out_fold_without_label_leakage(
    spark, folder, tmp_path
):
    rows = sorted(queries.quality_scores(spark, folder).collect())
    labels = column(folder, "labels", "quality")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and labels.get(row.doc_id) is not None
    }
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        > 0.95
    )

    flipped = labels | {doc_id: 1 - labels[doc_id] for doc_id in held_out_predictions}
    write_table(
        tmp_path,
        "labels",
        pa.table({"doc_id": list(flipped), "quality": list(flipped.values())}),
    )
    flipped_dir = write_table(
        tmp_path, "documents", pq.read_table(f"{folder}/documents.parquet")
    )
    assert sorted(queries.quality_scores(spark, flipped_dir).collect()) == rows


def test_simhash_groups(spark, folder):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in column(folder, "documents", "text").items()
    }
    components = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(components[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(queries.simhash_groups(spark, folder).collect()) == expected


def test_source_mix(spark, folder):
    texts, sources = (column(folder, "documents", name) for name in ("text", "source"))
    rows = queries.source_mix(spark, folder).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert (
            row.taken / 2 <= row.size == len((texts[row.doc_id] or "").encode().split())
        )
        sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
    weights = {
        name: (3, 1, 2)[i % 3]
        for i, name in enumerate([*sorted(sizes.keys() - {None}), None])
    }
    targets = reference_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    assert len(rows) == len(texts) and dict(sampled_sizes) == pytest.approx(
        targets, abs=0.501
    )
    for row in rows:
        source = sources[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )


def test_page_texts(spark, folder):
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, folder).collect()
    }
    for page_id, page in column(folder, "pages", "html").items():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            (page or "").partition("<article>")[2].partition("</article>")[0],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        assert actual[page_id] == "\n".join(filter(None, lines))
