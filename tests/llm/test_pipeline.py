"""Tests for the corpus pipeline stages on synthetic documents and edge-case rows."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ratelane.llm import queries
from ratelane.llm.frames import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), generate_text(2, 200)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs = documents(
        spark, [*rows, rows[-1], (None, generate_text(3, 99), "en", "a", 1)], SCHEMA
    )
    docs = docs.withColumns(
        {column: F.lit("own") for column in ("score", "spans", "taken", "fingerprint")}
    )
    result = STAGES[name](spark, docs, sample_dir)
    actual = result.collect()
    assert actual and all(
        row.score == row.spans == row.taken == row.fingerprint == "own"
        for row in actual
    )
    assert_extra_columns_preserved(actual)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert STAGES[name](spark, store(docs.limit(0)), sample_dir).collect() == []


def test_tokenized_output_reflects_every_stage(spark, sample_dir, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    high_quality = (
        docs.join(labels.filter("quality = 1"), "doc_id")
        .filter("n_chars > 2500")
        .orderBy("doc_id")
        .collect()
    )
    # Synthetic cases: reversing the words of high-quality documents gives new ones that still pass the quality filter.
    text_a, text_b, text_c = (
        " ".join(reversed(row.text.split(" "))) + "." for row in high_quality[:3]
    )
    words = high_quality[3].text.split(" ")
    passage = " ".join([*words[60:0:-1], "walrus", *words[60:180:2]])
    synthetic_texts = {
        9001: text_a,
        9002: text_a.replace(" ", "  ", 1),
        9003: f"{text_b}\n{passage}",
        9004: f"{passage}\n{text_c}",
        9005: "### ".join(text_b.split()),
    }
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    docs.union(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    actual = sorted(
        corpus_pipeline.run(spark, str(tmp_path)).filter("source = 'planted'").collect()
    )
    assert [row.doc_id for row in actual] == [9001, 9001, 9003, 9003, 9004, 9004]
    assert not any("walrus" in row.decoded.replace(" ", "") for row in actual)
    assert (
        actual[0].token_ids
        == Tokenizer.from_file(queries.default_tokenizer().removeprefix("file:"))
        .encode(text_a)
        .ids
    )
    assert (
        actual[0].n_tokens == len(actual[0].token_ids)
        and actual[2].n_chars == len(text_b) + 1
    )


def test_published_stages_are_not_rerun(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    first, second = (
        corpus_pipeline.publish(spark, sample_dir, str(tmp_path)) for _ in range(2)
    )
    assert sorted(first.inputFiles()) == sorted(second.inputFiles())
    assert (
        second.filter("n_tokens >= 0").count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )


def test_duplicate_passage_of_short_words_is_kept_only_in_first_document(
    spark, sample_dir
):
    # Synthetic 55-word passages: one under 400 bytes, and one over both the word and byte thresholds.
    short, long = (
        " ".join(f"{stem}{i}" for i in range(55)) for stem in ("é", "lengthy")
    )
    texts = [
        f"one {short} two",
        f"three {short} four",
        f" {short}\n",
        f"[{long}]",
        f"({long})",
        "",
        None,
    ]
    rows = [(doc_id, text, "en", "a", 0) for doc_id, text in enumerate(texts)]
    actual = STAGES["suffix_array_dedup"](
        spark, documents(spark, rows, SCHEMA), sample_dir
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        0: texts[0],
        1: "three four",
        3: "[]",
        4: "()",
        5: "",
        6: None,
    }
    assert all(row.n_chars == len(row.text) for row in actual if row.text is not None)
