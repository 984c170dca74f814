"""Corpus pipeline from raw documents to token IDs: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns, including any extra ones. All stages accept an empty DataFrame.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.llm import (
    bpe,
    mixing,
    quality,
    queries,
    simhash,
    spans,
    substring_dedup,
    suffix_dedup,
)
from ratelane.llm.frames import (
    Stage,
    run_resumable_stages,
    run_stages,
    unique_column_name,
    materialize_and_clean_up,
)
from ratelane.session import build_session
from ratelane.sources import files
from ratelane.sources.outputs import Outputs
from ratelane.sources.tables import table_fingerprints


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest ID in each group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated substrings, respecting character boundaries, then deduplicate passages.

    A passage of fifty short words can fall below the byte threshold, so a second, word-level pass follows. That pass
    keeps each passage in the document with the lowest ID. Documents whose text is removed entirely are dropped;
    documents whose text was already null or empty are kept.
    """
    return _recompute_char_counts(
        _remove_repeated_passages(
            materialize_and_clean_up(partial(_remove_repeated_substrings, docs))
        )
    )


def _remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    spans_col = unique_column_name(docs, "spans")
    annotated = suffix_dedup.with_repeated_spans(docs, spans_col=spans_col)
    repeated_spans = F.col(spans_col)
    remaining = annotated.filter(
        (F.size(repeated_spans) == 0)
        | (spans.total_span_length(repeated_spans) < F.octet_length("text"))
    )
    return remaining.withColumn(
        "text", suffix_dedup.text_outside(F.col("text"), repeated_spans)
    ).drop(spans_col)


def _remove_repeated_passages(docs: DataFrame) -> DataFrame:
    spans_col = unique_column_name(docs, "spans")
    annotated = substring_dedup.with_repeated_spans(docs, spans_col=spans_col)
    repeated_spans = F.col(spans_col)
    remaining = annotated.filter(
        (F.size(repeated_spans) == 0)
        | (spans.total_span_length(repeated_spans) < mixing.word_count("text"))
    )
    return remaining.withColumn(
        "text", substring_dedup.remove_spans(F.col("text"), repeated_spans)
    ).drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget, with one row per sampled copy. Documents with no words are dropped."""
    targets = queries.mix_targets(mixing.source_sizes(docs, mixing.word_count("text")))
    return _recompute_char_counts(mixing.mix_texts(docs, targets))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decoded`` (the tokens decoded back to text).

    Existing columns with those names are overwritten. Null or empty text yields no tokens.
    """
    encoded = bpe.encode_and_decode(docs, queries.default_tokenizer())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def _bind_stages(spark: SparkSession, sf_dir: str) -> dict[str, Stage]:
    return {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    return run_stages(docs, _bind_stages(spark, sf_dir).values())


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but publish each result as a table named after its stage. A restart skips completed stages."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    tokenizer_fingerprint = files.fingerprint(spark, queries.default_tokenizer())
    input_fingerprints = [
        *table_fingerprints(spark, sf_dir, "documents", "labels"),
        tokenizer_fingerprint,
    ]
    return run_resumable_stages(
        docs,
        _bind_stages(spark, sf_dir),
        Outputs(spark, output_dir),
        input_fingerprints,
    )


def main() -> None:
    """Run the pipeline and publish every stage's output. Token IDs are written to the ``bpe_encoding`` table."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds the tables documents and labels",
    )
    parser.add_argument("--output", required=True, help="the folder to publish under")
    args = parser.parse_args()
    publish(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
