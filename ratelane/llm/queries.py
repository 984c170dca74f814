"""Queries that run each corpus operator with production settings on a full table in an input directory.

Results contain digests instead of long texts, so runs are cheap to store and compare.
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.llm import bpe, html_extraction, mixing, quality, simhash, spans
from ratelane.llm import substring_dedup, suffix_dedup, url_filter, vector_search
from ratelane.llm.additive_model import AdditiveModel
from ratelane.llm.expressions import utf8, words
from ratelane.llm.frames import store
from ratelane.llm.url_filter import ALLOW, BLOCK
from ratelane.session import ensure_parallelism
from ratelane.sources.scratch import create_local_df

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
# Use every 50th vector as a top-5 query, with components quantised to steps of 1/256.
QUERY_EVERY = 50
NEIGHBOURS = 5
STEPS_PER_UNIT = 256
# Labels are split into four folds by id, with one fold held out from training.
LABEL_FOLDS, HELD_OUT_FOLD = 4, 2
# The mix is 1.5 times the corpus size and samples each document at most twice.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has too few partitions to use all cores."""
    return ensure_parallelism(spark.read.parquet(f"{input_dir}/{name}.parquet"))


def default_tokenizer() -> str:
    """Return the URI of the production tokenizer under ``TOKENIZER_DIR`` on the submitting machine."""
    return "file:" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def quality_model(spark: SparkSession, input_dir: str) -> AdditiveModel:
    """Train the quality model on the labelled documents, excluding the held-out fold."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").filter(~_is_held_out())
    return quality.train(read_corpus_table(spark, input_dir, "documents"), labels)


def mix_targets(sources: DataFrame) -> DataFrame:
    """Add the production ``weight`` and ``target`` columns to (source, source_size) rows."""
    return mixing.with_targets(
        mixing.with_round_robin_weights(store(sources), SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-document statistics for removing all occurrences of duplicated 400-byte substrings."""
    docs_with_spans = suffix_dedup.with_repeated_spans(
        read_corpus_table(spark, input_dir, "documents")
    )
    return docs_with_spans.select(
        "doc_id",
        F.length(utf8("text")).cast("long").alias("n_bytes"),
        spans.total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(spans.remove_byte_spans(utf8("text"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return bpe.encode_and_decode(
        docs, tokenizer_path or default_tokenizer(), packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / bpe.PACKED_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-word passages that appear in an earlier document."""
    docs_with_spans = substring_dedup.with_repeated_spans(
        read_corpus_table(spark, input_dir, "documents")
    )
    return docs_with_spans.withColumn("words", words("text")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        spans.total_span_length(F.col("spans")).alias("n_removed"),
        F.sha2(
            F.array_join(spans.remove_array_spans(F.col("words"), F.col("spans")), " "),
            256,
        ).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = url_filter.classify_urls(
        spark.read.parquet(f"{input_dir}/pages.parquet"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by fixed-point inner product, excluding self-matches."""

    def quantise(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf,
            F.floor(component.cast("double") * STEPS_PER_UNIT),
        )

    embeddings = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return vector_search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    scored = quality.with_scores(
        read_corpus_table(spark, input_dir, "documents"),
        quality_model(spark, input_dir),
    )
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's size and target."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    doc_sizes = store(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    targets = mix_targets(mixing.source_sizes(doc_sizes, F.col("size")))
    sampled = mixing.with_sampled_token_counts(doc_sizes, targets, F.col("size"))
    joined = sampled.join(
        targets.withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    )
    return joined.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_extraction.with_main_text(
        read_corpus_table(spark, input_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
