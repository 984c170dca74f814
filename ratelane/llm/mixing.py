"""Mix sources to target weights with exact token counts and no Python UDFs.

Documents in each source are ordered by a seeded hash and sampled in that order, over multiple epochs if the token
budget exceeds the source size. Sampling stops within the document where the running total reaches the budget. Only ids
and sizes are sorted to find this cutoff; the text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.llm.expressions import words_with_whitespace, words
from ratelane.llm.frames import join_lookup, unique_column_name, store
from ratelane.operators.ranking import with_exclusive_prefix_sum

SEED = 0


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.size(words(text)).cast("long")


def source_sizes(
    docs: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Sum token counts per source into (source, source_size) rows. Null sources form their own group."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(_tokens(size)).alias("source_size")
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column, assigning weights round-robin to sources in code point order, nulls last."""
    numbered = with_exclusive_prefix_sum(
        sources, [], [F.asc_nulls_last("source")], F.lit(1)
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("before") % len(weights)).cast("int"),
    )
    return numbered.withColumn("weight", weight).drop("before")


def with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` token count to (source, source_size, weight) rows.

    The total budget, ``budget_ratio`` times the corpus size, is allocated by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight to any sources still below their
    cap. Sources with a null or non-positive weight get a target of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    sources = store(sources)
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    # Water-filling: sources saturate in order of cap / weight. For each source, compute the tokens per unit weight
    # assuming exactly the preceding sources are saturated. A wrong assumption underestimates it, so take the maximum.
    order = [cap / weight, "source"]
    cumulative_caps = with_exclusive_prefix_sum(
        sources.filter(weight > 0), [], order, cap
    ).withColumnRenamed("before", "filled")
    cumulative_weights = with_exclusive_prefix_sum(cumulative_caps, [], order, weight)
    budget_left = budget_ratio * (total_size or 0) - F.col("filled")
    weight_left = F.lit(total_weight) - F.col("before")
    tokens_per_weight = (
        cumulative_weights.agg(
            F.max(budget_left / F.greatest(weight_left, weight))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn("target", F.least(cap, weight * tokens_per_weight))


def with_sampled_token_counts(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    output_col: str = "taken",
) -> DataFrame:
    """Add the number of tokens sampled from each document across all epochs, given (source, target) rows.

    The counts for each source sum to its rounded target. The result is deterministic regardless of partitioning or row
    order. Null is treated as a regular source, and sources without a target contribute no tokens. Null or negative
    sizes count as 0. Ids may be null. Rows with the same source, id and size get the same count: if the cutoff falls
    among them, they split the remaining budget evenly, rounded down. All rows and columns are preserved, except that
    an existing ``output_col`` is overwritten. Empty input yields empty output.
    """
    size = _tokens(size)
    cutoff_col = unique_column_name(docs, "plan")
    tiebreakers = F.col(id_col).alias("id"), size.alias("size")
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"), *tiebreakers
    )
    doc_keys = store(
        docs.select(
            F.struct(F.col(source_col).alias("source")).alias("key"),
            sort_key.alias("turn"),
        )
    )
    cutoffs = store(
        _compute_epoch_cutoffs(doc_keys, targets).select(
            "key", F.struct("epochs", "turn", "rest").alias(cutoff_col)
        )
    )

    sort_key_col = unique_column_name(docs, "turn")
    joined = join_lookup(
        docs.withColumn(sort_key_col, sort_key),
        F.struct(F.col(source_col).alias("source")),
        cutoffs,
    )
    doc_key = F.col(sort_key_col)
    cutoff = F.col(cutoff_col)
    last_epoch_tokens = (
        F.when(doc_key < cutoff["turn"], doc_key["size"])
        .when(doc_key == cutoff["turn"], cutoff["rest"])
        .otherwise(0)
    )
    sampled_tokens = F.coalesce(
        cutoff["epochs"] * doc_key["size"] + last_epoch_tokens, F.lit(0)
    )
    return joined.withColumn(output_col, sampled_tokens).drop(cutoff_col, sort_key_col)


def mix_texts(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mixed dataset, emitting a full row each time a document is sampled.

    Uses ``with_sampled_token_counts`` with words as tokens. The row at each source's cutoff is truncated after the
    last sampled word. Rows with no words are dropped.
    """
    size_col, sampled_col, remaining_col = (
        unique_column_name(docs, prefix) for prefix in ("size", "taken", "left")
    )
    sized = docs.withColumn(size_col, word_count(text_col))
    sampled = with_sampled_token_counts(
        sized, targets, F.col(size_col), seed, id_col, source_col, sampled_col
    )
    remaining_words = F.when(
        F.col(sampled_col) > 0, F.sequence(sampled_col, F.lit(1), -F.col(size_col))
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace(text_col), 1, F.col(remaining_col).cast("int")),
        "",
    )
    text = F.when(F.col(remaining_col) < F.col(size_col), truncated_text).otherwise(
        F.col(text_col)
    )
    return (
        sampled.withColumn(remaining_col, F.explode(remaining_words))
        .withColumn(text_col, text)
        .drop(size_col, sampled_col, remaining_col)
    )


def _tokens(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))


def _compute_epoch_cutoffs(doc_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Find where each source's token budget runs out.

    ``epochs`` is the number of full epochs, ``turn`` is the sort key of the document where the final partial epoch
    ends, and ``rest`` is the number of tokens that epoch samples from that document.
    """
    budgets = targets.groupBy(F.struct("source").alias("key")).agg(
        _tokens(F.round(F.max("target"))).alias("budget")
    )
    sources = (
        doc_keys.groupBy("key")
        .agg(F.sum("turn.size").alias("total"))
        .filter("total > 0")
        .join(budgets, "key")
    )
    sources = store(
        sources.selectExpr(
            "key", "budget div total AS epochs", "budget % total AS remainder"
        )
    )

    tie_groups = doc_keys.groupBy("key", "turn").agg(
        F.count("*").alias("n_rows"), F.sum("turn.size").alias("tokens")
    )
    running_totals = with_exclusive_prefix_sum(
        tie_groups, ["key"], ["turn"], F.col("tokens")
    ).join(sources, "key")
    cutoffs = running_totals.filter(
        "before <= remainder AND remainder < before + tokens"
    )
    return cutoffs.withColumn("rest", F.expr("(remainder - before) div n_rows"))
