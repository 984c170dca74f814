"""Ordinal encoding of categorical columns. The codebook is a DataFrame, so it scales to high-cardinality data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.operators.columns import unpivot_values, union_with_tag
from ratelane.operators.joins import join_summary
from ratelane.operators.ranking import with_row_position
from ratelane.sources.scratch import materialize_summary

# Placeholder category for null values.
MISSING_CATEGORY = "nan"


def _category(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(MISSING_CATEGORY))


def build_codebook(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Assign zero-based codes to each column's distinct values across all tables, in code point order.

    Returns ``column_name``, ``value`` and ``code``, plus an ``n_<key>`` column with the value's count in each table.
    """
    category_cols = [_category(name).alias(name) for name in columns]
    combined_df = union_with_tag(
        {key: table.select(*category_cols) for key, table in tables.items()}, "_table"
    )
    count_exprs = {f"n_{key}": F.count_if(F.col("_table") == key) for key in tables}
    grouped = unpivot_values(combined_df, columns, ["_table"], "string").groupBy(
        "column_name", "value"
    )
    counts_df = materialize_summary(
        grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    indexed_df = with_row_position(counts_df, ["column_name"], ["value"])
    return materialize_summary(
        indexed_df.select(
            "column_name",
            "value",
            F.col("position").cast("int").alias("code"),
            *count_exprs,
        )
    )


def with_codes(df: DataFrame, codebook: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_enc`` for each column. Values not in the codebook are encoded as null."""
    codebook = materialize_summary(codebook)
    for name in columns:
        lookup_df = codebook.filter(F.col("column_name") == name).selectExpr(
            "value AS _category", f"code AS {name}_enc"
        )
        keyed_df = df.withColumn("_category", _category(name))
        if codebook.isLocal():
            encoded_df = keyed_df.join(F.broadcast(lookup_df), "_category", "left")
        else:
            encoded_df = join_summary(keyed_df, lookup_df, ["_category"], "left")
        df = encoded_df.drop("_category")
    return df
