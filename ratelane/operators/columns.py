"""Helpers for selecting, cleaning and reshaping columns."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

log = logging.getLogger(__name__)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, allowing for spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def columns_of_type(
    df: DataFrame, data_type: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns with the given Spark type, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def available_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the requested columns that exist in the DataFrame, logging a warning for missing ones."""
    if missing_cols := [name for name in columns if name not in df.columns]:
        log.warning(
            "skipping columns that the table lacks: %s", ", ".join(missing_cols)
        )
    return [name for name in columns if name not in missing_cols]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so aggregates skip them instead of propagating them."""
    float_cols = {quoted(name) for name in columns_of_type(df, (DoubleType, FloatType))}
    sql_template = "CASE WHEN abs({0}) < double('Infinity') THEN {0} END AS {0}"
    return df.selectExpr(
        *(
            sql_template.format(name) if name in float_cols else name
            for name in map(quoted, df.columns)
        )
    )


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot to one (``column_name``, ``value``) row per non-null value, so a single scan covers all columns."""
    value_cols = [quoted(name) for name in columns]
    cast_df = df.selectExpr(
        *id_cols, *(f"CAST({name} AS {as_type}) AS {name}" for name in value_cols)
    )
    return cast_df.unpivot(list(id_cols), value_cols, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def complete_column_summary(
    summary_df: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Complete a summary keyed by ``column_name``, giving absent columns zero ``counts`` and nulls elsewhere."""
    names_df = summary_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return names_df.join(F.broadcast(summary_df), "column_name", "left").fillna(
        0, list(counts)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(tag_col), "*") for label, df in dfs.items()
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so downstream filters do not re-evaluate them."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
