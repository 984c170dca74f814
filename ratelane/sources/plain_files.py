"""Read text files as numbered lines, either from a path or from a column of whole-file contents.

One leading byte-order mark is stripped. Lines are split on line feeds only, so carriage returns are preserved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.errors import InputError
from ratelane.operators.ranking import with_row_position
from ratelane.sources.csv_files import labelled_failures, locate_csv
from ratelane.sources.scratch import checkpoint


def read_lines(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Read the files at a path as ``file_id`` (a hash of the label and file name), ``line_no`` and ``line``.

    A single file may be split across tasks.
    """
    location = locate_csv(spark, path)
    if location is None:
        raise InputError(f"{label} is missing: nothing at {path}")
    with labelled_failures(label):
        lines_df = spark.read.text(location, lineSep="\n").select(
            F.xxhash64(F.lit(label), "_metadata.file_name").alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("read"),
            "value",
        )
        numbered_df = with_row_position(
            checkpoint(lines_df), ["file_id"], ["block", "read"]
        )
    return numbered_df.selectExpr("file_id", "position + 1 AS line_no", "value AS line")


def split_into_lines(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of file contents into 1-based ``line_no`` and ``line``. Null or empty content yields no rows."""
    numbered_df = df.select(
        "*", F.posexplode(_split_content(F.col(column))).alias("line_no", "line")
    ).drop(column)
    return numbered_df.withColumn("line_no", F.col("line_no").cast("long") + 1)


def _split_content(content: Column) -> Column:
    text = F.regexp_replace(content, "\\A\N{BYTE ORDER MARK}|\n\\z", "")
    return F.when(~content.isin("", "\N{BYTE ORDER MARK}"), F.split(text, "\n"))
