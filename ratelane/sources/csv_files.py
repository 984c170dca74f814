"""Lossless CSV reading and writing, with read errors that identify the failing input."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratelane.errors import InputError
from ratelane.operators.columns import union_with_tag, nullify_non_finite
from ratelane.schemas import STRING, schema_of
from ratelane.sources import files, versions

log = logging.getLogger(__name__)

# RFC 4180 quoting. An explicit line separator stops the parser from normalizing line breaks inside values.
DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
WRITE_OPTIONS = {
    **DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {**DIALECT, "mode": "FAILFAST", "enforceSchema": False}
# External files may use any common line ending, so let Spark detect the separator.
EXTERNAL_READ_OPTIONS = {
    option: value for option, value in READ_OPTIONS.items() if option != "lineSep"
}


@contextmanager
def labelled_failures(label: str) -> Iterator[None]:
    """Re-raise a Spark read failure as an ``InputError`` that names the input."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        lines = [
            line
            for line in str(error).splitlines()
            if line and not line.startswith("\t")
        ]
        causes = [line for line in lines if line.startswith("Caused by")]
        raise InputError(f"{label} is unreadable: {(causes or lines)[0]}") from error


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder. Nulls, non-finite numbers and empty strings all become empty fields."""
    nullify_non_finite(df).write.options(**WRITE_OPTIONS).csv(folder)


def locate_csv(spark: SparkSession, path: str) -> str | None:
    """Resolve a published output, plain folder or single file to its data path, or return None if it is missing."""
    if versions.is_versioned(spark, path):
        version = versions.current(spark, path)
        return version and version.folder
    return path if files.exists(spark, path) else None


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    label: str,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files whose header must match the schema. A bad header or malformed row fails the action that reads it.

    ``multi_line`` allows line breaks in quoted values, but prevents splitting a file across tasks.
    """
    location = locate_csv(spark, path)
    if location is None:
        raise InputError(f"{label} is missing: nothing at {path}")
    return nullify_non_finite(
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .csv(location, multiLine=multi_line)
    )


def verify_readable(df: DataFrame, label: str) -> DataFrame:
    """Eagerly parse every field so that a corrupt input is reported by name before any downstream work."""
    with labelled_failures(label):
        df.write.format("noop").mode("append").save()
    return df


def read_header(spark: SparkSession, location: str) -> list[str]:
    """Return the column names from the header of a file, or of one file in a folder."""
    return spark.read.options(**READ_OPTIONS).csv(location).columns


def union_existing_csvs(
    spark: SparkSession, paths: Mapping[str, str], types: StructType, tag_column: str
) -> DataFrame:
    """Union the inputs that exist by column name, storing each row's key from ``paths`` in ``tag_column``.

    Column types come from ``types``; unlisted columns are read as strings.
    """
    types_by_name = {field.name: field.dataType for field in types}
    dfs_by_label = {}
    for label, path in paths.items():
        location = locate_csv(spark, path)
        if location is None:
            log.warning("going on without %s: nothing at %s", label, path)
            continue
        with labelled_failures(label):
            schema = schema_of(
                **{
                    name: types_by_name.get(name, STRING)
                    for name in read_header(spark, location)
                }
            )
        dfs_by_label[label] = read_csv(spark, location, schema, label)
    if not dfs_by_label:
        raise InputError(f"none of the inputs exists: {', '.join(paths.values())}")
    return union_with_tag(dfs_by_label, tag_column)
