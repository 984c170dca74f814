"""Read input tables from ``<folder>/<name>.parquet`` or ``<folder>/<name>.csv``, each a file or a folder of files.

Tables published by a job as ``<folder>/<name>`` are also supported. CSV files are split across tasks, so their values
must not contain line breaks unless the session sets ``spark.ratelane.csv.multiLine`` to true.

Every reader converts NaN and infinities to null, so downstream code handles only one kind of missing value.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ratelane.errors import InputError
from ratelane.operators.columns import nullify_non_finite
from ratelane.schemas import DOUBLE, TABLES, STRING, schema_of
from ratelane.sources import files, versions
from ratelane.sources.csv_files import (
    EXTERNAL_READ_OPTIONS,
    labelled_failures,
    verify_readable,
)

MULTI_LINE_CONF_KEY = "spark.ratelane.csv.multiLine"


class _TableSource(NamedTuple):
    """A table's path, file format and reader options."""

    path: str
    file_format: str
    options: dict


def _locate_table(spark: SparkSession, folder: str, name: str) -> _TableSource:
    csv_options = {
        **EXTERNAL_READ_OPTIONS,
        "multiLine": spark.conf.get(MULTI_LINE_CONF_KEY, "false"),
    }
    for file_format, options in ("parquet", {}), ("csv", csv_options):
        if files.exists(spark, path := f"{folder}/{name}.{file_format}"):
            return _TableSource(path, file_format, options)
    if version := versions.current(spark, f"{folder}/{name}"):
        return _TableSource(version.folder, "parquet", {})
    raise InputError(
        f"{name} is missing: {folder} holds neither {name}.parquet nor {name}.csv"
    )


def _load(
    reader: DataFrameReader | DataStreamReader, source: _TableSource, schema: StructType
) -> DataFrame:
    path, file_format, options = source
    if file_format == "parquet":
        return nullify_non_finite(reader.load(path, file_format, schema))
    # Unlike the CSV reader, a cast accepts all the spellings of NaN and infinity that other tools write.
    double_columns = [field.name for field in schema if field.dataType == DOUBLE]
    raw_schema = schema_of(
        **{
            field.name: STRING if field.name in double_columns else field.dataType
            for field in schema
        }
    )
    cast_template = "nvl2({0}, coalesce(try_cast({0} AS double), raise_error('{0} is not a number: ' || {0})), NULL)"
    raw_df = reader.load(path, file_format, raw_schema, **options)
    return nullify_non_finite(
        raw_df.withColumns(
            {name: F.expr(cast_template.format(name)) for name in double_columns}
        )
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _load(spark.read, _locate_table(spark, folder, name), TABLES[name])


def read_as_stored(
    spark: SparkSession, folder: str, name: str, *, infer_types: bool = True
) -> DataFrame:
    """Read any table with the columns found in its files. CSV schema inference requires an extra scan."""
    path, file_format, options = _locate_table(spark, folder, name)
    with labelled_failures(name):
        return nullify_non_finite(
            spark.read.load(path, file_format, inferSchema=infer_types, **options)
        )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    source = _locate_table(spark, folder, name)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder to be streamed, whereas a glob pattern can also match a single file.
    parent, _, basename = source.path.rpartition("/")
    return _load(reader, source._replace(path=f"{parent}/{{{basename}}}"), TABLES[name])


def require_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read and validate tables, raising one ``InputError`` that lists all that are missing, corrupt or lack columns."""
    tables, errors = [], []
    for name in names:
        try:
            tables.append(_read_validated_table(spark, folder, name))
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError("; ".join(errors))
    return tables


def _read_validated_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table after checking that it has all required columns.

    Parquet stores its types in the footer, whereas CSV must be parsed once to validate them.
    """
    actual_columns = read_as_stored(spark, folder, name, infer_types=False).columns
    if missing_columns := [
        column for column in TABLES[name].names if column not in actual_columns
    ]:
        raise InputError(f"{name} lacks the columns {', '.join(missing_columns)}")
    df = read_table(spark, folder, name)
    return (
        verify_readable(df, name)
        if _locate_table(spark, folder, name).file_format == "csv"
        else df
    )


def table_fingerprints(spark: SparkSession, folder: str, *names: str) -> list[str]:
    """Return a fingerprint of each table's files, used to distinguish a restart from a run on new data."""
    return [
        files.fingerprint(spark, _locate_table(spark, folder, name).path)
        for name in names
    ]
