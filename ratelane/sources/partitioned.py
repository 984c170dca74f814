"""A table with one folder per partition that supports atomic overwrites of any set of partitions."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelane.sources import files, versions
from ratelane.sources.scratch import create_local_df

PARTITION_COLUMN = "part"


class PartitionedTable:
    """A table whose versions each store only the partitions they replaced, plus a manifest of all current ones.

    Unlike an in-place overwrite, a failure between two partition writes can't lose a row that moves from one
    partition to the other. Partition values are plain strings, such as ``2025-01``.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.path = path
        self.column = column
        self._version = versions.current(spark, path)

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self._version is not None

    @property
    def progress(self) -> Any:
        """The progress metadata that the last writer committed atomically with its data."""
        return self._version.details["progress"]

    @property
    def folders(self) -> dict[str, str]:
        """The folder of each partition, relative to the table path."""
        return self._version.details["folders"] if self._version else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        schema = StructType.fromJson(self._version.details["schema"])
        selected_keys = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & partitions
        )
        paths = [f"{self.path}/{self.folders[key]}" for key in sorted(selected_keys)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def replace(
        self, partitions: Collection[str], df: DataFrame, progress: Any
    ) -> None:
        """Atomically overwrite the given partitions, and any other partitions present in ``df``, with its rows."""
        folder = versions.begin_version(self.spark, self.path)
        df.withColumn(PARTITION_COLUMN, F.col(self.column)).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(folder)
        prefix = f"{PARTITION_COLUMN}="
        version_name = folder.rpartition("/")[2]
        written_folders = [
            name
            for name in files.list_folder(self.spark, folder)
            if name.startswith(prefix)
        ]
        folders = {
            key: location
            for key, location in self.folders.items()
            if key not in partitions
        }
        folders |= {
            name.removeprefix(prefix): f"{version_name}/{name}"
            for name in written_folders
        }
        details = {
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "progress": progress,
        }
        self._version = versions.finish(self.spark, folder, details)
