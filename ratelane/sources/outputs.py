"""Publish a job's tables, CSV files and reports, replacing each output atomically."""

import logging
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratelane.session import run_concurrently
from ratelane.sources import versions
from ratelane.sources.csv_files import write_csv
from ratelane.sources.scratch import create_scratch_folder, materialize_summary
from ratelane.sources.versions import Version

log = logging.getLogger(__name__)


def _coalesce_if_local(df: DataFrame) -> DataFrame:
    return df.coalesce(1) if df.isLocal() else df


class Outputs:
    """Publishes outputs under one folder, which defaults to a scratch folder that lasts for the session."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "outputs")

    def path(self, name: str) -> str:
        """Return the folder that contains an output's versions."""
        return f"{self.folder}/{name}"

    def current(self, name: str) -> Version | None:
        """Return the latest published version of an output, if any."""
        return versions.current(self.spark, self.path(name))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a Parquet table and return a DataFrame that reads it back."""
        folder = versions.begin_version(self.spark, self.path(name))
        _coalesce_if_local(df).write.parquet(folder)
        self._finish(folder, {"schema": df.schema.jsonValue()})
        return self.spark.read.schema(df.schema).parquet(folder)

    def stored_table(self, name: str) -> DataFrame | None:
        """Read the latest published version of a table, if any."""
        version = self.current(name)
        if version is None:
            return None
        return self.spark.read.schema(
            StructType.fromJson(version.details["schema"])
        ).parquet(version.folder)

    def csv(self, name: str, df: DataFrame) -> None:
        """Publish a DataFrame as CSV files with a header."""
        folder = versions.begin_version(self.spark, self.path(name))
        write_csv(_coalesce_if_local(df), folder)
        self._finish(folder, {"columns": df.columns})

    def report(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Publish a summary as CSV, in a single file if it is small, and return the materialized DataFrame."""
        materialized_df = materialize_summary(summary_df)
        self.csv(name, materialized_df)
        return materialized_df

    def reports(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and publish independent summaries concurrently."""

        def publish(name: str) -> DataFrame:
            return self.report(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, (partial(publish, name) for name in builders)
                ),
            )
        )

    def note(self, name: str, **metrics: Any) -> None:
        """Log metrics and publish them as JSON."""
        log.info("%s: %s", name, metrics)
        versions.finish(
            self.spark, versions.begin_version(self.spark, self.path(name)), metrics
        )

    def _finish(self, folder: str, details: dict[str, Any]) -> None:
        versions.finish(self.spark, folder, details)
        log.info("published %s", folder)
