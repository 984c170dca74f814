"""Replace outputs atomically, so that readers always see a complete old or new version.

An output is a folder of numbered versions. A version is committed once its marker file exists, and the highest
committed version is current. Nothing is renamed or deleted, so this also works on object stores, a job can
overwrite a table that it is reading, and partial writes from interrupted jobs are ignored.
"""

import json
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from ratelane.sources import files

VERSION_NAME = re.compile(r"v[0-9]{9}")
MARKER = "_PUBLISHED"
DETAILS = "_details.json"


@dataclass(frozen=True)
class Version:
    """A committed version's folder and the metadata recorded by its writer."""

    folder: str
    details: dict[str, Any]


def _list_version_names(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in files.list_folder(spark, path) if VERSION_NAME.fullmatch(name)
    ]


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains any version folder, committed or not."""
    return bool(_list_version_names(spark, path))


def begin_version(spark: SparkSession, path: str) -> str:
    """Return the folder to write the next version to."""
    max_version = max(
        (int(name[1:]) for name in _list_version_names(spark, path)), default=0
    )
    return f"{path}/v{max_version + 1:09d}"


def finish(
    spark: SparkSession, folder: str, details: dict[str, Any] | None = None
) -> Version:
    """Commit a fully written folder as the current version."""
    version = Version(folder, details or {})
    files.write_text(
        spark, f"{folder}/{DETAILS}", json.dumps(version.details, indent=1, default=str)
    )
    files.write_text(spark, f"{folder}/{MARKER}", "")
    return version


def current(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, if any."""
    for name in reversed(_list_version_names(spark, path)):
        folder = f"{path}/{name}"
        if files.exists(spark, f"{folder}/{MARKER}"):
            return Version(
                folder, json.loads(files.read_text(spark, f"{folder}/{DETAILS}"))
            )
    return None
