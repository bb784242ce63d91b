"""Versioned manifest files on any Hadoop file system.

Data is written to new folders and becomes visible only when a small JSON manifest listing those folders
appears under ``_versions``. The commit is a single rename, so a job can safely stop at any point.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published first. Nothing was committed, so the job is safe to retry."""


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def unique_path(folder: str, prefix: str) -> str:
    """Return a path in ``folder`` that is unique across jobs and attempts."""
    return join_path(folder, f"{prefix}-{uuid.uuid4().hex}")


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, independent of the working directory."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def has_files(spark: SparkSession, pattern: str) -> bool:
    file_system, path = _resolve(spark, pattern)
    return bool(file_system.globStatus(path))


def latest_version(spark: SparkSession, location: str) -> int:
    """Return the latest published version number, or 0 if there is none."""

    def is_unpublished(version: int) -> bool:
        file_system, path = _resolve(spark, _version_path(location, version))
        return not file_system.exists(path)

    # Versions are contiguous, so use exponential search instead of listing a folder that streams keep adding to.
    upper_bound = 1
    while not is_unpublished(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
        )
        - 1
    )


def read_version(spark: SparkSession, location: str, version: int) -> dict[str, Any]:
    file_system, path = _resolve(spark, _version_path(location, version))
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_version(
    spark: SparkSession, location: str, version: int, manifest: dict[str, Any]
) -> None:
    """Commit ``manifest`` as ``version``. Fails if another job has already published that version."""
    file_system, target_path = _resolve(spark, _version_path(location, version))
    _, temp_path = _resolve(
        spark, unique_path(join_path(location, "_versions"), "_draft")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(manifest, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise ConcurrentPublishError(
            f"version {version} of {location} was published by another job"
        )


def _version_path(location: str, version: int) -> str:
    return join_path(location, "_versions", f"{version:010d}.json")


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
