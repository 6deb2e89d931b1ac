"""Versioned tables: whole-table replacement without deleting anything.

A table folder holds ``version=<n>`` sub-folders, and each of those one folder
per attempt at writing it. An attempt counts once Spark has left its
``_SUCCESS`` marker, so a write that failed halfway is passed over and can be
repeated. Replacing the table writes the next version; readers take the newest
version that has a finished attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.paths import partition_values, path_exists

VERSION = "version"
ATTEMPT = "attempt"


def committed_version(spark: SparkSession, path: str, number: int) -> str | None:
    """The folder that holds a version's rows, or None if no attempt has finished."""
    folder = f"{path.rstrip('/')}/{VERSION}={number}"
    for attempt in partition_values(spark, folder, ATTEMPT):
        if path_exists(spark, f"{folder}/{ATTEMPT}={attempt}/_SUCCESS"):
            return f"{folder}/{ATTEMPT}={attempt}"
    return None


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of a table, ascending."""
    numbers = sorted(int(v) for v in partition_values(spark, path, VERSION))
    return [n for n in numbers if committed_version(spark, path, n)]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest committed version."""
    for number in sorted((int(v) for v in partition_values(spark, path, VERSION)), reverse=True):
        if folder := committed_version(spark, path, number):
            return folder
    return None


def write_version(df: DataFrame, path: str, number: int | None = None, partition_by: str | None = None) -> str:
    """Write ``df`` as a version of the table at ``path`` and return its folder.

    Without ``number`` the next version after the newest one is written.
    With ``number``, a version that is already committed is left as it is,
    so replaying the same write changes nothing. ``partition_by`` names a
    column whose values get a sub-folder each.
    """
    spark = df.sparkSession
    if number is None:
        existing = [int(v) for v in partition_values(spark, path, VERSION)]
        number = max(existing, default=0) + 1
    if folder := committed_version(spark, path, number):
        return folder
    folder = f"{path.rstrip('/')}/{VERSION}={number}/{ATTEMPT}={uuid.uuid4().hex}"
    df.write.parquet(folder, partitionBy=partition_by)
    return folder


def read_versions(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of all committed versions together, for tables that grow by versions."""
    folders = [committed_version(spark, path, number) for number in versions(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_version_before(spark: SparkSession, path: str, number: int, schema) -> DataFrame:
    """The newest committed version older than ``number``; empty if there is none."""
    earlier = [version for version in versions(spark, path) if version < number]
    reader = spark.read.schema(schema)
    return reader.parquet(committed_version(spark, path, earlier[-1])) if earlier else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest committed version, or None (an empty frame with ``schema``)."""
    folder = latest_version(spark, path)
    if folder is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)
