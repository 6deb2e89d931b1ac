"""Folder listing on the cluster's file system (local, HDFS or object store),
through the Hadoop file system that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` among the ``column=<value>`` sub-folders of ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = column + "="
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))
