"""File-system checks through the cluster's Hadoop file system (any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _resolve(spark, path)
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if there is no such folder."""
    hadoop_path, fs = _resolve(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def delete_path(spark: SparkSession, path: str) -> None:
    hadoop_path, fs = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def files_version(spark: SparkSession, path: str) -> tuple:
    """Name, length and change time of every file under `path`: differs after
    any delivery, also of a file with an old name."""
    hadoop_path, fs = _resolve(spark, path)
    files, found = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
