"""Files and folders on whatever file system Spark reaches them by."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for its calls."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, place = _locate(spark, path)
    return bool(files.exists(place))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    files, place = _locate(spark, path)
    return bool(files.exists(place) and files.getFileStatus(place).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The sorted names of what a folder holds; none if it does not exist."""
    files, place = _locate(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(place)) if files.exists(place) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, whole or not at all; fail if it exists."""
    files, place = _locate(spark, path)
    files.create(place, False).close()
