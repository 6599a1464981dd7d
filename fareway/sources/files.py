"""Files in any storage that Spark reads, through the file system that a path belongs to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file(spark: SparkSession, path: str):
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()), file


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    system, file = _file(spark, path)
    return system.exists(file)


def delete_file(spark: SparkSession, path: str) -> bool:
    """Deletes one file, never a folder; says whether it was there."""
    system, file = _file(spark, path)
    return system.exists(file) and system.delete(file, False)


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Deletes a folder with all it holds. Only for folders that the same run has made."""
    system, file = _file(spark, path)
    return system.delete(file, True)
