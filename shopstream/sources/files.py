"""Steps on files that Hadoop's file systems take, whatever the storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder in one step; fails if ``target`` exists."""
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    path = hadoop.Path(source)
    file_system = path.getFileSystem(context._jsc.hadoopConfiguration())
    options = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    hadoop.FileContext.getFileContext(file_system.getUri(), context._jsc.hadoopConfiguration()).rename(
        file_system.makeQualified(path), file_system.makeQualified(hadoop.Path(target)), options)
