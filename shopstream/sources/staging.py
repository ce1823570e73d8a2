"""Materialising intermediate results as Parquet in the shared scratch folder.

A job that reuses an intermediate result (the classified lines feed the
event append, the quarantine append and the counts) computes it once,
writes it to a Parquet stage under ``spark.checkpoint.dir`` and reads it
back. Unlike an eager reliable ``DataFrame.checkpoint()``, which runs its
plan once to count and again to write, the stage is computed exactly once;
it is columnar, so later reads prune columns; and it lives on shared
storage, so losing an executor loses nothing. A job removes the stages it
made once nothing reads them; small ones it returns stay as scratch data
under the checkpoint folder, which the cluster's retention policy clears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import scratch_path


def materialize(df: DataFrame, purpose: str = "stage",
                created: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to a fresh stage folder and return it read back.

    The folder's path is added to ``created`` when given, so the job that
    made it can remove it with ``remove_stages`` once nothing reads it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    if created is not None:
        created.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_stages(spark: SparkSession, created: list[str]) -> None:
    """Delete stage folders this job created (and only those)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in created:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
    created.clear()
