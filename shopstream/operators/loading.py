"""Per-batch load accounting: what each ingest attempt read, loaded and rejected.

Every non-blank line is read; it is rejected, loaded (the first valid copy
of an id not yet in the warehouse) or a duplicate (any other valid line), so
``events_read = events_loaded + duplicates + rejected`` always holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COUNTS = ("events_read", "events_loaded", "duplicates", "rejected")


def batch_sources(landing_files: DataFrame) -> DataFrame:
    """One row per landed batch: its id and the file (or folder) it landed as.

    A batch landed as a folder of part files is named by the folder.
    """
    top = F.regexp_extract(F.col("file_name"), r"^([^/]+)", 1)
    return landing_files.groupBy("batch_id").agg(F.min(top).alias("source_file"))


def line_counts(checked: DataFrame, key: str = "batch_id") -> DataFrame:
    """Per batch (or file): non-blank lines read, rejected and valid."""
    return checked.groupBy(key).agg(
        F.count(F.lit(1)).alias("events_read"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
        F.count_if(F.col("error").isNull()).alias("valid"),
    )


def audit_counts(units: DataFrame, checked: DataFrame, loaded: DataFrame,
                 key: str = "batch_id") -> DataFrame:
    """Counts for every unit of ``units`` (batches or files), zeros included.

    ``units`` lists what was attempted (so an empty batch still gets a row),
    ``checked`` the validated lines and ``loaded`` the events written, each
    tagged with ``key``.
    """
    lines = line_counts(checked, key)
    loads = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("events_loaded"))
    joined = units.join(lines, key, "left").join(loads, key, "left")
    read = F.coalesce(F.col("events_read"), F.lit(0)).cast("long")
    loaded_n = F.coalesce(F.col("events_loaded"), F.lit(0)).cast("long")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected"), F.lit(0)).cast("long")
    others = [c for c in units.columns if c != key]
    return joined.select(
        key, *others,
        read.alias("events_read"),
        loaded_n.alias("events_loaded"),
        (valid - loaded_n).alias("duplicates"),
        rejected.alias("rejected"),
    )


def replay_totals(audit_rows: DataFrame) -> DataFrame:
    """One row summing a replay's audit rows; zeros when nothing was replayed."""
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return audit_rows.agg(
        F.count(F.lit(1)).alias("files"),
        total("events_read").alias("read"),
        total("events_loaded").alias("loaded"),
        total("duplicates").alias("duplicates"),
        total("rejected").alias("rejected"),
    )
