"""The landing zone: batches of JSON-lines files, as lines and as a listing.

A batch lands as ``events_<batch_id>.jsonl``, either one file or a folder of
that name holding numbered part files. Every job works on two frames:

* ``lines``: ``batch_id, file_name, line_no, line``, one row per physical
  line (blank ones included), where ``file_name`` is the path under the
  landing root and ``line_no`` the 1-based position in that file;
* ``files``: ``file_name, batch_id, size_bytes, landed_at``, the listing,
  which also holds zero-byte files that have no lines.

They come either from tables (``landing_lines`` / ``landing_files`` Parquet
tables) or straight from a folder of files.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.schema import LANDING_FILES, LANDING_LINES

BATCH_NAME = r"^events_([^/]+)\.jsonl(/.*)?$"


class LandedFile(NamedTuple):
    """A row of the listing."""

    file_name: str
    batch_id: str
    size_bytes: int
    landed_at: datetime


@dataclass
class Landing:
    lines: DataFrame
    files: DataFrame

    def since(self, batch_id: str | None) -> Landing:
        """Only batches with id >= ``batch_id`` (string order; prefixes work)."""
        if batch_id is None:
            return self
        return Landing(self.lines.where(F.col("batch_id") >= F.lit(batch_id)),
                       self.files.where(F.col("batch_id") >= F.lit(batch_id)))

    def only(self, batch_id: str) -> Landing:
        """One batch."""
        return Landing(self.lines.where(F.col("batch_id") == F.lit(batch_id)),
                       self.files.where(F.col("batch_id") == F.lit(batch_id)))

    def without(self, batch_ids: list[str]) -> Landing:
        """All batches but a few named ones."""
        if not batch_ids:
            return self
        return Landing(self.lines.where(~F.col("batch_id").isin(batch_ids)),
                       self.files.where(~F.col("batch_id").isin(batch_ids)))

    def among(self, batches: DataFrame) -> Landing:
        """The batches whose id is in ``batches``."""
        ids = batches.select("batch_id").distinct()
        return Landing(self.lines.join(ids, "batch_id", "left_semi").select(*self.lines.columns),
                       self.files.join(ids, "batch_id", "left_semi").select(*self.files.columns))


class FolderLanding(Landing):
    """A landing folder; batches are chosen by file name, before any file is read."""

    def __init__(self, spark: SparkSession, root: str, listed: list[LandedFile]):
        self._spark, self._root, self._listed = spark, root, listed
        super().__init__(read_landing_folder(spark, root, [f.file_name for f in listed]),
                         spark.createDataFrame(listed, LANDING_FILES))

    def _where(self, wanted: Callable[[str], bool]) -> Landing:
        return FolderLanding(self._spark, self._root,
                             [f for f in self._listed if wanted(f.batch_id)])

    def since(self, batch_id: str | None) -> Landing:
        return self if batch_id is None else self._where(lambda b: b >= batch_id)

    def only(self, batch_id: str) -> Landing:
        return self._where(lambda b: b == batch_id)

    def without(self, batch_ids: list[str]) -> Landing:
        return self._where(lambda b: b not in batch_ids) if batch_ids else self

    def among(self, batches: DataFrame) -> Landing:
        ids = {r.batch_id for r in batches.select("batch_id").distinct().collect()}
        return self._where(ids.__contains__)


def _read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def landing_from_tables(spark: SparkSession, root: str) -> Landing:
    """The landing zone as recorded in ``landing_lines`` and ``landing_files``."""
    root = root.rstrip("/")
    return Landing(_read_table(spark, f"{root}/landing_lines.parquet", LANDING_LINES),
                   _read_table(spark, f"{root}/landing_files.parquet", LANDING_FILES))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(conf)


def landed_files(spark: SparkSession, root: str) -> list[LandedFile]:
    """Name, batch, size and time of each ``events_*.jsonl`` file or folder part.

    Only file metadata is listed, as any read of the folder does; a missing
    root lists nothing.
    """
    root = root.rstrip("/")
    jvm, base, fs = _hadoop_fs(spark, root)
    found = []
    if fs.exists(base):
        above = len(fs.makeQualified(base).toString().rstrip("/")) + 1
        for pattern in ("events_*.jsonl", "events_*.jsonl/*.jsonl"):
            for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{pattern}")) or []:
                name = status.getPath().toString()[above:]
                batch = re.match(BATCH_NAME, name)
                if batch and not status.isDirectory():
                    landed = datetime.fromtimestamp(status.getModificationTime() / 1000.0,
                                                    tz=timezone.utc).replace(tzinfo=None)
                    found.append(LandedFile(name, batch[1], int(status.getLen()), landed))
    return found


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed files of a folder, as a listing table."""
    return spark.createDataFrame(landed_files(spark, root), LANDING_FILES)


def path_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of text files with their exact 1-based number in their file.

    Text files carry no row index, so each line's position is rebuilt from
    where it was read: a file is split into byte ranges, rows within one
    range keep their order under ``monotonically_increasing_id``, and a small
    per-range table of line counts gives each range its starting line. No
    task ever has to sort a whole file. Returns ``_path, line_no, line``.
    """
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    ranges = raw.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = ranges.withColumn(
        "_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    return raw.join(ranges, ["_path", "_block"]).select(
        "_path",
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).cast("long")
        .alias("line_no"),
        "line")


def read_landing_folder(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Lines of the named files under ``root``, with exact 1-based line numbers."""
    if not names:
        return spark.createDataFrame([], LANDING_LINES)
    numbered = numbered_lines(spark, [f"{root.rstrip('/')}/{n}" for n in names])
    rel = F.regexp_extract(F.col("_path"), r"(events_[^/]+\.jsonl(/[^/]+)?)$", 1)
    return numbered.select(
        F.regexp_extract(rel, BATCH_NAME, 1).alias("batch_id"),
        rel.alias("file_name"),
        "line_no",
        "line",
    )


def landing_from_folder(spark: SparkSession, root: str) -> Landing:
    """The landing zone read straight from its folder of JSON-lines files."""
    return FolderLanding(spark, root, landed_files(spark, root))
