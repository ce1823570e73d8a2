"""Continuous ingest of newly landed files with Structured Streaming.

The stream's source is the landing zone's listing, one record per landed file,
zero-byte files included: either the folder itself, as Spark lists it, or small
Parquet manifest files with the ``landing_files`` columns. Spark takes them in
modification-time order and records its progress in the query checkpoint, so a
restart neither re-reads a finished file nor skips one.

A micro-batch compares its events with everything loaded before. A backlog is
therefore taken in a few large micro-batches (``files_in_a_step``), so that the time
of catching up grows with what has landed and not with files times history.

Each micro-batch is handled by ``foreachBatch``: the listed files' lines are
validated, deduplicated and appended exactly as an audited ingest does, with
one audit row per file, in delivery order (landed_at, then file name, then
line). All writes of a micro-batch go to load folders named after the
query and its epoch id and are written in overwrite mode, so a micro-batch
replayed after a failure replaces its own output instead of adding to it,
and compares against the history as it was before its first attempt.

Optional mart maintainers run after each micro-batch's load and keep the
daily marts current (see ``shopstream.streaming.incremental``).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.plans.build import quality_gate
from shopstream.plans.ingest import load_lines, write_audit
from shopstream.schema import LANDING_FILES
from shopstream.sources.landing import landed_files, read_landing_folder
from shopstream.sources.warehouse import Warehouse, new_load_token, utc_now

DELIVERY_ORDER = ("landed_at", "file_name", "line_no")

MartMaintainer = Callable[[Warehouse, str], None]

# A backlog is caught up in about so many micro-batches, each a point to restart from.
STEPS = 4
# Fewer files are never worth a micro-batch of their own; more names make plans too long.
LEAST_FILES, MOST_FILES = 8, 10_000
# Landed text that one task parses, some ten seconds of work.
BYTES_IN_A_TASK = 32 << 20


def files_in_a_step(landed: int) -> int:
    """Files to take per micro-batch when up to ``landed`` files wait."""
    return min(max(-(-landed // STEPS), LEAST_FILES), MOST_FILES)


def stream_token(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark saved in the stream's checkpoint before its first batch.

    Restarts keep it, and a new checkpoint at the same place gets another one.
    """
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]


def ingest_listed_files(warehouse: Warehouse, listed: DataFrame,
                        lines_source: DataFrame | Callable[[list[str]], DataFrame],
                        load_id: str, maintainers: tuple[MartMaintainer, ...] = ()) -> None:
    """Audited ingest of the files in ``listed``, one audit row per file.

    ``lines_source`` holds landed lines for (at least) those files, or is a
    function from a list of file names to their lines (such as reading them
    from the landing folder); only the listed files' lines are taken, joined
    to their delivery time.
    """
    snapshot = warehouse.snapshot()
    stream, _, number = load_id.rpartition("-")
    if number <= snapshot.merged.get(stream, ""):
        return  # loaded before, and merged with other loads since
    files = (listed.select(*LANDING_FILES.fieldNames()).dropDuplicates(["file_name"])
             .where(~F.col("batch_id").isin(snapshot.withdrawn)))
    # A micro-batch lists at most ``maxFilesPerTrigger`` files: their names
    # are a bounded list (filtering on them prunes the landed-lines scan) and
    # their listing rows, read once, are safe to broadcast.
    rows = files.collect()
    files = warehouse.spark.createDataFrame(rows, files.schema)
    names = [r.file_name for r in rows]
    delivered = F.broadcast(files.select("file_name", "landed_at"))
    source = lines_source(names) if callable(lines_source) else \
        lines_source.where(F.col("file_name").isin(names))
    # The listed lines may lie in one corner of a large table, so they are dealt anew:
    # parsing them costs far more than moving them.
    tasks = max(warehouse.spark.sparkContext.defaultParallelism,
                sum(r.size_bytes or 0 for r in rows) // BYTES_IN_A_TASK)
    lines = (source.join(delivered, "file_name", "inner")
             .select("batch_id", "file_name", "line_no", "line", "landed_at")
             .repartition(tasks, "file_name", "line_no"))
    units = files.select("file_name", "batch_id", F.col("file_name").alias("source_file"))
    with warehouse.transaction():
        write_audit(warehouse, load_lines(warehouse, lines, units, key="file_name",
                                          order=DELIVERY_ORDER, load_id=load_id))
        for maintain in maintainers:
            maintain(warehouse, load_id)


def files_in_manifest(spark: SparkSession, manifest_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The stream of landed files that a folder of listing records names."""
    return (spark.readStream.schema(LANDING_FILES).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(manifest_dir))


def files_in_folder(spark: SparkSession, landing_root: str, files_per_trigger: int = 1) -> DataFrame:
    """The stream of files that land in a folder, oldest first.

    Spark lists the folder and keeps its progress, on any storage that it can read.
    Only names, sizes and times are taken here; nothing is opened. Scans leave out
    files of zero bytes, for which there is ``audit_empty_files``.
    """
    found = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length long, content binary")
             .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
             .option("maxFilesPerTrigger", files_per_trigger).load(landing_root))
    name = F.regexp_extract("path", r"/(events_[^/]+\.jsonl(?:/[^/]+)?)$", 1)
    return found.select(
        name.alias("file_name"), F.regexp_extract(name, r"^events_([^/]+)\.jsonl", 1).alias("batch_id"),
        F.col("length").alias("size_bytes"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz"))
        .alias("landed_at")).where(F.col("file_name") != "")


def audit_empty_files(warehouse: Warehouse, landing_root: str, load_id: str) -> None:
    """Give each landed file of zero bytes its audit row, unless it has one."""
    empty = {f.file_name: f.batch_id for f in landed_files(warehouse.spark, landing_root) if not f.size_bytes}
    runs = warehouse.read("pipeline_runs")
    known = runs.where(F.col("source_file").isin(list(empty))).select("source_file").distinct().collect()
    rows = [(batch, name, 0, 0, 0, 0, utc_now())
            for name, batch in empty.items() if name not in {r.source_file for r in known}]
    if rows:
        warehouse.append("pipeline_runs", warehouse.spark.createDataFrame(rows, runs.schema), load_id)


def start_stream_ingest(warehouse: Warehouse, landed: DataFrame,
                        lines_source: DataFrame | Callable[[list[str]], DataFrame], checkpoint: str,
                        available_now: bool = True,
                        maintainers: tuple[MartMaintainer, ...] = ()) -> StreamingQuery:
    """Start loading the stream of ``landed`` files; returns the running query.

    ``lines_source`` is as in ``ingest_listed_files``. With ``available_now`` the
    query processes everything that has landed so far and stops.
    """
    spark = warehouse.spark

    def handle(batch: DataFrame, epoch_id: int) -> None:
        token = stream_token(spark, checkpoint)
        # Spark runs one query at a time on a checkpoint, so a lock of this stream is a stale one.
        with warehouse.writer_lock(f"stream-{token}", resume=True):
            ingest_listed_files(warehouse, batch, lines_source, f"stream-{token}-{epoch_id:08d}",
                                maintainers)

    writer = landed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def run_stream_ingest(warehouse: Warehouse, landed: DataFrame,
                      lines_source: DataFrame | Callable[[list[str]], DataFrame], checkpoint: str,
                      maintainers: tuple[MartMaintainer, ...] = ()) -> DataFrame:
    """Catch up on every landed file, then return the stream's audit rows.

    Mart maintainers run after each micro-batch; after catching up the marts
    reflect every loaded event.
    """
    query = start_stream_ingest(warehouse, landed, lines_source, checkpoint, True, maintainers)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return _stream_runs(warehouse, f"stream-{query.id}")


def _stream_runs(warehouse: Warehouse, stream: str) -> DataFrame:
    own = [s for s in warehouse.sources("pipeline_runs") if f"/load_id={stream}-" in s]
    return warehouse.read_sources("pipeline_runs", own)


def load_landing_folder(warehouse: Warehouse, landing_root: str, checkpoint: str,
                        catalog_source: DataFrame | None = None, files_per_trigger: int | None = None,
                        enforce: bool = True) -> DataFrame:
    """The recurring load of a folder: take what has landed since, then rebuild and check the marts.

    Without ``files_per_trigger``, the number of landed files decides it. Returns the
    audit rows, one for each file that this checkpoint has seen. Raises
    ``QualityGateFailed`` as ``quality_gate`` does, with everything loaded.
    """
    spark = warehouse.spark
    size = files_per_trigger or files_in_a_step(len(landed_files(spark, landing_root)))
    run_stream_ingest(warehouse, files_in_folder(spark, landing_root, size),
                      lambda names: read_landing_folder(spark, landing_root, names=names), checkpoint)
    stream = f"stream-{stream_token(spark, checkpoint)}"
    with warehouse.writer_lock(stream, resume=True):
        audit_empty_files(warehouse, landing_root, new_load_token(f"{stream}-empty"))
        quality_gate(warehouse, catalog_source, enforce=enforce)
    return _stream_runs(warehouse, stream)
