"""Landing events as a new JSON-lines batch.

A batch is written to a staging folder next to the landing root and then
renamed to ``events_<batch_id>.jsonl`` in one file-system rename, so readers
see the whole batch or nothing. An existing batch id is never overwritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sources.files import rename_new
from shopstream.sources.landing import numbered_lines

EVENT_KEYS = ("event_id", "event_type", "user_id", "session_id", "product_id",
              "product_category", "timestamp", "price", "quantity")


def default_batch_id(now: datetime | None = None) -> str:
    """The current UTC time as a batch id, ``yyyyMMdd'T'HHmmss``."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S")


def iso_utc_text(ts: F.Column) -> F.Column:
    """UTC TIMESTAMP_NTZ as ISO-8601 text with microseconds and ``+00:00``."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def land_batch(events: DataFrame, landing_root: str, batch_id: str | None = None) -> DataFrame:
    """Write ``events`` (warehouse event columns) as batch ``batch_id``.

    Each line is one JSON object with the nine event keys; NULL values are
    omitted and the time is ISO-8601 UTC. Returns the landed lines read back
    as ``event_id, line``. Fails, changing nothing, if the batch exists.
    """
    spark = events.sparkSession
    batch_id = batch_id or default_batch_id()
    root = landing_root.rstrip("/")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{root}/events_{batch_id}.jsonl")
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        raise FileExistsError(f"batch {batch_id} already landed")

    staging_name = f"{root}/_staging-{batch_id}-{uuid.uuid4().hex[:8]}"
    out = events.select(
        "event_id", "event_type", "user_id", "session_id", "product_id",
        "product_category", iso_utc_text(F.col("timestamp")).alias("timestamp"),
        "price", "quantity")
    out.write.mode("errorifexists").option("ignoreNullFields", "true").json(staging_name)

    staging = jvm.org.apache.hadoop.fs.Path(staging_name)
    parts = sorted((s.getPath() for s in fs.listStatus(staging)
                    if s.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())
    for i, part in enumerate(parts):
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{staging_name}/chunk-{i:05d}.jsonl"))
    for status in fs.listStatus(staging):
        name = status.getPath().getName()
        if not name.startswith("chunk-"):
            fs.delete(status.getPath(), False)
    rename_new(spark, staging_name, f"{root}/events_{batch_id}.jsonl")
    lines = numbered_lines(spark, [f"{root}/events_{batch_id}.jsonl/chunk-*.jsonl"])
    return lines.select(F.get_json_object("line", "$.event_id").alias("event_id"), "line")
