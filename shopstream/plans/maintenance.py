"""Keeping a warehouse in order: merge small files, withdraw a batch, put back what is lost.

Each job is one transaction, so readers see the warehouse before it or after it.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.dedup import first_wins, not_yet_loaded
from shopstream.operators.loading import audit_counts, batch_sources
from shopstream.plans.build import build_marts
from shopstream.plans.ingest import ARRIVAL_ORDER, classify, ts_literal
from shopstream.sources.id_index import add_ids, build_id_index
from shopstream.sources.landing import Landing
from shopstream.sources.staging import materialize, remove_stages
from shopstream.sources.warehouse import Warehouse, new_load_token, utc_now

LOGS = ("raw_events", "quarantined_events", "pipeline_runs")
FILE_BYTES = 256 << 20


def _rewrite(warehouse: Warehouse, name: str, sources: list[str], rows: DataFrame,
             sort_by: tuple[str, ...] = ()) -> None:
    """Put ``rows`` in place of ``sources``, remembering the stream loads among them."""
    merged = dict(warehouse.snapshot().merged)
    for stream, number in re.findall(r"/load_id=(stream-[^/]*)-(\d+)/", " ".join(sources)):
        merged[stream] = max(merged.get(stream, ""), number)
    with warehouse.transaction():
        warehouse.replace(name, rows, sort_by=sort_by, instead_of=sources)
        warehouse.change(merged=merged)


def compact_warehouse(warehouse: Warehouse, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of the event table and the logs; nothing else changes.

    Only folders whose files are under half of ``file_bytes`` are rewritten, so a large
    table isn't copied each time. Events are sorted by time on the way, which lets
    reads of a date range skip files. Returns ``table_name``, ``row_count``,
    ``files_before`` and ``files_after``.
    """
    report = []
    with warehouse.writer_lock("compact"):
        with warehouse.transaction():
            for name in LOGS:
                sizes = {s: warehouse.file_sizes(s) for s in warehouse.sources(name)}
                small = [s for s, files in sizes.items() if sum(files) < len(files) * file_bytes / 2]
                total = sum(sum(sizes[s]) for s in small)
                wanted = max(1, math.ceil(total / file_bytes))
                rows = warehouse.read(name).count()
                if sum(len(sizes[s]) for s in small) > wanted:
                    merged = warehouse.read_sources(name, small)
                    if name == "raw_events":
                        merged = merged.repartitionByRange(wanted, "timestamp")
                    else:
                        merged = merged.repartition(wanted)
                    _rewrite(warehouse, name, small, merged, ("timestamp",) if name == "raw_events" else ())
                    if warehouse.read(name).count() != rows:
                        raise RuntimeError(f"merging changed the number of rows in {name}")
                after = sum(len(warehouse.file_sizes(s)) for s in warehouse.sources(name))
                report.append((name, rows, sum(map(len, sizes.values())), after))
            if len(warehouse.sources("loaded_ids")) > 1:
                build_id_index(warehouse)
        warehouse.remove_replaced()
    return warehouse.spark.createDataFrame(
        report, "table_name string, row_count long, files_before long, files_after long")


def _sources_of_batch(warehouse: Warehouse, name: str, batch_id: str) -> list[str]:
    """The folders of a table that hold rows of a landed batch."""
    rows = warehouse.read(name, origin=True).where(F.col("batch_id") == F.lit(batch_id))
    files = [r[0] for r in rows.select("_metadata.file_path").distinct().collect()]
    return [s for s in warehouse.sources(name) if any(f"/{s.rstrip('/').split('/')[-1]}/" in f for f in files)]


def withdraw_batch(warehouse: Warehouse, landing: Landing, batch_id: str,
                   catalog_source: DataFrame | None = None) -> DataFrame:
    """Take back what a batch added; later loads skip it. Audit rows and landed files stay.

    Returns the events loaded from it: ``event_id`` and ``replaced_by``, the batch whose
    copy now stands in for it. That is the first valid copy, by arrival, in the other
    batches that were ever loaded. Without one, ``replaced_by`` is null and the event
    is gone. A batch that never landed or is already withdrawn gives no rows.
    """
    spark, stages = warehouse.spark, []
    if batch_id in warehouse.snapshot().withdrawn or landing.only(batch_id).files.isEmpty():
        return spark.createDataFrame([], "event_id string, replaced_by string")
    with warehouse.writer_lock("withdraw"), warehouse.transaction():
        withdrawn = [*warehouse.snapshot().withdrawn, batch_id]
        own = materialize(warehouse.read("raw_events", origin=True).where(
            F.col("batch_id") == F.lit(batch_id)).select("event_id"), "withdrawn", stages)
        others = landing.without(withdrawn).among(warehouse.read("pipeline_runs"))
        valid = classify(others.lines).where(F.col("error").isNull())
        copies = materialize(first_wins(valid.join(own, "event_id", "left_semi")), "copies", stages)
        stand_ins = copies.withColumnRenamed("event_at", "timestamp")
        for name in ("raw_events", "quarantined_events"):
            sources = _sources_of_batch(warehouse, name, batch_id)
            if sources:
                kept = warehouse.read_sources(name, sources).where(
                    ~F.col("batch_id").eqNullSafe(F.lit(batch_id)))
                if name == "raw_events":
                    kept = kept.unionByName(stand_ins.select(*kept.columns))
                _rewrite(warehouse, name, sources, kept)
        if warehouse.snapshot().id_buckets:
            build_id_index(warehouse)
        warehouse.change(withdrawn=withdrawn)
        build_marts(warehouse, catalog_source)
        result = materialize(own.join(
            copies.select("event_id", F.col("batch_id").alias("replaced_by")), "event_id", "left"), "withdrawal")
    remove_stages(spark, stages)
    return result


def repair_warehouse(warehouse: Warehouse, landing: Landing,
                     catalog_source: DataFrame | None = None) -> DataFrame:
    """Put back events and rejects that audited batches landed and the warehouse lacks.

    Returns ``batch_id``, ``lost_events`` and ``lost_rejects`` for each batch that has
    landed and has an audit row. A lost event belongs to the batch with its first valid
    copy, a lost reject (a distinct text) to the batch with its first line. Batches with
    losses get an audit row for this load.
    """
    spark, stages, load_id, as_of = warehouse.spark, [], new_load_token("repair"), utc_now()
    with warehouse.writer_lock("repair"), warehouse.transaction():
        audited = landing.without(warehouse.snapshot().withdrawn).among(warehouse.read("pipeline_runs"))
        checked = materialize(classify(audited.lines), "classified", stages)
        events = materialize(not_yet_loaded(
            first_wins(checked.where(F.col("error").isNull())), warehouse.read("raw_events")), "lost-events", stages)
        first = F.min(F.struct(*ARRIVAL_ORDER, "event_id", "error")).alias("first")
        texts = checked.where(F.col("error").isNotNull()).groupBy(F.col("line").alias("raw_event")).agg(first)
        logged = warehouse.read("quarantined_events").unionByName(warehouse.read("quarantine_archive"))
        rejects = materialize(texts.join(logged.select("raw_event"), "raw_event", "left_anti").select(
            "raw_event", "first.event_id", "first.error", "first.batch_id"), "lost-rejects", stages)
        batches = batch_sources(audited.files)
        lost = [rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))
                for name, rows in (("lost_events", events), ("lost_rejects", rejects))]
        report = materialize(batches.join(lost[0], "batch_id", "left").join(lost[1], "batch_id", "left")
                             .na.fill(0, ["lost_events", "lost_rejects"]), "repair")
        damaged = report.where("lost_events + lost_rejects > 0")
        if not damaged.isEmpty():
            warehouse.append("raw_events", events.withColumnRenamed("event_at", "timestamp"), load_id)
            add_ids(warehouse, events, load_id)
            warehouse.append("quarantined_events", rejects.withColumn("quarantined_at", ts_literal(as_of)), load_id)
            counts = audit_counts(damaged.select("batch_id", "source_file"), checked, events)
            warehouse.append("pipeline_runs", counts.withColumn("ingested_at", ts_literal(as_of)), load_id)
            build_marts(warehouse, catalog_source)
    remove_stages(spark, stages)
    return report.select("batch_id", "lost_events", "lost_rejects")
