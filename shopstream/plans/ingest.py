"""Loading landed batches into the warehouse: ingest, audited ingest, replay.

One job handles any number of batches. All selected lines are parsed and
validated in one narrow stage, the first valid copy of each id is found with
one shuffle on ``event_id``, ids already in the warehouse are removed with a
join that only reads the history's ids, and then events, rejects and audit
rows are appended in one transaction: readers see all of them or none. Per-batch
counts come from the same materialised frames, so they match what was
written even if the event table changes while the job runs.

Nothing loops over files: a replay of every batch is the same single job,
because taking the earliest valid line per id by (batch, file, line) and
dropping ids already loaded gives the same rows and per-batch counts as
ingesting the batches one by one in id order.
"""

from __future__ import annotations

import contextlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.dedup import first_wins, not_in_index, not_yet_loaded
from shopstream.operators.loading import audit_counts, batch_sources
from shopstream.operators.parsing import TYPED_FIELDS
from shopstream.operators.quarantine import recheck
from shopstream.operators.validation import checked_lines
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.id_index import add_ids, bucket_of, indexed_ids
from shopstream.sources.landing import Landing
from shopstream.sources.staging import materialize, remove_stages
from shopstream.sources.warehouse import Warehouse, new_load_token, utc_now

ARRIVAL_ORDER = ("batch_id", "file_name", "line_no")

# Largest number of candidate ids broadcast into the history semi join; a
# larger load shuffles both sides on event_id instead.
BROADCAST_ID_LIMIT = 2_000_000


def ts_literal(value: datetime):
    """A TIMESTAMP_NTZ literal independent of the session and host zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


@dataclass
class LoadResult:
    """Counts per unit (batch or file) and the load's token and time."""
    counts: DataFrame
    load_id: str
    as_of: datetime


def classify(lines: DataFrame, order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Validated lines with their ``error``, carrying extra order columns.

    The raw text is kept only for rejects: valid lines never need it again.
    """
    carry = tuple(c for c in order if c not in ARRIVAL_ORDER)
    missing = [c for c in carry if c not in lines.columns]
    if missing:
        raise ValueError(f"order columns missing from lines: {missing}")
    checked = checked_lines(lines, keep=carry)
    return checked.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line")))


def new_events(checked: DataFrame, history: DataFrame,
               order: tuple[str, ...] = ARRIVAL_ORDER,
               small_candidates: bool = False) -> DataFrame:
    """First valid line of each id, minus the ids the history already holds.

    ``small_candidates`` says ``checked`` is materialised and its valid ids
    are few enough to broadcast (see ``not_yet_loaded``).
    """
    valid = checked.where(F.col("error").isNull())
    return not_yet_loaded(first_wins(valid, order=order), history,
                          small_candidates=valid if small_candidates else None)


def dry_run_counts(lines: DataFrame, units: DataFrame, history: DataFrame,
                   key: str = "batch_id", order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """The per-unit counts a load would report, computed without writing.

    The classified lines feed both the line counts and the dedup, so they are
    staged instead of parsed twice, until the counts are known.
    """
    stages: list[str] = []
    checked = materialize(classify(lines, order), "dry-run", stages)
    counts = materialize(
        audit_counts(units, checked, new_events(checked, history, order), key=key), "counts")
    remove_stages(lines.sparkSession, stages)
    return counts


def load_lines(warehouse: Warehouse, lines: DataFrame, units: DataFrame,
               key: str = "batch_id", order: tuple[str, ...] = ARRIVAL_ORDER,
               load_id: str | None = None, as_of: datetime | None = None,
               by_batch: bool = False) -> LoadResult:
    """Validate, dedup and append ``lines``; return per-unit counts.

    ``units`` lists the attempted batches (or files) by ``key``, so empty
    ones get rows of zeros. ``order`` decides which copy of an id arrives
    first; extra order columns (such as a delivery time) must be on ``lines``.
    Appends new events to ``raw_events`` and rejects to
    ``quarantined_events``, with ``by_batch`` as a load for each batch; writes no audit row.
    """
    spark = warehouse.spark
    ensure_checkpoint_dir(spark)
    load_id = load_id or new_load_token()
    as_of = as_of or utc_now()
    stages: list[str] = []
    checked = materialize(classify(lines, order), "classified", stages)
    valid_count = checked.where(F.col("error").isNull()).count()
    new = _not_yet_stored(warehouse, checked, valid_count, order, load_id, stages)

    stamp = ts_literal(as_of)
    rejects = checked.where(F.col("error").isNotNull()).select(
        "event_id", F.col("line").alias("raw_event"), "error",
        stamp.alias("quarantined_at"), "batch_id")
    append = warehouse.append_batches if by_batch else warehouse.append
    with warehouse.transaction():
        append("raw_events", new.withColumnRenamed("event_at", "timestamp"), load_id)
        append("quarantined_events", rejects, load_id)
        add_ids(warehouse, new, load_id)

    # The counts are one row per unit; pinning them lets the large stages go.
    counts = materialize(audit_counts(units, checked, new, key=key), "counts")
    remove_stages(spark, stages)
    return LoadResult(counts=counts, load_id=load_id, as_of=as_of)


def _not_yet_stored(warehouse: Warehouse, checked: DataFrame, valid_count: int, order: tuple[str, ...],
                    load_id: str, stages: list[str]) -> DataFrame:
    """The load's new events, compared with the id index or else with the event table."""
    if warehouse.snapshot().id_buckets and warehouse.has("loaded_ids"):
        valid = checked.where(F.col("error").isNull())
        with indexed_ids(warehouse, valid, exclude_load=load_id) as ids:
            return materialize(not_in_index(first_wins(valid, order=order), ids,
                                            bucket_of(warehouse.snapshot().id_buckets)),
                               "new-events", stages)
    history = warehouse.read("raw_events", exclude_load=load_id)
    return materialize(new_events(checked, history, order,
                                  small_candidates=valid_count <= BROADCAST_ID_LIMIT),
                       "new-events", stages)


def _lock(warehouse: Warehouse, hold: bool, owner: str):
    return warehouse.writer_lock(owner) if hold else contextlib.nullcontext()


def ingest_batch(warehouse: Warehouse, landing: Landing, batch_id: str,
                 hold_lock: bool = True) -> DataFrame:
    """Load one batch (all its files); return its counts. No audit row."""
    units = warehouse.spark.createDataFrame([(batch_id,)], "batch_id string")
    landing = landing.without(warehouse.snapshot().withdrawn)
    with _lock(warehouse, hold_lock, "ingest"):
        result = load_lines(warehouse, landing.only(batch_id).lines, units)
        # Pin the counts while the frames they derive from are current.
        return result.counts.select(
            "batch_id", "events_read", "events_loaded", "duplicates", "rejected")


def write_audit(warehouse: Warehouse, result: LoadResult, by_batch: bool = False) -> DataFrame:
    """Append one audit row per unit of ``result``, stamped with its time."""
    rows = result.counts.select(
        "batch_id", "source_file", "events_read", "events_loaded", "duplicates",
        "rejected", ts_literal(result.as_of).alias("ingested_at"))
    if by_batch:
        before = warehouse.sources("pipeline_runs")
        warehouse.append_batches("pipeline_runs", rows, result.load_id)
        return warehouse.read_sources(
            "pipeline_runs", [s for s in warehouse.sources("pipeline_runs") if s not in before])
    warehouse.append("pipeline_runs", rows, result.load_id)
    return warehouse.read("pipeline_runs", load_id=result.load_id)


def audited_ingest(warehouse: Warehouse, landing: Landing, batch_id: str,
                   hold_lock: bool = True) -> DataFrame:
    """Ingest one landed batch and append its audit row (retries add another row)."""
    batch = landing.without(warehouse.snapshot().withdrawn).only(batch_id)
    if batch.files.isEmpty():
        raise ValueError(f"no batch {batch_id!r} in the landing zone")
    with _lock(warehouse, hold_lock, "audited_ingest"), warehouse.transaction():
        result = load_lines(warehouse, batch.lines, batch_sources(batch.files))
        return write_audit(warehouse, result)


def select_batches(landing: Landing, since: str | None) -> tuple[DataFrame, DataFrame]:
    """Lines and batch list of the listed batches with id >= ``since``.

    Lines of a batch that the listing doesn't have are left for a later replay.
    """
    chosen = landing.since(since)
    lines, listed = chosen.lines, chosen.files.select("batch_id").distinct()
    return (lines.join(listed, "batch_id", "left_semi").select(*lines.columns),
            batch_sources(chosen.files))


def replay_landing(warehouse: Warehouse, landing: Landing, since: str | None = None,
                   hold_lock: bool = True, by_batch: bool = False) -> DataFrame:
    """Re-ingest every landed batch (or those from ``since`` on) in id order.

    Returns one audit row per batch. Earlier batches' loads are visible to
    later ones because the first copy of an id is chosen over all selected
    batches in arrival order. With ``by_batch`` each batch is stored as a load of its
    own, with the files that it would have left if ingested alone.
    """
    lines, units = select_batches(landing.without(warehouse.snapshot().withdrawn), since)
    with _lock(warehouse, hold_lock, "replay"), warehouse.transaction():
        result = load_lines(warehouse, lines, units, by_batch=by_batch)
        return write_audit(warehouse, result, by_batch)


def reload_quarantine(warehouse: Warehouse, hold_lock: bool = True) -> DataFrame:
    """Load the quarantined texts that pass today's rules; return the new events.

    The attempt gets one audit row, which counts distinct texts. The quarantine
    logs stay as they are, so a retry finds the loaded texts to be duplicates.
    """
    spark, load_id, as_of = warehouse.spark, new_load_token("quarantine"), utc_now()
    rejects = warehouse.read("quarantined_events").unionByName(warehouse.read("quarantine_archive"))
    stages: list[str] = []
    with _lock(warehouse, hold_lock, "reload_quarantine"), warehouse.transaction():
        judged = materialize(recheck(rejects, warehouse.read("raw_events")), "recheck", stages)
        loads = materialize(judged.where(F.col("outcome") == "loads").select(*TYPED_FIELDS),
                            "reloaded")
        warehouse.append("raw_events", loads.withColumnRenamed("event_at", "timestamp"), load_id)
        add_ids(warehouse, loads, load_id)
        counts = judged.agg(
            F.count(F.lit(1)).alias("events_read"),
            *[F.count_if(F.col("outcome") == outcome).alias(name) for outcome, name in
              (("loads", "events_loaded"), ("duplicate", "duplicates"), ("rejected", "rejected"))])
        warehouse.append("pipeline_runs", counts.select(
            "*", F.lit(load_id).alias("batch_id"), F.lit("quarantined_events").alias("source_file"),
            ts_literal(as_of).alias("ingested_at")), load_id)
        remove_stages(spark, stages)
    return loads
