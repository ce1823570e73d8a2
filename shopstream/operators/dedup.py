"""First-wins deduplication and insert-if-absent loading.

The first valid line of an event id wins, by arrival position, whatever its
event time. Instead of a window (which sorts every copy of an id inside one
task), the winner is a ``min`` over a struct that starts with the position:
the aggregate is computed partially on the map side, so a hot id collapses to
one row per input partition before the shuffle on ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.parsing import TYPED_FIELDS

EVENT_FIELDS = tuple(f for f in TYPED_FIELDS if f != "event_id")


def first_wins(valid: DataFrame, order: tuple[str, ...] = ("batch_id", "file_name", "line_no"),
               carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per event_id: the fields of its first line in ``order``.

    ``valid`` holds validated lines (no NULL event_id). Returns the typed
    fields, the position columns of the winning line, any ``carry`` columns of
    that line, and ``copies``: how many valid lines carry the id.
    """
    position = list(dict.fromkeys(order + ("batch_id", "file_name", "line_no")))
    keep = [c for c in position if c not in order] + [c for c in EVENT_FIELDS + carry
                                                      if c not in position]
    winner = F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in keep])).alias("w")
    agg = valid.groupBy("event_id").agg(winner, F.count(F.lit(1)).alias("copies"))
    out = [F.col("event_id")]
    out += [F.col(f"w.o{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"w.{c}") for c in keep]
    return agg.select(*out, "copies")


def not_yet_loaded(winners: DataFrame, loaded_ids: DataFrame,
                   small_candidates: DataFrame | None = None) -> DataFrame:
    """Winners whose id is absent from the loaded history (insert-if-absent).

    The history only contributes its ``event_id`` column. Without
    ``small_candidates`` this is a plain anti join: the winners are already
    hash-partitioned on ``event_id`` by the dedup aggregate, so only the
    history's ids shuffle. When the caller passes ``small_candidates`` (the
    load's candidate ids, materialised and counted below a broadcast limit),
    the history is instead semi-joined against them broadcast, so it is
    scanned but never shuffled, and the few ids it already holds are
    broadcast into the anti join.
    """
    history = loaded_ids.select("event_id")
    if small_candidates is None:
        return winners.join(history, "event_id", "left_anti")
    ids = F.broadcast(small_candidates.select("event_id").distinct())
    existing = history.join(ids, "event_id", "left_semi")
    return winners.join(F.broadcast(existing), "event_id", "left_anti")


def not_in_index(winners: DataFrame, indexed: DataFrame, bucket: Column) -> DataFrame:
    """Winners that a bucketed index of loaded ids lacks.

    ``indexed`` has ``event_id`` and ``id_bucket``, and ``bucket`` computes the latter.
    Only the winners are dealt to the buckets; the index is read where it lies.
    """
    return (winners.withColumn("id_bucket", bucket)
            .join(indexed.hint("merge"), ["id_bucket", "event_id"], "left_anti").drop("id_bucket"))
