"""Second chances for rejected lines: which would load under today's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.dedup import not_yet_loaded
from shopstream.operators.parsing import TYPED_FIELDS
from shopstream.operators.validation import checked_lines


def recheck(rejects: DataFrame, raw_events: DataFrame) -> DataFrame:
    """One row for each distinct rejected text, with its typed fields and ``outcome``.

    A text is still ``rejected``, a ``duplicate`` of a loaded event or of a text
    with the same id that was quarantined earlier, or it ``loads``. The first
    text of an id is found by a partial aggregate, so no task holds all texts
    of a frequent id. Texts are joined by merging, since Spark underrates their size.
    """
    texts = rejects.groupBy("raw_event").agg(
        F.count(F.lit(1)).alias("rejects"), F.min("quarantined_at").alias("_since"))
    as_lines = texts.select(
        F.lit("").alias("batch_id"), F.lit("").alias("file_name"), F.lit(1).cast("long").alias("line_no"),
        F.col("raw_event").alias("line"), "rejects", "_since")
    checked = checked_lines(as_lines, keep=("rejects", "_since"))
    first = (checked.where(F.col("error").isNull()).groupBy("event_id")
             .agg(F.min(F.struct("_since", "line")).alias("_first")))
    loads = not_yet_loaded(first, raw_events).select(
        F.col("_first.line").alias("line"), F.lit(True).alias("_loads"))
    judged = checked.join(loads.hint("merge"), "line", "left").select(
        F.col("line").alias("raw_event"), "rejects", *TYPED_FIELDS, F.col("error").alias("current_error"),
        F.when(F.col("error").isNotNull(), "rejected").when(F.col("_loads"), "loads")
        .otherwise("duplicate").alias("outcome"))
    blank = texts.where(~F.col("raw_event").rlike(r"\S")).select(
        "raw_event", "rejects", F.lit("malformed JSON").alias("current_error"),
        F.lit("rejected").alias("outcome"))
    return judged.unionByName(blank, allowMissingColumns=True)
