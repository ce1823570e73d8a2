"""Reject reasons: the kind of rule an error message reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The phrases that identify each validation rule in an error message, in the
# order they are tested when classifying a message.
REASON_PHRASES = (
    "missing fields",
    "unknown event_type",
    "missing price/quantity",
    "negative price",
    "non-positive quantity",
    "malformed JSON",
    "invalid price",
    "invalid quantity",
    "null event_id",
    "invalid timestamp",
)


def reason_of(error: Column, otherwise: str | None = "other") -> Column:
    """Map an error message to its rule phrase (first match in REASON_PHRASES)."""
    expr = None
    for phrase in REASON_PHRASES:
        cond = F.instr(error, phrase) > 0
        expr = F.when(cond, F.lit(phrase)) if expr is None else expr.when(cond, F.lit(phrase))
    return expr.otherwise(F.lit(otherwise))
