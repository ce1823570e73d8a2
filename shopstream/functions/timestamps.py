"""Event-time parsing.

Producers send ISO-8601 date-times, mostly in UTC (``Z`` or ``+00:00``) but
sometimes with other offsets or none. The warehouse stores UTC wall-clock
values as TIMESTAMP_NTZ. Spark's string-to-timestamp cast is lenient (it
accepts ``2026`` or a bare date), so the text is checked against an ISO
date-time pattern first; impossible dates such as 31 June still parse to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then a 'T' (or space) and a time with optional seconds and fraction,
# then an optional zone: Z or a +hh:mm / -hh:mm offset.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"([Zz]|[+-][0-9]{2}:[0-9]{2})?$"
)
ZONE = r"([Zz]|[+-][0-9]{2}:[0-9]{2})$"


def iso_utc_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC TIMESTAMP_NTZ; NULL when it is not one.

    Text without a zone is taken as UTC. An offset, of 18 hours at most, is taken off
    the wall clock, so the session's own zone and its summer time play no part.
    """
    local = F.when(text.rlike(ISO_DATE_TIME), F.regexp_replace(text, ZONE, "").try_cast("timestamp_ntz"))
    hours, minutes = (F.substring(text, at, 2).try_cast("int") for at in (-5, -2))
    ahead = F.when((minutes < 60) & (hours * 60 + minutes <= 18 * 60), hours * 60 + minutes)
    shift = F.when(F.substring(text, -6, 1) == "-", -ahead).otherwise(ahead)
    return F.when(text.rlike(r"[+-][0-9]{2}:[0-9]{2}$"),
                  local - F.make_dt_interval(F.lit(0), F.lit(0), shift)).otherwise(local)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC TIMESTAMP_NTZ."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def seconds_between(earlier: str, later: str) -> Column:
    """Whole seconds from one TIMESTAMP_NTZ to a later one, whatever the session zone."""
    gap = F.col(later) - F.col(earlier)

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), gap)

    return (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60
            + F.floor(part("SECOND"))).cast("long")
