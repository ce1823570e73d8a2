"""Conversion and reject rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_rate(numerator: Column | str, denominator: Column | str,
                 places: int = 4) -> Column:
    """numerator / denominator rounded half away from zero to ``places`` decimals.

    Uses integer arithmetic on the (non-negative) counts so the rounding is
    exact: round(n / d, 4) == floor((2 * n * 10^4 + d) / (2 * d)) / 10^4.
    Floating-point division followed by round() misrounds ties such as 57/800.
    NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scale = 10 ** places
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    num = an * (2 * scale) + ad
    den = ad * 2
    # Integer division: num - num % den is an exact multiple of den.
    rounded = ((num - num % den) / den).cast("long") * sign
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        rounded.cast("double") / F.lit(float(scale)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded numerator / denominator as double; NULL on a zero denominator."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(n / d)
