"""Column-level helpers: JSON field typing, timestamps, money and rates."""

from shopstream.functions.money import exact_money, money_sum, money_to_double
from shopstream.functions.rates import ratio, rounded_rate
from shopstream.functions.timestamps import iso_utc_timestamp, utc_date

__all__ = [
    "exact_money", "money_sum", "money_to_double", "ratio", "rounded_rate",
    "iso_utc_timestamp", "utc_date",
]
