"""Exact money arithmetic.

Prices are stored as doubles, but summing doubles gives results that depend on
row order, and therefore on partitioning. Amounts are cast to a fixed-scale
decimal before multiplying and summing, and only the final sum goes back to
double, so every plan shape yields the same figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale kept for unit prices; more than enough for stored prices, which carry
# at most a handful of decimals.
PRICE_TYPE = "decimal(27,8)"
QUANTITY_TYPE = "decimal(10,0)"
SUM_TYPE = "decimal(38,8)"


def exact_money(price: Column | str, quantity: Column | str) -> Column:
    """price * quantity as an exact decimal; NULL when either side is NULL."""
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price.try_cast(PRICE_TYPE) * quantity.try_cast(QUANTITY_TYPE)


def money_parts(price: str, quantity: str) -> tuple[Column, Column]:
    """Sums of price * quantity that add up over groups: an exact one, and one as double.

    The second has the prices of 1e19 or more, which no decimal holds. Either is
    null if it has no row.
    """
    exact = exact_money(price, quantity)
    return F.sum(exact), F.sum(F.when(exact.isNull(), F.col(price) * F.col(quantity)))


def join_money(exact: Column, rough: Column) -> Column:
    """The two parts of a sum as one double."""
    return F.when(rough.isNull(), money_to_double(exact)).otherwise(
        rough + F.coalesce(money_to_double(exact), F.lit(0.0)))


def money_sum(price: str, quantity: str) -> Column:
    """Sum of price * quantity as double, exact below prices of 1e19; NULL if no row has both."""
    return join_money(*money_parts(price, quantity))


def money_to_double(amount: Column) -> Column:
    return amount.cast("double")


def resum_money(stored: Column | str) -> Column:
    """Exact sum of stored double money values (for re-aggregating marts)."""
    stored = F.col(stored) if isinstance(stored, str) else stored
    return F.sum(stored.try_cast(SUM_TYPE)).cast("double")
