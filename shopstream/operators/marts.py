"""The daily marts: revenue, session funnel and product performance.

Each mart is a pure function of the loaded events (and the catalog), fully
recomputed on every build so late events land on their own dates.

Sessions are the producer's ``session_id``, never time gaps, and a session
belongs to the date of its first event. The funnel's stage flags are
independent: a purchase needs no earlier cart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.money import money_sum
from shopstream.functions.rates import rounded_rate
from shopstream.operators.joins import with_dimension


def stg_events(raw_events: DataFrame) -> DataFrame:
    """Staging view of the events: ``timestamp`` named ``event_at``; no dedup."""
    return raw_events.withColumnRenamed("timestamp", "event_at")


def purchases(raw_events: DataFrame) -> DataFrame:
    """Events whose type is exactly ``purchase``."""
    return raw_events.where(F.col("event_type") == "purchase")


def daily_revenue(raw_events: DataFrame) -> DataFrame:
    """Per purchase date: purchases, distinct buyers and exact gross revenue."""
    return (purchases(raw_events)
            .groupBy(F.to_date("timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.count_distinct("user_id").alias("num_purchasing_users"),
                 money_sum("price", "quantity").alias("gross_revenue")))


def _flag(event_type: str):
    return F.max(F.when(F.col("event_type") == event_type, 1).otherwise(0)).cast("int")


def session_flags(raw_events: DataFrame) -> DataFrame:
    """Per session: the date of its earliest event and a 0/1 flag per stage."""
    return (raw_events.groupBy("session_id")
            .agg(F.to_date(F.min("timestamp")).alias("session_date"),
                 _flag("page_view").alias("has_page_view"),
                 _flag("add_to_cart").alias("has_add_to_cart"),
                 _flag("purchase").alias("has_purchase")))


def funnel_from_sessions(flags: DataFrame) -> DataFrame:
    """Per session date: sessions, sessions per stage and the two rates."""
    agg = flags.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("has_page_view").cast("long").alias("sessions_with_page_view"),
        F.sum("has_add_to_cart").cast("long").alias("sessions_with_add_to_cart"),
        F.sum("has_purchase").cast("long").alias("sessions_with_purchase"))
    return agg.select(
        "*",
        rounded_rate("sessions_with_add_to_cart", "sessions_with_page_view")
        .alias("view_to_cart_rate"),
        rounded_rate("sessions_with_purchase", "sessions_with_add_to_cart")
        .alias("cart_to_purchase_rate"))


def funnel_conversion(raw_events: DataFrame) -> DataFrame:
    """Daily session funnel mart (sessions counted once, on their first day)."""
    return funnel_from_sessions(session_flags(raw_events))


def product_daily(raw_events: DataFrame, products: DataFrame) -> DataFrame:
    """Per date, product and catalog category: purchases, units and revenue.

    Purchases join the catalog on ``product_id``; unknown products drop out
    and a product listed twice matches each listing. The event's own category
    is ignored. The catalog is broadcast when its checked size allows.
    """
    catalog = products.select("product_id",
                              F.col("product_category").alias("catalog_category"))
    matched = with_dimension(
        purchases(raw_events).select("product_id", "timestamp", "price", "quantity"),
        catalog, "product_id", how="inner")
    return (matched
            .groupBy(F.to_date("timestamp").alias("event_date"), "product_id",
                     F.col("catalog_category").alias("product_category"))
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.sum("quantity").cast("long").alias("units_sold"),
                 money_sum("price", "quantity").alias("gross_revenue")))
