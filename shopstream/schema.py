"""Table schemas and the fixed vocabularies of the storefront event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The three event types a storefront emits; the two cart types carry amounts.
EVENT_TYPES = ("page_view", "add_to_cart", "purchase")
CART_EVENT_TYPES = ("add_to_cart", "purchase")

# Catalog categories the product dimension may use.
PRODUCT_CATEGORIES = (
    "electronics",
    "home_and_kitchen",
    "apparel",
    "beauty",
    "sports_and_outdoors",
    "books",
)

# Keys every landed event must carry (a JSON null still counts as present),
# in the order a "missing fields" message lists them.
REQUIRED_FIELDS = (
    "event_id",
    "event_type",
    "user_id",
    "session_id",
    "product_id",
    "product_category",
    "timestamp",
)

# The six string-valued event fields, in warehouse column order.
STRING_FIELDS = ("event_id", "event_type", "user_id", "session_id", "product_id",
                 "product_category")

LANDING_LINES = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

QUARANTINED_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("raw_event", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("quarantined_at", T.TimestampNTZType()),
])

PIPELINE_RUNS = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("events_read", T.LongType()),
    T.StructField("events_loaded", T.LongType()),
    T.StructField("duplicates", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

DAILY_REVENUE = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("num_purchases", T.LongType()),
    T.StructField("num_purchasing_users", T.LongType()),
    T.StructField("gross_revenue", T.DoubleType()),
])

FUNNEL_CONVERSION = T.StructType([
    T.StructField("session_date", T.DateType()),
    T.StructField("total_sessions", T.LongType()),
    T.StructField("sessions_with_page_view", T.LongType()),
    T.StructField("sessions_with_add_to_cart", T.LongType()),
    T.StructField("sessions_with_purchase", T.LongType()),
    T.StructField("view_to_cart_rate", T.DoubleType()),
    T.StructField("cart_to_purchase_rate", T.DoubleType()),
])

PRODUCT_DAILY = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("num_purchases", T.LongType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("gross_revenue", T.DoubleType()),
])

SESSION_FLAGS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("has_page_view", T.IntegerType()),
    T.StructField("has_add_to_cart", T.IntegerType()),
    T.StructField("has_purchase", T.IntegerType()),
])

# Streaming revenue state: exact per-date partial sums of each load, and the
# distinct (date, buyer) pairs each load saw.
REVENUE_PARTS = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("num_purchases", T.LongType()),
    T.StructField("gross", T.DecimalType(38, 8)),
    T.StructField("gross_rough", T.DoubleType()),
])

BUYER_DAYS = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("user_id", T.StringType()),
])

# Streaming funnel state: per load, the change it makes to each date's counts.
FUNNEL_PARTS = T.StructType([
    T.StructField("session_date", T.DateType()),
    T.StructField("total_sessions", T.LongType()),
    T.StructField("sessions_with_page_view", T.LongType()),
    T.StructField("sessions_with_add_to_cart", T.LongType()),
    T.StructField("sessions_with_purchase", T.LongType()),
])

# The category a product has from a moment on, until its next row.
CATALOG_HISTORY = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
])

# One row per mart and rebuild; a failed rebuild has no end.
MART_REFRESHES = T.StructType([
    T.StructField("mart", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

# Every table the warehouse knows, by name.
TABLES = {
    "catalog_history": CATALOG_HISTORY,
    "mart_refreshes": MART_REFRESHES,
    "quarantine_archive": QUARANTINED_EVENTS,
    "landing_lines": LANDING_LINES,
    "landing_files": LANDING_FILES,
    "raw_events": RAW_EVENTS,
    "quarantined_events": QUARANTINED_EVENTS,
    "pipeline_runs": PIPELINE_RUNS,
    "products": PRODUCTS,
    "catalog_snapshot": PRODUCTS,
    "session_flags": SESSION_FLAGS,
    "revenue_parts": REVENUE_PARTS,
    "buyer_days": BUYER_DAYS,
    "session_parts": SESSION_FLAGS,
    "funnel_parts": FUNNEL_PARTS,
}
