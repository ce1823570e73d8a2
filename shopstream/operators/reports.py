"""Reads behind the dashboard and run monitoring.

Trailing windows are anchored on each mart's own latest date, computed as a
scalar subquery (a one-row partial/final aggregate) rather than a window over
the whole mart. Window totals are re-summed from the daily rows, with rates
recomputed from the summed counts, never averaged. Scalars from different
tables are combined by aggregating a union, not by a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import resum_money
from shopstream.functions.rates import ratio, rounded_rate


def trailing_window(mart: DataFrame, date_col: str, days: int) -> DataFrame:
    """Rows whose date lies in the last ``days`` calendar dates of the mart.

    ``date > max(date) - days``: exactly ``days`` dates ending at the latest
    non-null date, whether or not each has a row; ``days = 0`` keeps nothing.
    """
    if days < 0:
        raise ValueError("days must be >= 0")
    latest = mart.agg(F.max(date_col)).scalar()
    return mart.where(F.col(date_col) > F.date_sub(latest, days))


def revenue_window(daily_revenue: DataFrame, days: int = 14) -> DataFrame:
    return trailing_window(daily_revenue, "event_date", days)


def funnel_window(funnel: DataFrame, days: int = 14) -> DataFrame:
    return trailing_window(funnel, "session_date", days)


def _zero_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def funnel_totals(funnel: DataFrame, days: int = 14) -> DataFrame:
    """One row: window stage counts and conversion rates from the sums."""
    sums = funnel_window(funnel, days).agg(
        _zero_sum("total_sessions").alias("sessions"),
        _zero_sum("sessions_with_page_view").alias("page_view"),
        _zero_sum("sessions_with_add_to_cart").alias("add_to_cart"),
        _zero_sum("sessions_with_purchase").alias("purchase"))
    return sums.select("*",
                       ratio("add_to_cart", "page_view").alias("view_to_cart_rate"),
                       ratio("purchase", "add_to_cart").alias("cart_to_purchase_rate"))


def product_rollup(product_daily: DataFrame, days: int = 14) -> DataFrame:
    """Window sums of the product mart per product and catalog category."""
    return (trailing_window(product_daily, "event_date", days)
            .groupBy("product_id", "product_category")
            .agg(F.sum("num_purchases").cast("long").alias("num_purchases"),
                 F.sum("units_sold").cast("long").alias("units_sold"),
                 resum_money("gross_revenue").alias("gross_revenue")))


def ranked(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order``, numbered from 1 as ``rank``.

    The limit runs first (a top-k that keeps only ``limit`` rows per task),
    so numbering touches at most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *df.columns)


def top_products(product_daily: DataFrame, days: int = 14, limit: int = 10) -> DataFrame:
    """Best-selling products by window revenue (ties: lower product id first)."""
    order = [F.col("gross_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last(),
             F.col("product_category").asc_nulls_last()]
    return ranked(product_rollup(product_daily, days), order, limit)


def headline_kpis(daily_revenue: DataFrame, funnel: DataFrame, days: int = 14) -> DataFrame:
    """Window revenue, purchases, sessions and the purchasing-session share.

    The revenue and funnel windows are anchored separately, each on its own
    mart's latest date.
    """
    rev = revenue_window(daily_revenue, days).select(
        F.col("gross_revenue").alias("_revenue"), F.col("num_purchases").alias("_purchases"),
        F.lit(None).cast("long").alias("_sessions"), F.lit(None).cast("long").alias("_buying"))
    fun = funnel_window(funnel, days).select(
        F.lit(None).cast("double").alias("_revenue"), F.lit(None).cast("long").alias("_purchases"),
        F.col("total_sessions").alias("_sessions"),
        F.col("sessions_with_purchase").alias("_buying"))
    sums = rev.unionByName(fun).agg(
        F.coalesce(resum_money("_revenue"), F.lit(0.0)).alias("revenue"),
        _zero_sum("_purchases").alias("purchases"),
        _zero_sum("_sessions").alias("sessions"),
        _zero_sum("_buying").alias("purchasing_sessions"))
    return sums.select("*", ratio("purchasing_sessions", "sessions").alias("purchase_session_rate"))


def run_reject_rates(pipeline_runs: DataFrame) -> DataFrame:
    """Every audit row with its reject rate (4 places; NULL when nothing read)."""
    return pipeline_runs.withColumn("reject_rate", rounded_rate("rejected", "events_read"))


def recent_runs(pipeline_runs: DataFrame, limit: int = 20) -> DataFrame:
    """The latest ``limit`` ingest attempts, newest first, without the file."""
    rates = run_reject_rates(pipeline_runs).drop("source_file")
    order = [F.col("ingested_at").desc_nulls_last(), F.col("batch_id").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("events_read", "events_loaded", "duplicates",
                                             "rejected")]
    out = ranked(rates, order, limit)
    return out.select("rank", "batch_id", "events_read", "events_loaded", "duplicates",
                      "rejected", "reject_rate", "ingested_at")


def reject_rate_alert(pipeline_runs: DataFrame, limit: int = 20) -> DataFrame:
    """Highest reject rate among the latest runs; alert when it is above 0."""
    top = recent_runs(pipeline_runs, limit).agg(F.max("reject_rate").alias("max_reject_rate"))
    return top.select("max_reject_rate",
                      F.coalesce(F.col("max_reject_rate") > 0, F.lit(False)).alias("alert"))


def warehouse_profile(raw_events: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One row: events, distinct shoppers, distinct sessions, quarantined rows."""
    events = raw_events.select("user_id", "session_id", F.lit(1).alias("_event"),
                               F.lit(None).cast("int").alias("_reject"))
    rejects = quarantined.select(F.lit(None).cast("string").alias("user_id"),
                                 F.lit(None).cast("string").alias("session_id"),
                                 F.lit(None).cast("int").alias("_event"),
                                 F.lit(1).alias("_reject"))
    return events.unionByName(rejects).agg(
        F.count("_event").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.count("_reject").alias("quarantined"))


def approx_warehouse_profile(raw_events: DataFrame, quarantined: DataFrame,
                             lg_k: int = 12) -> DataFrame:
    """As ``warehouse_profile`` with HLL-sketch estimates of the distinct counts."""
    events = raw_events.select("user_id", "session_id", F.lit(1).alias("_event"),
                               F.lit(None).cast("int").alias("_reject"))
    rejects = quarantined.select(F.lit(None).cast("string").alias("user_id"),
                                 F.lit(None).cast("string").alias("session_id"),
                                 F.lit(None).cast("int").alias("_event"),
                                 F.lit(1).alias("_reject"))
    return events.unionByName(rejects).agg(
        F.count("_event").alias("total_events"),
        sketch_distinct("user_id", lg_k).alias("approx_users"),
        sketch_distinct("session_id", lg_k).alias("approx_sessions"),
        F.count("_reject").alias("quarantined"))


def sketch_distinct(c: str, lg_k: int = 12) -> Column:
    """Distinct non-null values estimated with a mergeable HLL sketch.

    With 2^12 buckets the relative standard error is about 1.6%; small sets
    stay in the sketch's exact list mode. The estimate is rounded to a count.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))).cast("long")


def approx_daily_buyers(raw_events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Daily purchases with a sketch estimate of distinct buyers."""
    from shopstream.operators.marts import purchases
    daily = (purchases(raw_events)
             .groupBy(F.to_date("timestamp").alias("event_date"))
             .agg(F.count(F.lit(1)).alias("num_purchases"),
                  sketch_distinct("user_id", lg_k).alias("_estimate")))
    return daily.select("event_date", "num_purchases",
                        F.least(F.col("_estimate"), F.col("num_purchases")).alias("approx_buyers"))


def events_by_type(raw_events: DataFrame) -> DataFrame:
    """Loaded events per exact event type, largest first."""
    return (raw_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), F.col("event_type").asc_nulls_last()))


def top_categories(raw_events: DataFrame, limit: int = 5) -> DataFrame:
    """The categories (as events carried them) with most events, ranked."""
    counts = raw_events.groupBy("product_category").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("product_category").asc_nulls_last()]
    out = ranked(counts, order, limit)
    return out.select("rank", "product_category", "events")
