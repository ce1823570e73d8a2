"""Named analyses over a warehouse root: each takes ``(spark, root, ...)``.

``root`` is a warehouse folder holding ``<table>.parquet`` tables (events,
logs, catalog, and the landing zone's ``landing_lines`` / ``landing_files``
records). Nothing here writes. Dashboard reads use the warehouse's published
daily marts when it has them (small, pre-aggregated tables re-summed on
read); a warehouse without them gets the marts computed from its loaded
events, exactly as a rebuild would write them. The catalog is the
``products`` source table, or the published copy when there is no source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import diagnostics, marts, monitoring, quality, reports, shoppers
from shopstream.operators.dedup import first_wins, not_yet_loaded
from shopstream.operators.loading import replay_totals as sum_replay
from shopstream.operators.parsing import read_landing as parse_landing
from shopstream.operators.quarantine import recheck
from shopstream.operators.validation import checked_lines, reject_reasons
from shopstream.operators.validation import validate_lines as classify_lines
from shopstream.plans.ingest import dry_run_counts, select_batches
from shopstream.sources.landing import Landing, landing_from_tables
from shopstream.sources.warehouse import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _landing(spark: SparkSession, root: str) -> Landing:
    return landing_from_tables(spark, root)


# Landing zone -------------------------------------------------------------

def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines with their nine typed event fields."""
    return parse_landing(_landing(spark, root).lines)


def validate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank landed line with its first failed rule (NULL if valid)."""
    return classify_lines(_landing(spark, root).lines)


def list_batches(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """Landed batches in replay order with file counts and sizes."""
    files = _landing(spark, root).since(since).files
    return (files.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("file_count"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("size_bytes"),
                 F.min("landed_at").alias("first_landed_at"))
            .select("batch_id", "file_count", "size_bytes",
                    (F.col("size_bytes") == 0).alias("is_empty"), "first_landed_at")
            .orderBy("batch_id"))


def _valid_lines(spark: SparkSession, root: str) -> DataFrame:
    return checked_lines(_landing(spark, root).lines).where(F.col("error").isNull())


def dedup_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed event id: its first valid line and its copy count."""
    w = first_wins(_valid_lines(spark, root))
    return w.select("event_id", "event_type", "user_id", "session_id", "product_id",
                    "product_category", "price", "quantity", "event_at", "batch_id",
                    "file_name", "line_no", "copies")


def new_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed events an insert-if-absent load would add to the warehouse."""
    w = not_yet_loaded(first_wins(_valid_lines(spark, root)), _wh(spark, root).read("raw_events"))
    return w.select("event_id", "event_type", "user_id", "session_id", "product_id",
                    "product_category", "price", "quantity", "event_at", "batch_id")


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.reject_reason_counts(reject_reasons(_landing(spark, root).lines))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.late_arrivals(_valid_lines(spark, root))


def conflicting_copies(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.conflicting_copies(_valid_lines(spark, root))


def landing_warehouse_diff(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.landing_warehouse_diff(first_wins(_valid_lines(spark, root)),
                                              _wh(spark, root).read("raw_events"))


def replay_counts(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """Per-batch counts a replay from ``since`` would report (nothing written)."""
    lines, units = select_batches(_landing(spark, root), since)
    return dry_run_counts(lines, units, _wh(spark, root).read("raw_events"))


def replay_totals(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """Batches a replay would take and its summed counts (nothing written)."""
    return sum_replay(replay_counts(spark, root, since))


def batch_audit_status(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return diagnostics.batch_audit_status(_landing(spark, root).files, wh.read("pipeline_runs"))


# Marts, computed from the loaded events -----------------------------------

def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The daily revenue mart as a rebuild would write it, ordered by date."""
    return marts.daily_revenue(_wh(spark, root).read("raw_events")).orderBy("event_date")


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """The daily session funnel mart as a rebuild would write it."""
    return marts.funnel_conversion(_wh(spark, root).read("raw_events")).orderBy("session_date")


def product_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily product mart as a rebuild would write it."""
    wh = _wh(spark, root)
    return marts.product_daily(wh.read("raw_events"), _catalog(wh))


def session_flags(spark: SparkSession, root: str) -> DataFrame:
    return marts.session_flags(_wh(spark, root).read("raw_events"))


def _catalog(wh: Warehouse) -> DataFrame:
    return wh.read("products") if wh.has("products") else wh.read("catalog_snapshot")


def _daily_revenue(wh: Warehouse) -> DataFrame:
    if wh.has("daily_revenue"):
        return wh.read("daily_revenue")
    return marts.daily_revenue(wh.read("raw_events"))


def _funnel(wh: Warehouse) -> DataFrame:
    if wh.has("funnel_conversion"):
        return wh.read("funnel_conversion")
    return marts.funnel_conversion(wh.read("raw_events"))


def _product_daily(wh: Warehouse) -> DataFrame:
    if wh.has("product_daily"):
        return wh.read("product_daily")
    return marts.product_daily(wh.read("raw_events"), _catalog(wh))


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the loaded events: ``timestamp`` named ``event_at``."""
    return marts.stg_events(_wh(spark, root).read("raw_events"))


def stg_quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the rejects with their reasons."""
    return _wh(spark, root).read("quarantined_events")


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """Loaded events whose type is exactly ``purchase``."""
    return marts.purchases(_wh(spark, root).read("raw_events"))


def enrich_category(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with the catalog's category (unknown products dropped; a
    product listed twice matches each listing)."""
    from shopstream.operators.joins import with_dimension
    wh = _wh(spark, root)
    catalog = _catalog(wh).select("product_id",
                                  F.col("product_category").alias("catalog_category"))
    return with_dimension(marts.purchases(wh.read("raw_events")), catalog, "product_id")


# Dashboard reads -----------------------------------------------------------

def revenue_window(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return reports.revenue_window(_daily_revenue(_wh(spark, root)), days).orderBy("event_date")


def funnel_window(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return reports.funnel_window(_funnel(_wh(spark, root)), days).orderBy("session_date")


def funnel_totals(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return reports.funnel_totals(_funnel(_wh(spark, root)), days)


def product_rollup(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return reports.product_rollup(_product_daily(_wh(spark, root)), days)


def top_products(spark: SparkSession, root: str, days: int = 14, limit: int = 10) -> DataFrame:
    return reports.top_products(_product_daily(_wh(spark, root)), days, limit)


def headline_kpis(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    wh = _wh(spark, root)
    return reports.headline_kpis(_daily_revenue(wh), _funnel(wh), days)


def run_reject_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.run_reject_rates(_wh(spark, root).read("pipeline_runs"))


def recent_runs(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return reports.recent_runs(_wh(spark, root).read("pipeline_runs"), limit)


def reject_rate_alert(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return reports.reject_rate_alert(_wh(spark, root).read("pipeline_runs"), limit)


def warehouse_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.warehouse_profile(wh.read("raw_events"), wh.read("quarantined_events"))


def approx_warehouse_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.approx_warehouse_profile(wh.read("raw_events"), wh.read("quarantined_events"))


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_buyers(_wh(spark, root).read("raw_events"))


def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.events_by_type(_wh(spark, root).read("raw_events"))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_categories(_wh(spark, root).read("raw_events"))


def quarantine_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.quarantine_by_reason(_wh(spark, root).read("quarantined_events"))


def sessions_crossing_midnight(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.sessions_crossing_midnight(_wh(spark, root).read("raw_events"))


def revenue_gap(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return diagnostics.revenue_gap(wh.read("raw_events"), _catalog(wh))


def preview_report(spark: SparkSession, root: str) -> DataFrame:
    """A quick profile for a person checking a load, as (section, item, value).

    Sections: ``totals`` (the warehouse profile), ``events_by_type`` and
    ``top_categories``; ``print_preview`` renders it as text.
    """
    wh = _wh(spark, root)
    raw, rejects = wh.read("raw_events"), wh.read("quarantined_events")
    profile = reports.warehouse_profile(raw, rejects)
    totals = profile.select(F.expr(
        "stack(4, 'total_events', total_events, 'unique_users', unique_users, "
        "'unique_sessions', unique_sessions, 'quarantined', quarantined) as (item, value)"))
    by_type = reports.events_by_type(raw).select(
        F.coalesce("event_type", F.lit("<null>")).alias("item"), F.col("events").alias("value"))
    cats = reports.top_categories(raw).select(
        F.coalesce("product_category", F.lit("<null>")).alias("item"),
        F.col("events").alias("value"), "rank")
    return (totals.select(F.lit("totals").alias("section"), F.lit(0).alias("position"), "item",
                          "value")
            .unionByName(by_type.select(F.lit("events_by_type").alias("section"),
                                        F.lit(0).alias("position"), "item", "value"))
            .unionByName(cats.select(F.lit("top_categories").alias("section"),
                                     F.col("rank").alias("position"), "item", "value")))


def print_preview(report: DataFrame) -> str:
    """Render a ``preview_report`` frame (a few dozen rows) as text."""
    lines = []
    rows = report.collect()
    for section in ("totals", "events_by_type", "top_categories"):
        lines.append(section.replace("_", " ").capitalize() + ":")
        part = [r for r in rows if r.section == section]
        part.sort(key=lambda r: (r.position, -r.value if section != "totals" else 0))
        for r in part:
            lines.append(f"  {r.item}: {r.value}")
    return "\n".join(lines)


# Data quality ----------------------------------------------------------------

def _gate_tables(wh: Warehouse) -> dict[str, DataFrame]:
    raw, products = wh.read("raw_events"), _catalog(wh)
    return {
        "raw_events": raw, "products": products,
        "quarantined_events": wh.read("quarantined_events"),
        "pipeline_runs": wh.read("pipeline_runs"),
        "daily_revenue": _daily_revenue(wh),
        "funnel_conversion": _funnel(wh),
        "product_daily": _product_daily(wh),
    }


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_gate_tables(_wh(spark, root)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_gate_tables(_wh(spark, root)))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.check_accepted_values(wh.read("raw_events"), _catalog(wh))


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.check_relationship(wh.read("raw_events"), _catalog(wh))


def check_cart_amounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_cart_amounts(_wh(spark, root).read("raw_events"))


def check_category_match(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.check_category_match(wh.read("raw_events"), _catalog(wh))


def check_grain(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_grain(_product_daily(_wh(spark, root)))


def dimension_drift(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.dimension_drift(wh.read("products"), wh.read("catalog_snapshot"))


# Shoppers, monitoring and quarantine --------------------------------------

def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of session duration and length per session date."""
    return shoppers.session_length_distribution(_wh(spark, root).read("raw_events"))


def shopper_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of shoppers and the share active in each later week."""
    return shoppers.shopper_retention(_wh(spark, root).read("raw_events"))


def shopper_category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each shopper favours each catalog category."""
    wh = _wh(spark, root)
    return shoppers.shopper_category_affinity(wh.read("raw_events"), _catalog(wh))


def product_category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Events whose category differs from the catalog of their time."""
    wh = _wh(spark, root)
    return monitoring.product_category_drift(wh.read("raw_events"), wh.read("catalog_history"))


def daily_load_lag(spark: SparkSession, root: str) -> DataFrame:
    """Delay from landing to ingest and from ingest to the marts, per batch."""
    wh = _wh(spark, root)
    return monitoring.daily_load_lag(_landing(spark, root).files, wh.read("pipeline_runs"),
                                     wh.read("mart_refreshes"))


def mart_freshness_volume(spark: SparkSession, root: str, min_ratio: float = 0.5) -> DataFrame:
    """Missing, stale or thin mart dates over the days of the audit log."""
    wh = _wh(spark, root)
    return monitoring.mart_freshness_volume(_daily_revenue(wh), _funnel(wh), _product_daily(wh),
                                            wh.read("pipeline_runs"), min_ratio)


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined text under today's rules: still rejected, duplicate, or loads."""
    wh = _wh(spark, root)
    rejects = wh.read("quarantined_events").unionByName(wh.read("quarantine_archive"))
    return recheck(rejects, wh.read("raw_events")).select(
        "raw_event", "rejects", "event_id", "current_error", "outcome")
