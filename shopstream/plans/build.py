"""Warehouse jobs after loading: publish the catalog, rebuild marts, gate them.

``build_marts`` replaces every mart in full from all loaded events, which is
how late events are absorbed: no date is ever final. ``quality_gate`` runs
the 31 checks after the marts are written and rolls nothing back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators import marts, quality, reports
from shopstream.operators.diagnostics import batch_audit_status
from shopstream.operators.loading import batch_sources
from shopstream.plans import ingest
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.catalog import load_products
from shopstream.sources.landing import Landing, landing_from_folder
from shopstream.sources.staging import materialize
from shopstream.sources.warehouse import Warehouse

# Order of rows within each written mart file: by date, and the product mart
# then by revenue, highest first ("-" marks a descending column).
MART_ORDER = {
    "daily_revenue": ("event_date",),
    "funnel_conversion": ("session_date",),
    "product_daily": ("event_date", "-gross_revenue"),
}


def mart_order(name: str) -> tuple:
    return tuple(F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c)
                 for c in MART_ORDER[name])


def register_staging_views(warehouse: Warehouse) -> None:
    """Expose staging views: events with ``event_at``, runs with reject rates."""
    marts.stg_events(warehouse.read("raw_events")).createOrReplaceTempView("stg_events")
    warehouse.read("quarantined_events").createOrReplaceTempView("stg_quarantined_events")
    reports.run_reject_rates(warehouse.read("pipeline_runs")).createOrReplaceTempView(
        "stg_pipeline_runs")


# The date column of each mart.
MART_DATES = {"daily_revenue": "event_date", "funnel_conversion": "session_date",
              "product_daily": "event_date"}


def compute_marts(raw_events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_revenue": marts.daily_revenue(raw_events),
        "funnel_conversion": marts.funnel_conversion(raw_events),
        "product_daily": marts.product_daily(raw_events, catalog),
    }


def build_marts(warehouse: Warehouse, catalog_source: DataFrame | None = None) -> DataFrame:
    """Publish the catalog, expose staging views and replace the three marts.

    ``catalog_source`` defaults to the warehouse's ``products`` table; with
    neither, the catalog published earlier is kept as it is.
    Returns ``(mart, row_count)`` for each mart written.
    """
    spark = warehouse.spark
    if catalog_source is not None:
        catalog = load_products(warehouse, catalog_source)
    elif warehouse.has("products"):
        catalog = load_products(warehouse, warehouse.read("products"))
    else:
        catalog = warehouse.read("catalog_snapshot")
    register_staging_views(warehouse)
    raw = warehouse.read("raw_events")
    counts = []
    with warehouse.transaction():
        for name, df in compute_marts(raw, catalog).items():
            warehouse.replace(name, df, sort_by=mart_order(name))
            counts.append((name, warehouse.read(name).count()))
    return spark.createDataFrame(counts, "mart string, row_count long")


def refresh_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Recompute one mart from all loaded events, replace it, return it."""
    raw = warehouse.read("raw_events")
    if name == "daily_revenue":
        df = marts.daily_revenue(raw)
    elif name == "funnel_conversion":
        df = marts.funnel_conversion(raw)
    elif name == "product_daily":
        df = marts.product_daily(raw, warehouse.read("products"))
    else:
        raise ValueError(f"unknown mart {name}")
    warehouse.replace(name, df, sort_by=mart_order(name))
    return warehouse.read(name)


def read_gate_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    names = ("raw_events", "quarantined_events", "pipeline_runs", "daily_revenue",
             "funnel_conversion", "product_daily")
    tables = {n: warehouse.read(n) for n in names}
    tables["products"] = warehouse.read("catalog_snapshot")
    return tables


def quality_gate(warehouse: Warehouse, catalog_source: DataFrame | None = None,
                 enforce: bool = True) -> DataFrame:
    """Build the marts, then run the 31 checks on the warehouse.

    Returns one row per check. The job raises ``QualityGateFailed`` (carrying
    the report) when any check fails, unless ``enforce`` is off; the marts
    stay written either way.
    """
    build_marts(warehouse, catalog_source)
    ensure_checkpoint_dir(warehouse.spark)
    report = materialize(quality.quality_report(read_gate_tables(warehouse)), "gate")
    if enforce:
        quality.enforce(report)
    return report


def rebuild_from_landing(warehouse: Warehouse, landing: Landing, catalog_source: DataFrame,
                         since: str | None = None, enforce: bool = True) -> DataFrame:
    """Restore a lost warehouse from the landing zone: replay, build, gate.

    ``warehouse`` must be empty: events, rejects and audit rows are rebuilt
    from the landing zone alone.
    """
    for name in ("raw_events", "quarantined_events", "pipeline_runs"):
        if warehouse.read(name).limit(1).count():
            raise RuntimeError(f"rebuild needs an empty warehouse; {name} has rows")
    with warehouse.writer_lock("rebuild"):
        ingest.replay_landing(warehouse, landing, since, hold_lock=False)
        return quality_gate(warehouse, catalog_source, enforce=enforce)


def latest_batch(landing: Landing) -> str | None:
    """The greatest landed batch id (the scheduled load's default batch)."""
    return landing.files.agg(F.max("batch_id")).first()[0]


def land_and_load(warehouse: Warehouse, landing_root: str, events: DataFrame,
                  batch_id: str | None = None, catalog_source: DataFrame | None = None,
                  enforce: bool = True) -> DataFrame:
    """Land ``events`` as a new batch, ingest it with audit, rebuild, gate.

    Stops at the first failing step; returns the gate's report.
    """
    from shopstream.sources.jsonl import default_batch_id, land_batch
    batch_id = batch_id or default_batch_id()
    land_batch(events, landing_root, batch_id)
    landing = landing_from_folder(warehouse.spark, landing_root)
    return run_daily_load(warehouse, landing, batch_id, catalog_source, enforce)


def run_daily_load(warehouse: Warehouse, landing: Landing, batch_id: str | None = None,
                   catalog_source: DataFrame | None = None, enforce: bool = True) -> DataFrame:
    """Scheduled load: audited ingest of one batch, rebuild, gate.

    Steps run in order and the first failure stops the run (later steps are
    not attempted). The whole run holds the warehouse's writer lock, so only
    one run is active at a time.
    """
    batch_id = batch_id or latest_batch(landing.without(warehouse.snapshot().withdrawn))
    if batch_id is None:
        raise RuntimeError("no landed batch to load")
    with warehouse.writer_lock("daily_load"):
        ingest.audited_ingest(warehouse, landing, batch_id, hold_lock=False)
        return quality_gate(warehouse, catalog_source, enforce=enforce)


def changed_dates(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates on which two versions of a mart differ, with the rows each has there.

    Rows compare whole, and nulls equal nulls.
    """
    columns = after.columns
    rows = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionAll(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    rows = rows.groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    dates = rows.groupBy(F.col(MART_DATES[name]).alias("mart_date")).agg(
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
        F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"))
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
              .otherwise("changed"))
    return dates.where("_differs").select(F.lit(name).alias("mart"), "mart_date", "rows_before",
                                          "rows_after", change.alias("change"))


def catch_up_load(warehouse: Warehouse, landing: Landing, catalog_source: DataFrame | None = None,
                  enforce: bool = True) -> DataFrame:
    """Ingest the landed batches without an audit row; return the mart dates that changed.

    All missed batches are one load, as in a replay, and each gets its audit
    row. The marts before it are computed from the events it found.
    """
    with warehouse.writer_lock("catch_up_load"):
        landing = landing.without(warehouse.snapshot().withdrawn)
        status = batch_audit_status(landing.files, warehouse.read("pipeline_runs"))
        missed = landing.among(status.where("needs_ingest"))
        events = warehouse.read("raw_events")
        if not missed.files.isEmpty():
            with warehouse.transaction():
                ingest.write_audit(warehouse, ingest.load_lines(
                    warehouse, missed.lines, batch_sources(missed.files)))
        report = quality_gate(warehouse, catalog_source, enforce=False)
        before = compute_marts(events, warehouse.read("catalog_snapshot"))
        changes = [changed_dates(name, mart, warehouse.read(name)) for name, mart in before.items()]
        changes = materialize(reduce(DataFrame.unionAll, changes), "changed-dates")
    if enforce:
        quality.enforce(report)
    return changes


def reload_quarantine(warehouse: Warehouse, catalog_source: DataFrame | None = None) -> DataFrame:
    """Load the rejects that pass today's rules, rebuild the marts; return the new events."""
    with warehouse.writer_lock("reload_quarantine"):
        loaded = ingest.reload_quarantine(warehouse, hold_lock=False)
        build_marts(warehouse, catalog_source)
    return loaded
