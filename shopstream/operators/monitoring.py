"""Watching the loads: delays, thin or stale mart dates, producers with old categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timestamps import seconds_between
from shopstream.operators.joins import with_dimension

MARTS = ("daily_revenue", "funnel_conversion", "product_daily")


def _marts():
    return F.explode(F.array(*[F.lit(m) for m in MARTS])).alias("mart")


def product_category_drift(raw_events: DataFrame, catalog_history: DataFrame) -> DataFrame:
    """Events whose category differs from the catalog's at their time, per product and day.

    ``stale_events`` carry a category that the product had before.
    """
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    periods = catalog_history.dropDuplicates(["product_id", "valid_from"]).select(
        "product_id", F.col("product_category").alias("catalog_category"), "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        F.collect_list(F.struct("product_category")).over(before).alias("earlier"))
    events = raw_events.where(F.col("product_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "product_id", "timestamp", F.col("product_category").alias("event_category"))
    holds = (F.col("timestamp") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to")))
    stale = F.exists("earlier", lambda e: e["product_category"].eqNullSafe(F.col("event_category")))
    return (with_dimension(events, periods, "product_id").where(holds)
            .where(~F.col("event_category").eqNullSafe(F.col("catalog_category")))
            .groupBy("product_id", F.to_date("timestamp").alias("event_date"), "event_category",
                     "catalog_category")
            .agg(F.count(F.lit(1)).alias("drifting_events"), F.count_if(stale).alias("stale_events")))


def daily_load_lag(landing_files: DataFrame, pipeline_runs: DataFrame,
                   mart_refreshes: DataFrame) -> DataFrame:
    """Per landed batch: when it landed, was ingested, and stood in all three marts.

    A mart holds a batch from the first finished rebuild that started after the
    ingest. Batches and rebuilds are put in one order of time, latest first,
    where the earliest finish so far is that rebuild's.
    """
    landed = landing_files.groupBy("batch_id").agg(F.max("landed_at").alias("landed_at"))
    runs = pipeline_runs.select("batch_id", F.col("ingested_at").alias("_run")).distinct()
    ingested = (landed.join(runs, "batch_id", "left").groupBy("batch_id", "landed_at")
                .agg(F.min(F.when(F.col("_run") >= F.col("landed_at"), F.col("_run"))).alias("ingested_at")))
    asked = ingested.where(F.col("ingested_at").isNotNull()).select(
        "batch_id", _marts(), F.col("ingested_at").alias("at"))
    rebuilt = mart_refreshes.where(F.col("mart").isin(*MARTS) & F.col("finished_at").isNotNull()).select(
        "mart", F.col("started_at").alias("at"), "finished_at")
    later = (Window.partitionBy("mart").orderBy(F.desc("at"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    reflected = (asked.unionByName(rebuilt, allowMissingColumns=True)
                 .withColumn("done", F.min("finished_at").over(later))
                 .where(F.col("batch_id").isNotNull()).groupBy("batch_id")
                 .agg(F.when(F.count("done") == len(MARTS), F.max("done")).alias("marts_at")))
    return ingested.join(reflected, "batch_id", "left").select(
        "batch_id", "landed_at", "ingested_at", "marts_at",
        seconds_between("landed_at", "ingested_at").alias("landing_to_ingest_seconds"),
        seconds_between("ingested_at", "marts_at").alias("ingest_to_marts_seconds"))


def mart_freshness_volume(revenue: DataFrame, funnel: DataFrame, products: DataFrame,
                          pipeline_runs: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Per mart and day of the audit log: its volume against the week before, and its age.

    ``alert`` marks days without volume or with less than ``min_ratio`` of the mean
    of the seven days before. Days without mart rows count as 0.
    """
    sources = ((revenue, "event_date", "num_purchases"), (funnel, "session_date", "total_sessions"),
               (products, "event_date", "num_purchases"))
    logged = F.sequence(F.to_date(F.min("ingested_at")), F.to_date(F.max("ingested_at")))
    days = (pipeline_runs.agg(logged.alias("days")).select(F.explode("days").alias("mart_date"))
            .select(_marts(), "mart_date", F.lit(0).cast("long").alias("volume"), F.lit(False).alias("stored")))
    for name, (mart, date, volume) in zip(MARTS, sources, strict=True):
        days = days.unionByName(mart.where(F.col(date).isNotNull()).select(
            F.lit(name).alias("mart"), F.col(date).alias("mart_date"), F.col(volume).alias("volume"),
            F.lit(True).alias("stored")))
    daily = days.groupBy("mart", "mart_date").agg(
        F.sum("volume").alias("volume"), F.bool_or("stored").alias("stored"),
        F.bool_or(~F.col("stored")).alias("listed"))
    by_day = Window.partitionBy("mart").orderBy(F.unix_date("mart_date"))
    week = F.coalesce(F.sum("volume").over(by_day.rangeBetween(-7, -1)), F.lit(0)) / 7
    latest = F.max(F.when(F.col("stored"), F.col("mart_date"))).over(by_day)
    return (daily.select("*", week.alias("baseline"), F.datediff("mart_date", latest).alias("days_stale"))
            .where("listed")
            .select("mart", "mart_date", "volume", "baseline", "days_stale",
                    ((F.col("volume") == 0) | (F.col("volume") < min_ratio * F.col("baseline")))
                    .alias("alert")))
