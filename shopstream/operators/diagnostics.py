"""Diagnostics over the landing zone, the logs and the marts.

They explain numbers rather than produce them: how late events land, which
ids were landed in conflicting versions, which batches were never ingested,
why funnel and revenue dates disagree, and where the revenue and product
marts part ways. All are grouped aggregates; where a group could be huge
(a hot session or id), the work is split into two aggregation levels so
each level combines partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import exact_money
from shopstream.functions.reasons import reason_of
from shopstream.operators.dedup import EVENT_FIELDS
from shopstream.operators.joins import small_side
from shopstream.operators.marts import purchases


def late_arrivals(valid: DataFrame) -> DataFrame:
    """Per batch: valid lines, lines dated before the batch's day, worst lateness."""
    # A malformed batch id gives a NULL date rather than failing the job.
    batch_date = F.to_date(F.try_to_timestamp(F.substring("batch_id", 1, 8), F.lit("yyyyMMdd")))
    days_late = F.datediff(batch_date, F.to_date("event_at"))
    return (valid.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("valid_lines"),
                 F.count_if(days_late > 0).alias("late_lines"),
                 F.max(F.when(days_late > 0, days_late)).cast("int").alias("max_days_late")))


def conflicting_copies(valid: DataFrame) -> DataFrame:
    """Ids landed in at least two distinct versions, with the winning line."""
    version = F.struct(*[F.col(c) for c in EVENT_FIELDS])
    first = F.struct("batch_id", "file_name", "line_no")
    per_version = valid.groupBy("event_id", version.alias("_version")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(first).alias("_first"))
    per_id = per_version.groupBy("event_id").agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("_winner"))
    return per_id.where(F.col("versions") >= 2).select(
        "event_id", "copies", "versions",
        F.col("_winner.batch_id").alias("winner_batch_id"),
        F.col("_winner.file_name").alias("winner_file_name"),
        F.col("_winner.line_no").alias("winner_line_no"))


def batch_audit_status(landing_files: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """Per batch seen in the landing zone or the audit log: attempts and loads."""
    landed = landing_files.groupBy("batch_id").agg(F.lit(True).alias("landed"))
    runs = pipeline_runs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.sum("events_loaded").cast("long").alias("events_loaded"))
    joined = landed.join(runs, "batch_id", "full_outer")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    landed_flag = F.coalesce(F.col("landed"), F.lit(False))
    return joined.select(
        "batch_id", landed_flag.alias("landed"), attempts.alias("attempts"),
        "first_ingested_at", "last_ingested_at",
        F.coalesce(F.col("events_loaded"), F.lit(0)).cast("long").alias("events_loaded"),
        (landed_flag & (attempts == 0)).alias("needs_ingest"))


def quarantine_by_reason(quarantined: DataFrame) -> DataFrame:
    """Rejects per reason and day, and how many distinct line texts they hold."""
    keyed = quarantined.select(reason_of(F.col("error")).alias("reason"),
                               F.to_date("quarantined_at").alias("quarantine_date"),
                               "raw_event")
    per_text = keyed.groupBy("reason", "quarantine_date", "raw_event").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy("reason", "quarantine_date").agg(
        F.sum("_n").cast("long").alias("rejects"),
        F.count("raw_event").alias("distinct_lines"))


def reject_reason_counts(reasons: DataFrame) -> DataFrame:
    """Rejected lines per batch and rule, with the rule's share of the batch.

    ``reasons`` holds the batch of every line and the rule it fails, if any.
    """
    per_reason = reasons.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    batch_total = F.sum("rejected").over(Window.partitionBy("batch_id"))
    return (per_reason.select("*", batch_total.alias("_lines"))
            .where(F.col("reason").isNotNull())
            .select("batch_id", "reason", "rejected",
                    (F.col("rejected") / F.col("_lines")).alias("share")))


def sessions_crossing_midnight(raw_events: DataFrame) -> DataFrame:
    """Per session start date: sessions, those spanning later dates, and their
    purchases dated after the start date."""
    rows = raw_events.where(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull())
    per_day = rows.groupBy("session_id", F.to_date("timestamp").alias("_date")).agg(
        F.count_if(F.col("event_type") == "purchase").alias("_purchases"))
    per_session = per_day.groupBy("session_id").agg(
        F.min("_date").alias("session_date"),
        F.max("_date").alias("_last"),
        F.sum("_purchases").alias("_all"),
        F.min_by("_purchases", "_date").alias("_first_day"))
    return per_session.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_last") > F.col("session_date")).alias("crossing"),
        F.sum(F.col("_all") - F.col("_first_day")).cast("long").alias("purchases_after_midnight"))


def revenue_gap(raw_events: DataFrame, products: DataFrame) -> DataFrame:
    """Per date: revenue mart total, product mart total, their gap, and the
    purchases whose product the catalog join drops.

    As in the marts, amounts that no decimal holds are added as doubles.
    """
    amount = exact_money("price", "quantity")
    buys = purchases(raw_events).where(F.to_date("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("event_date"), "product_id", amount.alias("_amount"),
        F.when(amount.isNull(), F.col("price") * F.col("quantity")).alias("_rough_amount"))
    listings = small_side(products.where(F.col("product_id").isNotNull())
                          .groupBy("product_id").agg(F.count(F.lit(1)).alias("_listings")))
    # Few counts of listings occur, and a sum for each keeps the money exact.
    sums = buys.join(listings, "product_id", "left").groupBy("event_date", "_listings").agg(
        F.sum("_amount").alias("_gross"), F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("_rough_amount"), F.lit(0.0)).alias("_rough"))
    times = F.coalesce("_listings", F.lit(0))
    listed = F.when(F.col("_listings") == 1, F.col("_gross")).otherwise(
        (F.col("_gross") * F.col("_listings")).cast("decimal(38,8)"))
    zero = F.lit(0).cast("decimal(38,8)")
    totals = sums.groupBy("event_date").agg(
        F.coalesce(F.sum("_gross").cast("decimal(38,8)"), zero).alias("_daily"),
        F.coalesce(F.sum(listed).cast("decimal(38,8)"), zero).alias("_product"),
        F.sum("_rough").alias("_rough_daily"), F.sum(
            F.when(times == 0, 0.0).otherwise(F.col("_rough") * times)).alias("_rough_product"),
        F.sum(F.when(times == 1, 0.0).otherwise(F.col("_rough") * (1 - times))).alias("_rough_gap"),
        F.coalesce(F.sum(F.when(F.col("_listings").isNull(), F.col("_rows"))), F.lit(0))
        .alias("unmatched_purchases"))
    return totals.select(
        "event_date", (F.col("_daily").cast("double") + F.col("_rough_daily")).alias("daily_gross"),
        (F.col("_product").cast("double") + F.col("_rough_product")).alias("product_gross"),
        ((F.col("_daily") - F.col("_product")).cast("double") + F.col("_rough_gap")).alias("gap"),
        "unmatched_purchases")


# Fields compared between a landed winner and the stored event, in report order.
DIFF_FIELDS = ("event_type", "user_id", "session_id", "product_id", "product_category",
               "price", "quantity", "timestamp")


def landing_warehouse_diff(winners: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Stored events that differ from their first valid landed copy.

    Both sides grow with the shop, and Spark takes parsed lines to be far smaller than
    they are. So the join is told to merge, or it would send all of them to every machine.
    """
    landed = winners.select("event_id", F.col("batch_id").alias("winner_batch_id"),
                            *[F.col(c if c != "timestamp" else "event_at").alias(f"_l_{c}")
                              for c in DIFF_FIELDS])
    stored = raw_events.select("event_id", *[F.col(c).alias(f"_s_{c}") for c in DIFF_FIELDS])
    pairs = landed.join(stored.hint("merge"), "event_id", "inner")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in DIFF_FIELDS]))
    return (pairs.select("event_id", "winner_batch_id", differing.alias("differing"))
            .where(F.size("differing") > 0))
