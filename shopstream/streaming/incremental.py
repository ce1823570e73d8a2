"""Keeping the daily marts current while batches stream in.

After each micro-batch's load, only what the newly loaded events can change
is recomputed:

* revenue: each load records, in two small state tables written under its
  own load id, the exact per-date purchase count and money sum of its new
  purchases and the distinct (date, buyer) pairs it saw. The mart rows of
  the dates it touched are rebuilt from those tables alone (sums of the
  partials; distinct buyers over the pairs, read through a date-range
  filter that skips row groups of other dates because pairs are stored
  sorted by date) and swapped into the mart. The event table is never
  rescanned. A purchase landing weeks late updates its own date, and no date
  is ever final. Re-running a load rewrites its own partials, so a replayed
  micro-batch changes nothing.
* funnel: each load records the session partials of its new events (first
  date and stage flags per session). A session's state is the merge of all
  its partials (``min`` of dates, ``max`` of flags). For the sessions a load
  touches, their state before and after it gives the load's change to each
  date's funnel counts (new contributions minus old ones), recorded under
  the load's id; a date's counts are the sum of all loads' changes. A late
  event earlier than a session's known start moves the session: it leaves
  the later date and joins the earlier one. Nothing is rewritten in full,
  and a replayed micro-batch rewrites only its own rows.

Before the first micro-batch the state is built once from the whole event
table, under the load id ``init``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.money import join_money, money_parts
from shopstream.functions.rates import rounded_rate
from shopstream.operators import marts
from shopstream.operators.joins import small_side
from shopstream.schema import SESSION_FLAGS
from shopstream.sources.staging import materialize, remove_stages
from shopstream.sources.warehouse import Warehouse


def _loaded_by(warehouse: Warehouse, load_id: str) -> DataFrame:
    return warehouse.read("raw_events", load_id=load_id)


def _record_revenue(warehouse: Warehouse, purchases: DataFrame, load_id: str) -> None:
    day = F.to_date("timestamp").alias("event_date")
    exact, rough = money_parts("price", "quantity")
    parts = purchases.groupBy(day).agg(
        F.count(F.lit(1)).alias("num_purchases"), exact.cast("decimal(38,8)").alias("gross"),
        rough.alias("gross_rough"))
    warehouse.append("revenue_parts", parts, load_id)
    pairs = purchases.where(F.col("user_id").isNotNull()).select(day, "user_id").distinct()
    warehouse.append("buyer_days", pairs, load_id, sort_by=("event_date",))


def _funnel_counts(flags: DataFrame, sign: int = 1) -> DataFrame:
    """Per session date, ``sign`` times the funnel counts of ``flags``."""
    return flags.groupBy("session_date").agg(
        (F.count(F.lit(1)) * sign).cast("long").alias("total_sessions"),
        (F.sum("has_page_view") * sign).cast("long").alias("sessions_with_page_view"),
        (F.sum("has_add_to_cart") * sign).cast("long").alias("sessions_with_add_to_cart"),
        (F.sum("has_purchase") * sign).cast("long").alias("sessions_with_purchase"))


def init_marts(warehouse: Warehouse) -> None:
    """Build revenue, session state and funnel from all events, once.

    Does nothing when the state exists (a restarted stream keeps it). All of it
    becomes visible at once, so an interrupted set-up starts anew.
    """
    if warehouse.has("funnel_parts"):
        return
    raw = warehouse.read("raw_events")
    with warehouse.transaction():
        _record_revenue(warehouse, marts.purchases(raw), "init")
        warehouse.replace("daily_revenue", marts.daily_revenue(raw))
        warehouse.append("session_parts", marts.session_flags(raw), "init")
        sessions = warehouse.read("session_parts")
        warehouse.replace("funnel_conversion", marts.funnel_from_sessions(sessions))
        warehouse.append("funnel_parts", _funnel_counts(sessions), "init")


def update_daily_revenue(warehouse: Warehouse, load_id: str) -> None:
    """Rebuild the revenue rows of the dates this load added purchases to."""
    _record_revenue(warehouse, marts.purchases(_loaded_by(warehouse, load_id)), load_id)
    mine = warehouse.read("revenue_parts", load_id=load_id)
    stages: list[str] = []
    dates = materialize(mine.select("event_date").distinct(), "revenue-dates", stages)
    low, high = dates.agg(F.min("event_date"), F.max("event_date")).first()
    affected = small_side(dates)

    def on(df: DataFrame):
        return df["event_date"].eqNullSafe(affected["event_date"])

    parts = warehouse.read("revenue_parts")
    sums = parts.join(affected, on(parts), "left_semi").groupBy("event_date").agg(
        F.sum("num_purchases").cast("long").alias("num_purchases"),
        join_money(F.sum("gross"), F.sum("gross_rough")).alias("gross_revenue"))
    pairs = warehouse.read("buyer_days")
    if low is not None:
        in_range = F.col("event_date").between(low, high) | F.col("event_date").isNull()
        pairs = pairs.where(in_range)
    buyers = (pairs.join(affected, on(pairs), "left_semi").groupBy("event_date")
              .agg(F.count_distinct("user_id").alias("num_purchasing_users")))
    fresh = sums.join(buyers, sums["event_date"].eqNullSafe(buyers["event_date"]), "left").select(
        sums["event_date"], "num_purchases",
        F.coalesce("num_purchasing_users", F.lit(0)).cast("long").alias("num_purchasing_users"),
        "gross_revenue")
    mart = warehouse.read("daily_revenue")
    kept = mart.join(affected, on(mart), "left_anti")
    warehouse.replace("daily_revenue", kept.unionByName(fresh))
    remove_stages(warehouse.spark, stages)


def _merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("session_id").agg(
        F.min("session_date").alias("session_date"),
        F.max("has_page_view").alias("has_page_view"),
        F.max("has_add_to_cart").alias("has_add_to_cart"),
        F.max("has_purchase").alias("has_purchase"))


def update_funnel(warehouse: Warehouse, load_id: str) -> None:
    """Record this load's sessions and its change to the funnel counts, then
    rebuild the funnel rows of the dates it changed."""
    warehouse.append("session_parts", marts.session_flags(_loaded_by(warehouse, load_id)), load_id)
    marker = f"/load_id={load_id}/"
    parts = warehouse.read("session_parts")
    mine = warehouse.read("session_parts", load_id=load_id)
    stages: list[str] = []
    ids = materialize(mine.select("session_id").distinct(), "funnel-sessions", stages)
    touched = parts.join(ids, parts["session_id"].eqNullSafe(ids["session_id"]), "left_semi")
    touched = materialize(touched.select(
        *SESSION_FLAGS.fieldNames(), F.col("_metadata.file_path").contains(marker).alias("_mine")),
        "funnel-partials", stages)
    before = _merge(touched.where(~F.col("_mine")).drop("_mine"))
    after = _merge(touched.drop("_mine"))
    change = (_funnel_counts(after).unionByName(_funnel_counts(before, -1))
              .groupBy("session_date").agg(*[
                  F.sum(c).cast("long").alias(c) for c in
                  ("total_sessions", "sessions_with_page_view", "sessions_with_add_to_cart",
                   "sessions_with_purchase")]))
    warehouse.append("funnel_parts", change, load_id)

    dates = materialize(warehouse.read("funnel_parts", load_id=load_id)
                        .select("session_date").distinct(), "funnel-dates", stages)
    affected = small_side(dates)
    totals = warehouse.read("funnel_parts")
    on_dates = totals.join(
        affected, totals["session_date"].eqNullSafe(affected["session_date"]), "left_semi")
    counts = on_dates.groupBy("session_date").agg(*[
        F.sum(c).cast("long").alias(c) for c in
        ("total_sessions", "sessions_with_page_view", "sessions_with_add_to_cart",
         "sessions_with_purchase")]).where(F.col("total_sessions") > 0)
    fresh = counts.select(
        "*",
        rounded_rate("sessions_with_add_to_cart", "sessions_with_page_view")
        .alias("view_to_cart_rate"),
        rounded_rate("sessions_with_purchase", "sessions_with_add_to_cart")
        .alias("cart_to_purchase_rate"))
    mart = warehouse.read("funnel_conversion")
    kept = mart.join(affected, mart["session_date"].eqNullSafe(affected["session_date"]),
                     "left_anti")
    warehouse.replace("funnel_conversion", kept.unionByName(fresh))
    remove_stages(warehouse.spark, stages)

