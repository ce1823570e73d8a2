"""Hot keys and re-run loads: results stay whole and exact."""

from __future__ import annotations

import datetime as dt

from builders import event, lines_df, purchase, raw_df

from shopstream.operators import marts
from shopstream.operators.dedup import first_wins
from shopstream.operators.diagnostics import landing_warehouse_diff
from shopstream.operators.quarantine import recheck
from shopstream.operators.validation import checked_lines
from shopstream.plans.ingest import load_lines


def test_hot_event_id_keeps_first_copy_and_counts_all(spark):
    # One id carries a third of the lines (a replayed bot event).
    hot = [purchase("hot", quantity=i + 1) for i in range(300)]
    rest = [event(f"e{i}") for i in range(600)]
    lines = lines_df(spark, {"b1": hot[:150] + rest[:300], "b2": hot[150:] + rest[300:]})
    winners = first_wins(checked_lines(lines.repartition(6)).where("error is null"))
    rows = {r.event_id: r for r in winners.collect()}
    assert len(rows) == 601
    assert (rows["hot"].copies, rows["hot"].quantity, rows["hot"].batch_id) == (300, 1, "b1")
    plan = winners._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_hot_shopper_and_session_marts(spark):
    t = dt.datetime(2026, 7, 28, 12)
    rows = [(f"b{i}", "purchase", "bot", "s-bot", "p1", "books", 1.0, 1, t) for i in range(3000)]
    rows += [(f"u{i}", "purchase", f"user{i}", f"s{i}", "p1", "books", 2.0, 1, t)
             for i in range(6000)]
    raw = raw_df(spark, rows).repartition(8)
    day = marts.daily_revenue(raw).first()
    assert (day.num_purchases, day.num_purchasing_users, day.gross_revenue) == (9000, 6001, 15000.0)
    funnel = marts.funnel_conversion(raw).first()
    assert (funnel.total_sessions, funnel.sessions_with_purchase) == (6001, 6001)


def test_parsed_lines_are_never_sent_whole_to_every_machine(spark):
    stored = raw_df(spark, [("e1", "page_view", "other", "visit-e1", "lamp", "home_and_kitchen", None, None,
                             dt.datetime(2026, 6, 15, 18, 40, 12))])
    landed = first_wins(checked_lines(lines_df(spark, {"b1": [event("e1")]})).where("error is null"))
    diff = landing_warehouse_diff(landed, stored)
    assert [tuple(r) for r in diff.collect()] == [("e1", "b1", ["user_id"])]
    rejects = lines_df(spark, {"b1": [event("e2")]}).selectExpr("line raw_event", "timestamp_ntz'2026-06-16' quarantined_at")
    judged = recheck(rejects, stored.limit(0))
    assert [r.outcome for r in judged.collect()] == ["loads"]
    for df in (diff, judged):
        joins = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
        assert "SortMergeJoin" in joins[0]
