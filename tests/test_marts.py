"""Marts and dashboard reads on hand-made events with known answers."""

from __future__ import annotations

import datetime as dt

from builders import products_df, raw_df

from shopstream.operators import diagnostics, marts, reports

T = dt.datetime


def ev(eid, etype, ts, session="s1", user="u1", product="p1", category="books",
       price=None, quantity=None):
    """An event row as the warehouse stores it; made up for the test."""
    return (eid, etype, user, session, product, category, price, quantity, ts)


def test_session_crossing_midnight(spark):
    raw = raw_df(spark, [ev("e1", "page_view", T(2026, 7, 28, 23, 59)),
                         ev("e2", "purchase", T(2026, 7, 29, 0, 1), price=10.0, quantity=2)])
    funnel = marts.funnel_conversion(raw).collect()
    revenue = marts.daily_revenue(raw).collect()
    assert [(r.session_date, r.total_sessions) for r in funnel] == [(dt.date(2026, 7, 28), 1)]
    assert [(r.event_date, r.gross_revenue) for r in revenue] == [(dt.date(2026, 7, 29), 20.0)]


def test_rates_null_without_denominator_and_unordered_stages(spark):
    raw = raw_df(spark, [ev("e1", "purchase", T(2026, 7, 28, 10), price=1.0, quantity=1)])
    r = marts.funnel_conversion(raw).first()
    assert (r.sessions_with_page_view, r.sessions_with_add_to_cart, r.sessions_with_purchase) == \
        (0, 0, 1)
    assert r.view_to_cart_rate is None and r.cart_to_purchase_rate is None


def test_rate_rounds_half_up_exactly(spark):
    from pyspark.sql import functions as F

    from shopstream.functions.rates import rounded_rate
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (5, 0), (0, 7), (1, 8)], "n long, d long")
    got = [r.r for r in df.select(rounded_rate("n", "d").alias("r")).collect()]
    assert got == [0.0713, 0.3333, 0.6667, None, 0.0, 0.125]
    assert df.select(F.lit(1)).count() == 6


def test_unknown_products_count_in_revenue_but_not_in_product_mart(spark):
    raw = raw_df(spark, [
        ev("e1", "purchase", T(2026, 7, 28, 10), product="p1", price=2.5, quantity=2),
        ev("e2", "purchase", T(2026, 7, 28, 11), product="p9", price=1.0, quantity=1),
        ev("e3", "purchase", T(2026, 7, 28, 12), product="p2", category="wrong", price=3.0,
           quantity=1)])
    catalog = products_df(spark, [("p1", "books", 2.5), ("p2", "beauty", 3.0),
                                  ("p2", "apparel", 3.0)])
    assert marts.daily_revenue(raw).first().gross_revenue == 9.0
    rows = sorted((r.product_id, r.product_category, r.gross_revenue)
                  for r in marts.product_daily(raw, catalog).collect())
    assert rows == [("p1", "books", 5.0), ("p2", "apparel", 3.0), ("p2", "beauty", 3.0)]


def test_money_sums_are_exact(spark):
    raw = raw_df(spark, [ev(f"e{i}", "purchase", T(2026, 7, 28, 10), price=0.1, quantity=1)
                         for i in range(10)])
    assert marts.daily_revenue(raw.repartition(7)).first().gross_revenue == 1.0


def test_revenue_gap_counts_prices_that_no_decimal_holds(spark):
    raw = raw_df(spark, [
        ev(f"e{i}", "purchase", T(2026, 7, 28, 10), product=product, price=price, quantity=2)
        for i, (product, price) in enumerate([("p1", 1e20), ("p9", 3e20), ("p1", 2.5)])])
    catalog = products_df(spark, [("p1", "books", 2.5)])
    row = diagnostics.revenue_gap(raw, catalog).first()
    assert (row.daily_gross, row.product_gross, row.gap) == (8e20, 2e20, 6e20)
    assert row.daily_gross == marts.daily_revenue(raw).first().gross_revenue


def _ten_days(spark):
    rows = []
    for d in range(10):
        rows.append(ev(f"v{d}", "page_view", T(2026, 7, 1 + d, 9), session=f"s{d}"))
        rows.append(ev(f"p{d}", "purchase", T(2026, 7, 1 + d, 10), session=f"s{d}",
                       product=f"p{d % 3}", price=10.0 + d, quantity=1))
    return raw_df(spark, rows)


def test_window_spans_exactly_days_dates(spark):
    daily = marts.daily_revenue(_ten_days(spark))
    dates = [r.event_date for r in reports.revenue_window(daily, 5).orderBy("event_date").collect()]
    assert dates == [dt.date(2026, 7, 6 + i) for i in range(5)]
    assert reports.revenue_window(daily, 0).count() == 0


def test_empty_window_gives_zeros_and_null_rates(spark):
    funnel = marts.funnel_conversion(_ten_days(spark))
    t = reports.funnel_totals(funnel, 0).first()
    assert (t.sessions, t.page_view, t.add_to_cart, t.purchase) == (0, 0, 0, 0)
    assert t.view_to_cart_rate is None and t.cart_to_purchase_rate is None
    k = reports.headline_kpis(marts.daily_revenue(_ten_days(spark)), funnel, 0).first()
    assert (k.revenue, k.purchases, k.sessions, k.purchase_session_rate) == (0.0, 0, 0, None)


def test_totals_are_ratios_of_sums(spark):
    raw = raw_df(spark, [
        ev("a", "page_view", T(2026, 7, 1, 9), session="s1"),
        ev("b", "add_to_cart", T(2026, 7, 1, 9), session="s1", price=1.0, quantity=1),
        ev("c", "page_view", T(2026, 7, 2, 9), session="s2"),
        ev("d", "page_view", T(2026, 7, 2, 9), session="s3"),
        ev("e", "page_view", T(2026, 7, 2, 9), session="s4")])
    t = reports.funnel_totals(marts.funnel_conversion(raw), 14).first()
    assert t.view_to_cart_rate == 0.25


def test_windows_anchor_on_their_own_mart(spark):
    raw = raw_df(spark, [
        ev("p", "purchase", T(2026, 7, 1, 10), session="s1", price=5.0, quantity=1),
        ev("v", "page_view", T(2026, 7, 3, 10), session="s2")])
    k = reports.headline_kpis(marts.daily_revenue(raw), marts.funnel_conversion(raw), 1).first()
    assert (k.revenue, k.purchases, k.sessions, k.purchasing_sessions) == (5.0, 1, 1, 0)


def test_top_products_ties_keep_lower_id(spark):
    raw = raw_df(spark, [
        ev("a", "purchase", T(2026, 7, 1, 10), product="p2", price=5.0, quantity=1),
        ev("b", "purchase", T(2026, 7, 1, 10), product="p1", price=5.0, quantity=1),
        ev("c", "purchase", T(2026, 7, 1, 10), product="p3", price=1.0, quantity=1)])
    catalog = products_df(spark, [("p1", "books", 5.0), ("p2", "books", 5.0), ("p3", "books", 1.0)])
    top = reports.top_products(marts.product_daily(raw, catalog), 14, 1).collect()
    assert [(r.rank, r.product_id) for r in top] == [(1, "p1")]


def test_reject_rate_of_empty_run_is_null(spark):
    from shopstream.schema import PIPELINE_RUNS
    runs = spark.createDataFrame([("b1", "f", 800, 700, 43, 57, T(2026, 7, 1)),
                                  ("b2", "f", 0, 0, 0, 0, T(2026, 7, 2))], PIPELINE_RUNS)
    rates = {r.batch_id: r.reject_rate for r in reports.run_reject_rates(runs).collect()}
    assert rates == {"b1": 0.0713, "b2": None}
    alert = reports.reject_rate_alert(runs, 20).first()
    assert (alert.max_reject_rate, alert.alert) == (0.0713, True)
    assert reports.reject_rate_alert(runs.limit(0), 20).first().alert is False


def test_profile_counts(spark):
    from shopstream.schema import QUARANTINED_EVENTS
    raw = raw_df(spark, [ev("e1", "page_view", T(2026, 7, 1), user="u1", session="s1"),
                         ev("e2", "purchase", T(2026, 7, 1), user="u2", session="s2", price=1.0,
                            quantity=1)])
    rejects = spark.createDataFrame([("x", "{}", "unknown event_type: 'refund'", T(2026, 7, 1))],
                                    QUARANTINED_EVENTS)
    p = reports.warehouse_profile(raw, rejects).first()
    assert (p.total_events, p.unique_users, p.unique_sessions, p.quarantined) == (2, 2, 2, 1)
    top = reports.top_categories(raw).collect()
    assert [(r.rank, r.product_category, r.events) for r in top] == [(1, "books", 2)]


def test_preview_lists_totals_types_and_categories(spark, workdir):
    from shopstream import analyses
    raw = raw_df(spark, [ev("e1", "page_view", T(2026, 7, 1), user="u1", session="s1"),
                         ev("e2", "purchase", T(2026, 7, 1), user="u2", session="s2", price=1.0,
                            quantity=1)])
    raw.write.parquet(f"{workdir}/raw_events.parquet")
    text = analyses.print_preview(analyses.preview_report(spark, workdir))
    assert "total_events: 2" in text and "quarantined: 0" in text
    assert "purchase: 1" in text and "books: 2" in text


def test_very_large_prices_count(spark):
    raw = raw_df(spark, [ev("a", "purchase", T(2026, 7, 1, 9), price=2e12, quantity=1),
                         ev("b", "purchase", T(2026, 7, 1, 9), price=1.0, quantity=1),
                         ev("c", "purchase", T(2026, 7, 2, 9), price=1e25, quantity=2)])
    rows = marts.daily_revenue(raw).orderBy("event_date").collect()
    assert [r.gross_revenue for r in rows] == [2e12 + 1, 2e25]
