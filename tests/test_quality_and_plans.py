"""Checks find planted faults; plans keep the shapes the engine relies on."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from builders import lines_df, products_df, purchase, raw_df

from shopstream.operators import marts, quality
from shopstream.operators.dedup import first_wins
from shopstream.operators.validation import checked_lines
from shopstream.plans.build import quality_gate

T = dt.datetime(2026, 7, 28, 10)


def faulty(spark):
    """Events with one planted fault per check; made up for the test."""
    raw = raw_df(spark, [
        ("e1", "purchase", "u1", "s1", "p1", "books", 5.0, 1, T),
        ("e1", "purchase", None, "s1", "p1", "books", 5.0, 1, T),          # repeat, null user
        ("e2", "refund", "u1", "s1", "p1", "books", None, None, T),         # unknown type
        ("e3", "page_view", "u1", "s1", "p404", "books", None, None, T),   # unknown product
        ("e4", "add_to_cart", "u1", "s1", "p1", "books", -1.0, 0, T),      # bad amounts
        ("e5", "page_view", "u1", "s1", "p2", None, -1.0, None, T),        # category differs
    ])
    products = products_df(spark, [("p1", "books", 5.0), ("p2", "beauty", 2.0),
                                   ("p2", "Books", 2.0)])
    return raw, products


def test_each_check_finds_its_fault(spark):
    raw, products = faulty(spark)
    assert [r.event_id for r in quality.check_relationship(raw, products).collect()] == ["e3"]
    assert [r.event_id for r in quality.check_cart_amounts(raw).collect()] == ["e4"]
    values = {(r.table_name, r.value): r.rows
              for r in quality.check_accepted_values(raw, products).collect()}
    assert values == {("raw_events", "refund"): 1, ("products", "Books"): 1}
    pairs = {(r.event_category, r.catalog_category): r.event_count
             for r in quality.check_category_match(raw, products).collect()}
    assert pairs == {(None, "beauty"): 1, (None, "Books"): 1}
    grain = quality.check_grain(marts.product_daily(raw, products)).collect()
    assert grain == []


def test_dimension_drift_matches_copies(spark):
    source = products_df(spark, [("p1", "books", 1.0), ("p1", "books", 1.0), ("p2", None, None)])
    published = products_df(spark, [("p1", "books", 1.0), ("p2", None, None), ("p3", "x", 2.0)])
    rows = sorted(tuple(r) for r in quality.dimension_drift(source, published).collect())
    assert rows == [("published_only", "p3", "x", 2.0, 1), ("source_only", "p1", "books", 1.0, 1)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark):
    lines = lines_df(spark, {"b1": [purchase("e1"), purchase("e1")]})
    plan = plan_text(first_wins(checked_lines(lines).where("error is null")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_min" in plan
