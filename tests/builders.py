"""Small inputs for the tests. All events, shoppers and products are made up here."""

from __future__ import annotations

import json

from shopstream.schema import LANDING_FILES, LANDING_LINES, PRODUCTS, RAW_EVENTS


def event(event_id="e1", event_type="page_view", **fields) -> dict:
    """A landed event; what isn't given follows from the id."""
    row = {"event_id": event_id, "event_type": event_type, "user_id": f"shopper-{event_id}",
           "session_id": f"visit-{event_id}", "product_id": "lamp",
           "product_category": "home_and_kitchen", "timestamp": "2026-06-15T18:40:12Z"}
    return row | fields


def purchase(event_id="e2", price=3.25, quantity=4, **fields) -> dict:
    return event(event_id, "purchase", price=price, quantity=quantity, **fields)


def as_line(obj) -> str:
    return obj if isinstance(obj, str) else json.dumps(obj)


def lines_df(spark, batches: dict[str, list]):
    """Landing lines for ``{batch_id: [event dict or raw text, ...]}``."""
    rows = []
    for batch_id, items in batches.items():
        for i, item in enumerate(items, start=1):
            rows.append((batch_id, f"events_{batch_id}.jsonl", i, as_line(item)))
    return spark.createDataFrame(rows, LANDING_LINES)


def files_df(spark, batches: dict[str, int], landed=None):
    """Landing listing: ``{batch_id: size_bytes}`` in delivery order."""
    import datetime as dt
    base = landed or dt.datetime(2026, 8, 1)
    rows = [(f"events_{b}.jsonl", b, size, base + dt.timedelta(minutes=i))
            for i, (b, size) in enumerate(batches.items())]
    return spark.createDataFrame(rows, LANDING_FILES)


def raw_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_EVENTS)


def products_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, PRODUCTS)
