"""Each validation rule, its wording, and the order in which rules apply."""

from __future__ import annotations

import datetime as dt

from builders import as_line, event, lines_df, purchase
from pyspark.sql import functions as F

from shopstream.functions.timestamps import iso_utc_timestamp
from shopstream.operators.parsing import read_landing
from shopstream.operators.validation import checked_lines, validate_lines


def errors(spark, items):
    df = validate_lines(lines_df(spark, {"b1": items}))
    return [r.error for r in df.orderBy("line_no").collect()]


def test_valid_view_and_purchase(spark):
    assert errors(spark, [event(), purchase()]) == [None, None]


def test_messages_of_one_mixed_batch(spark):
    # A made-up batch in which every second line breaks a rule.
    no_amounts = event("c3", "add_to_cart", quantity=1)
    anonymous = event("c5")
    del anonymous["product_id"], anonymous["timestamp"]
    batch = [event("c0"), event("c1", "wishlist"), purchase("c2"), no_amounts, event("c4"), anonymous,
             event("c6", "add_to_cart", price=0.01, quantity=1),
             event("c7", "add_to_cart", price=-0.01, quantity=1),
             purchase("c8", quantity=500), purchase("c9", quantity=-2)]
    assert errors(spark, batch) == [
        None, "unknown event_type: 'wishlist'",
        None, "event c3 is add_to_cart but missing price/quantity",
        None, "event c5 missing fields: ['product_id', 'timestamp']",
        None, "event c7 has negative price",
        None, "event c9 has non-positive quantity"]


def test_a_line_holds_exactly_one_object(spark):
    # Made-up lines: a second value, stray text or a stray bracket after a valid event.
    good = as_line(event(ctx={"screen": [1, 2]}, note="a } b"))
    bad = [good + good, good + " junk }", good + "]}", good + "}", good + "," + good]
    assert errors(spark, [good, *bad]) == [None] + ["malformed JSON"] * 5


def test_missing_fields_listed_in_order_with_unknown_id(spark):
    item = {"event_type": "page_view", "timestamp": "2026-07-28T00:00:00Z", "user_id": "u"}
    assert errors(spark, [item]) == [
        "event <unknown> missing fields: ['event_id', 'session_id', 'product_id', "
        "'product_category']"]


def test_json_null_counts_as_present(spark):
    # A null user id passes validation and is caught by the not-null check later.
    assert errors(spark, [event(user_id=None)]) == [None]
    assert errors(spark, [event(event_type=None)]) == ["unknown event_type: None"]


def test_only_first_failure_is_reported(spark):
    item = event(event_type="refund")
    del item["session_id"]
    assert errors(spark, [item]) == ["event e1 missing fields: ['session_id']"]


def test_amount_rules_only_apply_to_cart_events(spark):
    # A free purchase and a page view carrying a negative price both load.
    assert errors(spark, [purchase(price=0.0), event(price=-1.0)]) == [None, None]


def test_type_is_exact_and_shown_like_python(spark):
    got = errors(spark, [event(event_type="Purchase"), event(event_type=" add_to_cart"),
                         event(event_type="purchase\t"), event(event_type="it's")])
    assert got == ["unknown event_type: 'Purchase'", "unknown event_type: ' add_to_cart'",
                   "unknown event_type: 'purchase\\t'", "unknown event_type: \"it's\""]


def test_new_rules_quarantine_instead_of_aborting(spark):
    got = errors(spark, [
        '{"event_id": "e9", "event_type": "page_vi',          # truncated line
        purchase(price="5"),
        purchase(quantity=1.5),
        event(event_id=None),
        event(timestamp="now"),
        event(timestamp="2025-06-31T00:00:00+00:00"),
        event(timestamp=""),
        '{"event_id": "e1"} trailing text',
        '{"event_id": "e1", "event_id": "e2"}',
        '[1, 2]',
        event(),
    ])
    assert got == ["malformed JSON", "invalid price", "invalid quantity", "null event_id",
                   "invalid timestamp", "invalid timestamp", "invalid timestamp",
                   "malformed JSON", "malformed JSON", "malformed JSON", None]


def test_blank_lines_are_not_read(spark):
    df = validate_lines(lines_df(spark, {"b1": ["", "   ", "\t", " \t ", event()]}))
    assert [r.line_no for r in df.collect()] == [5]


def test_typed_fields_and_time_zones(spark):
    items = [purchase(timestamp="2026-07-28T23:30:00-05:00", price=5, quantity=3),
             event(timestamp="2026-07-28T10:00:00Z", price="5.00"),
             event(timestamp="2026-07-28T10:00:00.123456"),
             {"event_id": 7, "event_type": "page_view", "user_id": ["x"], "quantity": 2.0}]
    rows = read_landing(lines_df(spark, {"b1": items})).orderBy("line_no").collect()
    assert rows[0].event_at == dt.datetime(2026, 7, 29, 4, 30)
    assert (rows[0].price, rows[0].quantity) == (5.0, 3)
    assert rows[1].event_at == dt.datetime(2026, 7, 28, 10, 0) and rows[1].price is None
    assert rows[2].event_at == dt.datetime(2026, 7, 28, 10, 0, 0, 123456)
    assert rows[3].event_id is None and rows[3].user_id is None and rows[3].quantity is None


def test_strings_are_kept_exactly(spark):
    item = event(product_category=" Küche ", user_id="Ué")
    row = read_landing(lines_df(spark, {"b1": [item]})).first()
    assert row.product_category == " Küche " and row.user_id == "Ué"


def test_control_characters_are_shown_like_python(spark):
    odd = "pur\x01chase\x7f"
    assert errors(spark, [event(event_type=odd)]) == [f"unknown event_type: {odd!r}"]


def test_times_are_utc_in_a_session_whose_zone_has_summer_time(spark):
    texts = ["2025-10-26T00:30:00Z", "2025-10-26T01:30:00Z", "2025-10-26T03:30:00.25+02:00",
             "2025-03-30T02:30", "2025-03-30T02:30:00-03:30", "2025-03-30T02:30:00+19:00", "2025-02-30T02:30:00Z"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = spark.createDataFrame([(t,) for t in texts], "t string").select(
            iso_utc_timestamp(F.col("t")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in found] == [
        "2025-10-26 00:30:00", "2025-10-26 01:30:00", "2025-10-26 01:30:00.25", "2025-03-30 02:30:00",
        "2025-03-30 06:00:00", None, None]


def test_fields_are_read_below_the_explodes_where_they_are_shared(spark):
    lines = spark.createDataFrame([("b", "f", 1, "{}")], "batch_id string, file_name string, line_no long, line string")
    plan = checked_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    explodes = [node for node in plan.splitlines() if "Generate explode" in node]
    assert len(explodes) == 4 and not [node for node in explodes if "variant_get" in node]


def test_brackets_inside_and_after_an_object(spark):
    # Made-up lines: only the last three hold more than one object.
    one = ['{}', '{"a": "}"}', '{"a": {"b": [1]}}', ' {"a": 1} ', '{"a": "é}]{"}']
    more = ['{"a": 1}}', '{"a": 1} {"b": 2}', '{"a": 1}]']
    lines = spark.createDataFrame([("b", "f", i, line) for i, line in enumerate(one + more)],
                                  "batch_id string, file_name string, line_no long, line string")
    errors = [r.error for r in checked_lines(lines).orderBy("line_no").collect()]
    assert [e == "malformed JSON" for e in errors] == [False] * len(one) + [True] * len(more)
