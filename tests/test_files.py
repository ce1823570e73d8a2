"""File sources and sinks: landing folders, JSON-lines batches, catalog CSV."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import event, products_df, purchase, raw_df
from pyspark.sql import functions as F

from shopstream.operators.parsing import read_landing
from shopstream.sources.catalog import export_products, read_products_csv
from shopstream.sources.jsonl import land_batch
from shopstream.sources.landing import landing_from_folder, list_landing_files


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_folder_reader_numbers_lines_exactly(spark, workdir, monkeypatch):
    root = f"{workdir}/landing"
    many = "".join(f'{{"n": {i}}}\n' for i in range(5000))
    _write(f"{root}/events_20260801T000000.jsonl", '{"a": 1}\n\n  \n{"b": 2}\n')
    _write(f"{root}/events_20260802T000000.jsonl/chunk-00000.jsonl", many)
    _write(f"{root}/events_20260802T000000.jsonl/chunk-00001.jsonl", '{"c": 3}\n')
    _write(f"{root}/events_20260803T000000.jsonl", "")
    _write(f"{root}/notes.txt", "not a batch\n")
    # Small splits force one file to be read in several byte ranges.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        land = landing_from_folder(spark, root)
        rows = land.lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert sorted(by_file["events_20260801T000000.jsonl"]) == [
        (1, '{"a": 1}'), (2, ""), (3, "  "), (4, '{"b": 2}')]
    chunk = sorted(by_file["events_20260802T000000.jsonl/chunk-00000.jsonl"])
    assert chunk == [(i + 1, f'{{"n": {i}}}') for i in range(5000)]
    files = {r.file_name: (r.batch_id, r.size_bytes) for r in land.files.collect()}
    assert files["events_20260803T000000.jsonl"] == ("20260803T000000", 0)
    assert "notes.txt" not in files and len(files) == 4


def test_missing_landing_folder_lists_nothing(spark, workdir):
    assert list_landing_files(spark, f"{workdir}/absent").count() == 0


def test_land_batch_round_trips_and_never_overwrites(spark, workdir):
    events = raw_df(spark, [
        ("e1", "purchase", "u1", "s1", "p1", "books", 19.99, 2, dt.datetime(2026, 7, 28, 1, 2, 3, 456789)),
        ("e2", "page_view", "u2", "s2", "p2", "beauty", None, None, dt.datetime(2026, 7, 28))])
    root = f"{workdir}/landing"
    landed = land_batch(events, root, "20260728T000000")
    lines = {r.event_id: r.line for r in landed.collect()}
    assert "price" not in lines["e2"] and "+00:00" in lines["e1"]
    land = landing_from_folder(spark, root)
    back = read_landing(land.lines).select("event_id", "event_type", "user_id", "session_id",
                                           "product_id", "product_category", "price",
                                           "quantity", F.col("event_at").alias("timestamp"))
    assert sorted(back.collect()) == sorted(events.collect())
    with pytest.raises(FileExistsError):
        land_batch(events, root, "20260728T000000")
    assert landing_from_folder(spark, root).lines.count() == 2


def test_export_products_is_one_repeatable_file(spark, workdir):
    catalog = products_df(spark, [("P2", "books", 10.0), ("P1", 'say "hi", ok', 242.27),
                                  ("P1", "apparel", None), ("P0", None, 0.5)])
    first = export_products(catalog, f"{workdir}/a.csv")
    lines = [r.line for r in first.orderBy("line_no").collect()]
    assert lines == ["product_id,product_category,price", "P0,,0.5", "P1,apparel,",
                     'P1,"say ""hi"", ok",242.27', "P2,books,10.0"]
    export_products(catalog.repartition(3), f"{workdir}/b.csv")
    with open(f"{workdir}/a.csv", "rb") as a, open(f"{workdir}/b.csv", "rb") as b:
        data = a.read()
        assert data == b.read() and data.endswith(b"\n") and b"\r" not in data
    back = read_products_csv(spark, f"{workdir}/a.csv")
    assert sorted(back.collect(), key=str) == sorted(catalog.collect(), key=str)


def test_landed_purchase_round_trip_keeps_amounts(spark, workdir):
    root = f"{workdir}/landing"
    ev = purchase("e9", price=0.1, quantity=3)
    _write(f"{root}/events_20260801T000000.jsonl", __import__("json").dumps(ev) + "\n" +
           __import__("json").dumps(event("e8")) + "\n")
    row = read_landing(landing_from_folder(spark, root).lines).where("event_id = 'e9'").first()
    assert (row.price, row.quantity) == (0.1, 3)


def test_catalog_export_keeps_text_and_plain_prices(spark, workdir):
    catalog = products_df(spark, [("#1", " books ", 1e7), ("", None, 0.0001), ("a\"b", "x,y", None)])
    lines = [r.line for r in export_products(catalog, f"{workdir}/catalog.csv").orderBy("line_no").collect()]
    assert lines == ["product_id,product_category,price", ",,0.0001", "#1, books ,10000000.0",
                     '"a""b","x,y",']
