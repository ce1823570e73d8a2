"""Catching up on missed batches, reloading rejects, replacing marts, and taking over locks."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from builders import event, products_df, purchase

from shopstream.plans.build import catch_up_load, reload_quarantine
from shopstream.plans.ingest import audited_ingest
from shopstream.sources.landing import landing_from_folder

DAY = dt.date(2026, 6, 15)


def catalog(spark):
    return products_df(spark, [("lamp", "home_and_kitchen", 3.25)])


def test_one_batch_reads_only_its_own_files(spark, workdir):
    for batch in ("20260616", "20260617"):
        with open(f"{workdir}/events_{batch}.jsonl", "w") as landed:
            landed.write(json.dumps(event(batch)) + "\n")
    land = landing_from_folder(spark, workdir)
    names = [os.path.basename(f) for f in land.only("20260617").lines.inputFiles()]
    assert names == ["events_20260617.jsonl"]
    assert [r.batch_id for r in land.since("20260617").files.collect()] == ["20260617"]
    assert land.among(land.files.limit(0)).lines.isEmpty()
