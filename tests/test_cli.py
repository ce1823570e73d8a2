"""The command line runs a load, a rebuild of the marts, the gate and a report."""

from __future__ import annotations

import json
import os

from builders import event as any_event
from builders import purchase as any_purchase

from shopstream.__main__ import main

CATALOGED = {"product_id": "P1", "product_category": "books"}


def event(*args, **fields):
    return any_event(*args, **CATALOGED | fields)


def purchase(*args, **fields):
    return any_purchase(*args, **CATALOGED | fields)



def test_ingest_build_gate_and_report(spark, workdir, capsys):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "events_20260728T000000.jsonl"), "w") as f:
        for item in (purchase("e1", product_id="P1", price=5.5, quantity=2), event("e2", product_id="P1"),
                     event("e3", event_type="refund", product_id="P1")):
            f.write(json.dumps(item) + "\n")
    catalog = os.path.join(workdir, "products.csv")
    with open(catalog, "w") as f:
        f.write("product_id,product_category,price\nP1,books,5.5\n")
    wh = os.path.join(workdir, "wh")
    assert main(["ingest", "--warehouse", wh, "--landing", landing]) == 0
    assert main(["build", "--warehouse", wh, "--catalog", catalog]) == 0
    assert main(["gate", "--warehouse", wh]) == 0
    assert main(["report", "--warehouse", wh, "top_products", "--days", "7"]) == 0
    out = capsys.readouterr().out
    assert "|1   |P1        |books" in out
    assert main(["ingest", "--warehouse", wh, "--landing", landing]) == 0
    assert "|3          |0            |2         |1       |" in capsys.readouterr().out


def test_daily_and_rebuild_exit_codes(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for batch, items in (("20260727T000000", [purchase("e1", product_id="P1")]),
                         ("20260728T000000", [event("e2", product_id="P404")])):
        with open(os.path.join(landing, f"events_{batch}.jsonl"), "w") as f:
            f.write("".join(json.dumps(i) + "\n" for i in items))
    catalog = os.path.join(workdir, "products.csv")
    with open(catalog, "w") as f:
        f.write("product_id,product_category,price\nP1,books,19.99\n")
    # The newest batch names a product the catalog lacks, so the gate fails.
    assert main(["daily", "--warehouse", os.path.join(workdir, "a"), "--landing", landing,
                 "--catalog", catalog]) == 1
    assert main(["rebuild", "--warehouse", os.path.join(workdir, "b"), "--landing", landing,
                 "--catalog", catalog, "--since", "20260727T000000"]) == 1
    assert main(["replay", "--warehouse", os.path.join(workdir, "c"), "--landing", landing,
                 "--since", "20260727T999999"]) == 0
