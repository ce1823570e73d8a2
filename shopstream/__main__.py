"""Command line: run a load, rebuild, check or report against a warehouse.

    python -m shopstream ingest   --warehouse W --landing L --batch 20250701T000000
    python -m shopstream replay   --warehouse W --landing L [--since 20250620]
    python -m shopstream rebuild  --warehouse W --landing L --catalog products.csv
    python -m shopstream daily    --warehouse W --landing L [--batch ID]
    python -m shopstream catch-up --warehouse W --landing L         # batches never loaded
    python -m shopstream reload-quarantine --warehouse W
    python -m shopstream build    --warehouse W [--catalog products.csv]
    python -m shopstream gate     --warehouse W
    python -m shopstream stream   --warehouse W --landing L --checkpoint C  # whatever lands
    python -m shopstream compact  --warehouse W                     # merge small files
    python -m shopstream index    --warehouse W                     # index loaded ids
    python -m shopstream withdraw --warehouse W --landing L --batch ID
    python -m shopstream repair   --warehouse W --landing L         # put back lost rows
    python -m shopstream preview  --warehouse W
    python -m shopstream report   --warehouse W top_products --days 14 --limit 10

``--landing`` is a folder of ``events_<batch_id>.jsonl`` batches. Jobs that
run the quality gate exit with status 1 when a check fails, after the marts
are written and the report is printed.
"""

from __future__ import annotations

import argparse
import sys
from datetime import timedelta

from shopstream import analyses
from shopstream.operators.quality import QualityGateFailed
from shopstream.plans import build, ingest, maintenance
from shopstream.session import build_session
from shopstream.sources import id_index
from shopstream.sources.catalog import read_products_csv
from shopstream.sources.landing import landing_from_folder
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming import ingest_stream


# Reports are printed whole.
ALL_ROWS = 1_000_000_000


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shopstream", description=__doc__.split("\n")[0])
    p.add_argument("command", choices=["ingest", "replay", "rebuild", "daily", "catch-up",
                                       "reload-quarantine", "build", "gate",
                                       "stream", "compact", "index", "withdraw", "repair",
                                       "preview", "report"])
    p.add_argument("analysis", nargs="?", help="analysis name for the report command")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--landing")
    p.add_argument("--catalog", help="product catalog CSV to publish")
    p.add_argument("--batch")
    p.add_argument("--since")
    p.add_argument("--checkpoint", help="stream checkpoint folder (stream)")
    p.add_argument("--days", type=int)
    p.add_argument("--limit", type=int)
    p.add_argument("--lock-expiry-hours", type=float,
                   help="take over a writer lock older than this, left by a killed job")
    p.add_argument("--master")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_intermixed_args(argv)
    spark = build_session(args.master)
    expiry = args.lock_expiry_hours
    wh = Warehouse(spark, args.warehouse,
                   lock_expiry=None if expiry is None else timedelta(hours=expiry))
    catalog = read_products_csv(spark, args.catalog) if args.catalog else None

    def landing():
        if not args.landing:
            raise SystemExit("--landing is required for this command")
        return landing_from_folder(spark, args.landing)

    try:
        if args.command == "ingest":
            land = landing()
            out = ingest.audited_ingest(wh, land, args.batch or build.latest_batch(land))
        elif args.command == "replay":
            out = ingest.replay_landing(wh, landing(), args.since)
        elif args.command == "rebuild":
            if catalog is None:
                raise SystemExit("--catalog is required to rebuild")
            out = build.rebuild_from_landing(wh, landing(), catalog, args.since)
        elif args.command == "daily":
            out = build.run_daily_load(wh, landing(), args.batch, catalog)
        elif args.command == "catch-up":
            out = build.catch_up_load(wh, landing(), catalog)
        elif args.command == "reload-quarantine":
            out = build.reload_quarantine(wh, catalog)
        elif args.command == "build":
            out = build.build_marts(wh, catalog)
        elif args.command == "gate":
            out = build.quality_gate(wh, catalog)
        elif args.command == "stream":
            if not (args.landing and args.checkpoint):
                raise SystemExit("stream needs --landing and --checkpoint")
            out = ingest_stream.load_landing_folder(wh, args.landing, args.checkpoint, catalog)
        elif args.command == "compact":
            out = maintenance.compact_warehouse(wh)
        elif args.command == "index":
            print(f"event ids indexed in {id_index.build_id_index(wh)} buckets")
            return 0
        elif args.command == "withdraw":
            if not args.batch:
                raise SystemExit("--batch is required to withdraw one")
            out = maintenance.withdraw_batch(wh, landing(), args.batch, catalog)
        elif args.command == "repair":
            out = maintenance.repair_warehouse(wh, landing(), catalog)
        elif args.command == "preview":
            print(analyses.print_preview(analyses.preview_report(spark, wh.root)))
            return 0
        else:
            if not args.analysis or not hasattr(analyses, args.analysis):
                raise SystemExit(f"unknown analysis {args.analysis!r}")
            params = {k: v for k, v in (("days", args.days), ("limit", args.limit),
                                        ("since", args.since)) if v is not None}
            out = getattr(analyses, args.analysis)(spark, wh.root, **params)
        out.show(ALL_ROWS, truncate=False)
        return 0
    except QualityGateFailed as failed:
        failed.report.show(ALL_ROWS, truncate=False)
        print(failed, file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
