"""DuckDB SQL stating what the analyses return, used to test them.

Each ``<name>.sql`` file computes the result of the query of that name over
tables registered under their warehouse names. Landing queries share the
classified-lines CTE of ``landing_checked.sql``; mart reads share the marts
of ``marts_base.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

LANDING = ("read_landing", "validate_lines", "dedup_first_wins", "new_events", "replay_totals",
           "reject_reason_counts", "late_arrivals", "conflicting_copies",
           "landing_warehouse_diff")
MART_READS = ("session_flags",
              "revenue_window", "funnel_window", "funnel_totals", "product_rollup",
              "top_products", "headline_kpis", "check_not_null", "check_unique", "check_grain",
              "revenue_gap", "mart_freshness_volume")
PLAIN = ("run_reject_rates", "recent_runs", "reject_rate_alert", "warehouse_profile",
         "events_by_type", "top_categories", "list_batches", "batch_audit_status",
         "quarantine_by_reason", "sessions_crossing_midnight", "approx_daily_buyers",
         "approx_warehouse_profile", "check_accepted_values", "check_relationship",
         "check_cart_amounts", "check_category_match", "dimension_drift",
         "stg_events", "stg_quarantined_events", "purchases", "enrich_category",
         "session_length_distribution", "shopper_retention", "shopper_category_affinity",
         "product_category_drift", "daily_load_lag")
# Quarantined texts take the place of the landed lines.
QUARANTINE = """texts AS (
    SELECT raw_event, count(*) AS rejects, min(quarantined_at) AS since
    FROM (SELECT * FROM quarantined_events UNION ALL BY NAME SELECT * FROM quarantine_archive)
    GROUP BY raw_event
), landing_lines AS (
    SELECT '' AS batch_id, '' AS file_name, 1 AS line_no, raw_event AS line FROM texts
)"""


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines)


def _with(ctes: str, body: str) -> str:
    """Prefix ``body`` with CTEs, merging with a WITH clause it already has."""
    head = body.lstrip()
    if head[:4].upper() == "WITH":
        return f"WITH {ctes},\n{head[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def statement(name: str) -> str:
    """The complete SQL statement for query ``name``."""
    if name in LANDING:
        return _with(f"checked AS (\n{_body('landing_checked')}\n)", _body(name))
    if name in MART_READS:
        return _with(_body("marts_base"), _body(name))
    if name == "quarantine_replay":
        return _with(f"{QUARANTINE}, checked AS (\n{_body('landing_checked')}\n)", _body(name))
    return _body(name)


def statements() -> dict[str, str]:
    return {n: statement(n) for n in LANDING + MART_READS + PLAIN + ("quarantine_replay",)}
