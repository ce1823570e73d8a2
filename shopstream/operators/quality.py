"""Data-quality checks: each returns its violations as rows.

The gate runs the warehouse's 31 declared checks and reports one row per
check with its failure count. Checks of the same table are fused into one
aggregate per table (every NULL count of a table in one scan), so the gate
reads each table a bounded number of times, whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.joins import small_side
from shopstream.schema import CART_EVENT_TYPES, EVENT_TYPES, PRODUCT_CATEGORIES

# Columns declared not null, per table, in report order.
NOT_NULL = (
    ("raw_events", ("event_id", "event_type", "user_id", "session_id", "product_id")),
    ("quarantined_events", ("error", "quarantined_at")),
    ("pipeline_runs", ("batch_id", "events_read", "ingested_at")),
    ("products", ("product_id", "product_category", "price")),
    ("daily_revenue", ("event_date", "gross_revenue")),
    ("funnel_conversion", ("session_date", "total_sessions", "sessions_with_page_view")),
    ("product_daily", ("event_date", "product_id", "gross_revenue")),
)

# Columns declared unique.
UNIQUE = (
    ("raw_events", "event_id"),
    ("products", "product_id"),
    ("daily_revenue", "event_date"),
    ("funnel_conversion", "session_date"),
)

# Columns restricted to a list of values.
ACCEPTED = (
    ("raw_events", "event_type", EVENT_TYPES),
    ("products", "product_category", PRODUCT_CATEGORIES),
)


class QualityGateFailed(RuntimeError):
    """Raised by a job when the gate finds violations; carries the report."""

    def __init__(self, report: DataFrame, failing: list[tuple]):
        self.report = report
        self.failing = failing
        super().__init__(f"{len(failing)} data-quality checks failed: {failing[:5]}")


def _as_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def null_counts(table_name: str, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, null_rows) for ``columns``, in one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared not-null column (zeros included)."""
    parts = [null_counts(t, tables[t], cols) for t, cols in NOT_NULL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("null_rows").cast("long"))


def repeated_values(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, as text."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    _as_text(column).alias("value"), "occurrences"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [repeated_values(t, tables[t], c) for t, c in UNIQUE]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unexpected_values(table_name: str, df: DataFrame, column: str,
                      allowed: tuple[str, ...]) -> DataFrame:
    """Non-null values of ``column`` outside ``allowed`` (exact), with row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).alias("value"), "rows"))


def check_accepted_values(raw_events: DataFrame, products: DataFrame) -> DataFrame:
    tables = {"raw_events": raw_events, "products": products}
    parts = [unexpected_values(t, tables[t], c, vals) for t, c, vals in ACCEPTED]
    return parts[0].unionByName(parts[1])


def check_relationship(raw_events: DataFrame, products: DataFrame) -> DataFrame:
    """Events whose non-null product id is not in the catalog."""
    catalog_ids = small_side(products.select("product_id").where(
        F.col("product_id").isNotNull()).distinct())
    return (raw_events.where(F.col("product_id").isNotNull())
            .select("event_id", "product_id", "event_type")
            .join(catalog_ids, "product_id", "left_anti")
            .select("event_id", "product_id", "event_type"))


def check_cart_amounts(raw_events: DataFrame) -> DataFrame:
    """Cart and purchase events with missing or impossible amounts."""
    bad = (F.col("price").isNull() | F.col("quantity").isNull()
           | (F.col("price") < 0) | (F.col("quantity") <= 0))
    return (raw_events.where(F.col("event_type").isin(*CART_EVENT_TYPES) & bad)
            .select("event_id", "event_type", "price", "quantity"))


def check_category_match(raw_events: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose events carry another category than the catalog's."""
    catalog = products.select("product_id",
                              F.col("product_category").alias("catalog_category"))
    pairs = raw_events.select("product_id", F.col("product_category").alias("event_category")) \
        .join(small_side(catalog), "product_id", "inner")
    return (pairs.where(~F.col("event_category").eqNullSafe(F.col("catalog_category")))
            .groupBy("product_id", "event_category", "catalog_category")
            .agg(F.count(F.lit(1)).alias("event_count")))


def check_grain(product_daily: DataFrame) -> DataFrame:
    """(date, product) pairs with more than one row in the product mart."""
    return (product_daily.groupBy("event_date", "product_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def dimension_drift(source: DataFrame, published: DataFrame) -> DataFrame:
    """Whole rows found on only one side, as multisets (nulls equal nulls).

    Both sides are tagged and grouped once on the full row; grouping treats
    NULLs as equal, so no null-safe join is needed.
    """
    cols = ["product_id", "product_category", "price"]
    tagged = (source.select(*cols, F.lit(1).alias("_src"), F.lit(0).alias("_pub"))
              .unionByName(published.select(*cols, F.lit(0).alias("_src"),
                                            F.lit(1).alias("_pub"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_src").alias("_s"), F.sum("_pub").alias("_p"))
    diff = counts.where(F.col("_s") != F.col("_p"))
    return diff.select(
        F.when(F.col("_s") > F.col("_p"), "source_only").otherwise("published_only").alias("side"),
        *cols, F.abs(F.col("_s") - F.col("_p")).cast("long").alias("copies"))


def _count_row(check: str, table: str, column: str | None, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"), "failures")


def _rows(agg: DataFrame, items: list[tuple[str, str, str | None, str]]) -> DataFrame:
    """Unpivot a one-row aggregate into (check_name, table_name, column_name,
    failures) rows; ``items`` names the aggregate column of each check."""
    def lit(v):
        return "CAST(NULL AS STRING)" if v is None else f"'{v}'"
    pairs = ", ".join(f"{lit(c)}, {lit(t)}, {lit(col)}, CAST(`{a}` AS BIGINT)"
                      for c, t, col, a in items)
    return agg.select(F.expr(
        f"stack({len(items)}, {pairs}) as (check_name, table_name, column_name, failures)"))


def raw_event_checks(raw: DataFrame, products: DataFrame) -> DataFrame:
    """The event-table checks in two passes over ``raw_events``.

    One aggregate gives the NULL counts, the number of unexpected event types
    and the cart-amount violations; one broadcast join with the catalog gives
    the unknown-product rows and the mismatching category groups. The same
    figures as ``check_not_null``, ``check_accepted_values``,
    ``check_cart_amounts``, ``check_relationship`` and ``check_category_match``.
    """
    null_cols = dict(NOT_NULL)["raw_events"]
    bad_cart = (F.col("event_type").isin(*CART_EVENT_TYPES)
                & (F.col("price").isNull() | F.col("quantity").isNull()
                   | (F.col("price") < 0) | (F.col("quantity") <= 0)))
    bad_type = F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES)
    scan = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in null_cols],
        F.count_distinct(F.when(bad_type, F.col("event_type"))).alias("accepted"),
        F.count_if(bad_cart).alias("cart"))
    catalog = small_side(products.select(
        "product_id", F.col("product_category").alias("_catalog_category"),
        F.lit(True).alias("_listed")))
    joined = raw.select("product_id", "product_category").join(catalog, "product_id", "left")
    mismatch = F.col("_listed") & ~F.col("product_category").eqNullSafe(F.col("_catalog_category"))
    pairs = joined.agg(
        F.count_if(F.col("product_id").isNotNull() & F.col("_listed").isNull()).alias("relationship"),
        F.count_distinct(F.when(mismatch, F.struct("product_id", "product_category",
                                                   "_catalog_category"))).alias("category"))
    return _rows(scan, [("not_null", "raw_events", c, f"null_{c}") for c in null_cols]
                 + [("accepted_values", "raw_events", "event_type", "accepted"),
                    ("cart_amounts", "raw_events", None, "cart")]).unionByName(
        _rows(pairs, [("relationship", "raw_events", "product_id", "relationship"),
                      ("category_match", "raw_events", None, "category")]))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The 31 checks: (check_name, table_name, column_name, failures).

    ``tables`` holds raw_events, quarantined_events, pipeline_runs, products
    and the three marts. The event table, by far the largest, is read in
    three passes (see ``raw_event_checks``, plus the uniqueness check).
    """
    raw, products = tables["raw_events"], tables["products"]
    parts = [raw_event_checks(raw, products)]
    for t, cols in NOT_NULL:
        if t == "raw_events":
            continue
        parts.append(null_counts(t, tables[t], cols).select(
            F.lit("not_null").alias("check_name"), "table_name", "column_name",
            F.col("null_rows").alias("failures")))
    for t, c in UNIQUE:
        parts.append(_count_row("unique", t, c, repeated_values(t, tables[t], c)))
    parts.append(_count_row("accepted_values", "products", "product_category",
                            unexpected_values("products", products, "product_category",
                                              PRODUCT_CATEGORIES)))
    parts.append(_count_row("grain", "product_daily", None, check_grain(tables["product_daily"])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "table_name", "column_name",
                      F.col("failures").cast("long"))


def failing_checks(report: DataFrame) -> list[tuple]:
    """The (check, table, column, failures) rows with failures; at most 31."""
    return [tuple(r) for r in report.where(F.col("failures") > 0).collect()]


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateFailed`` when any check failed; else return the report."""
    failing = failing_checks(report)
    if failing:
        raise QualityGateFailed(report, failing)
    return report
