"""Validation rules for landed events.

Rules apply in order and only the first failure is reported, as an error
message in the warehouse's wording. The whole rule chain is one CASE
expression over the parsed fields, evaluated in the same stage as the parse.

Order of the rules:

1. the line is not one JSON object: ``malformed JSON``
2. a required key is absent (a JSON null counts as present):
   ``event <id> missing fields: ['a', 'b']``
3. the type is not exactly one of the three: ``unknown event_type: 'x'``
4. a cart event lacks the price or quantity key:
   ``event <id> is <type> but missing price/quantity``
5. price present but not a number: ``invalid price``;
   cart price below zero: ``event <id> has negative price``
6. quantity present but not an integer: ``invalid quantity``;
   cart quantity not positive: ``event <id> has non-positive quantity``
7. ``null event_id``
8. unparsable event time: ``invalid timestamp``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.parsing import POSITION, TYPED_FIELDS, typed_lines
from shopstream.schema import CART_EVENT_TYPES, EVENT_TYPES, REQUIRED_FIELDS


def python_repr(text: Column) -> Column:
    """Render a string the way Python's repr() does for printable text.

    Single quotes unless the text holds a single quote and no double quote;
    backslash, tab, newline and carriage return are escaped, and other ASCII
    control characters are shown as ``\\xNN``.
    """
    escaped = F.regexp_replace(text, r"\\", r"\\\\")
    for char, code in (("\t", "t"), ("\n", "n"), ("\r", "r")):
        escaped = F.regexp_replace(escaped, char, "\\\\" + code)
    for code in [*range(0x00, 0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0x7F]:
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(f"\\x{code:02x}"))
    use_double = F.instr(text, "'") > 0
    use_double = use_double & (F.instr(text, '"') == 0)
    single = F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(use_double, double).otherwise(single)


def _value_text(key: str, quoted: bool) -> Column:
    """Text of a present key's value as the error messages show it."""
    raw = F.col(f"_raw_{key}")
    t = F.col(f"_type_{key}")
    s = F.try_variant_get(raw, "$", "string")
    shown = python_repr(s) if quoted else s
    return (F.when(t == "VOID", F.lit("None"))
            .when(t == "STRING", shown)
            .otherwise(F.to_json(raw)))


def _present(key: str) -> Column:
    return F.col(f"_raw_{key}").isNotNull()


def _rules() -> list[tuple[Column, str, Column]]:
    """The rules in order: when a line fails, the rule's name, and the message."""
    event_id_text = F.when(_present("event_id"), _value_text("event_id", quoted=False)) \
        .otherwise(F.lit("<unknown>"))
    missing = F.array_compact(F.array(*[
        F.when(~_present(k), F.lit(k)) for k in REQUIRED_FIELDS]))
    missing_msg = F.concat(
        F.lit("event "), event_id_text, F.lit(" missing fields: ['"),
        F.array_join(missing, "', '"), F.lit("']"))

    event_type = F.col("event_type")
    known_type = event_type.isin(*EVENT_TYPES) & event_type.isNotNull()
    is_cart = event_type.isin(*CART_EVENT_TYPES) & event_type.isNotNull()
    type_msg = F.concat(F.lit("unknown event_type: "), _value_text("event_type", quoted=True))
    amounts_msg = F.concat(F.lit("event "), event_id_text, F.lit(" is "), event_type,
                           F.lit(" but missing price/quantity"))

    def has(what: str) -> Column:
        return F.concat(F.lit("event "), event_id_text, F.lit(f" has {what}"))

    return [
        (~F.col("_is_object"), "malformed JSON", F.lit("malformed JSON")),
        (F.size(missing) > 0, "missing fields", missing_msg),
        (~known_type, "unknown event_type", type_msg),
        (is_cart & (~_present("price") | ~_present("quantity")), "missing price/quantity",
         amounts_msg),
        (_present("price") & F.col("price").isNull(), "invalid price", F.lit("invalid price")),
        (is_cart & (F.col("price") < 0), "negative price", has("negative price")),
        (_present("quantity") & F.col("quantity").isNull(), "invalid quantity",
         F.lit("invalid quantity")),
        (is_cart & (F.col("quantity") <= 0), "non-positive quantity",
         has("non-positive quantity")),
        (F.col("event_id").isNull(), "null event_id", F.lit("null event_id")),
        (F.col("event_at").isNull(), "invalid timestamp", F.lit("invalid timestamp")),
    ]


def error_expr() -> Column:
    """The first failing rule's message, NULL for a valid line."""
    return F.coalesce(*[F.when(fails, message) for fails, _, message in _rules()])


def reason_expr() -> Column:
    """The first failing rule's name, whatever ids the line holds; NULL for a valid line."""
    return F.coalesce(*[F.when(fails, F.lit(name)) for fails, name, _ in _rules()])


def checked_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed lines plus ``error`` (NULL when valid); keeps the raw line text
    and any ``keep`` columns of the input."""
    typed = typed_lines(lines, keep)
    return typed.select(*POSITION, *keep, "line", *TYPED_FIELDS,
                        error_expr().alias("error"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Classify every non-blank landed line: its id and first failed rule."""
    return checked_lines(lines).select("file_name", "line_no", "batch_id", "event_id", "error")


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Every non-blank landed line's batch and the rule it fails (NULL if valid)."""
    return typed_lines(lines).select("batch_id", reason_expr().alias("reason"))
