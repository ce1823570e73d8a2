"""Parsing landed JSON lines into typed event fields.

Every landed line is parsed once into a VARIANT with ``try_parse_json``; the
typed fields and the facts validation needs (is a key present, is it a JSON
null, is it a number) are read from that variant by JVM-side expressions, so
the whole step stays inside whole-stage code generation with no Python.

A key that is absent reads as SQL NULL from the variant, while a key holding
JSON null reads as a variant null: the two stay distinct, which the
"missing fields" rule needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timestamps import iso_utc_timestamp
from shopstream.schema import STRING_FIELDS

POSITION = ("batch_id", "file_name", "line_no")
TYPED_FIELDS = STRING_FIELDS + ("price", "quantity", "event_at")

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


# What one task reads of a table by default.
SPLIT_BYTES = 128 << 20


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Deal a small ``df`` over all cores, since parsing costs more than moving it.

    Rows dealt ``by`` columns that tell them apart need no sorting first.

    A table stored as one row group would otherwise be parsed by a single task.
    An input of at least one full read split for each core is left where it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(cores, *by) if size < SPLIT_BYTES * cores else df


def nonblank(lines: DataFrame) -> DataFrame:
    """Lines holding at least one non-white-space character."""
    return lines.where(F.col("line").rlike(r"\S"))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-blank lines with their JSON parsed once into ``_v``.

    Keeps the position columns, any ``keep`` columns, the raw ``line`` and a
    flag ``_is_object`` telling whether the line is exactly one JSON object.
    The parser ignores what follows the first value. So a line with text after
    a closing bracket must also parse as the only item of an array and as the
    only member of an object; no second value or stray bracket passes both.
    """
    # The parse runs inside a one-element explode: a Generate is a plan node
    # that filters on the parsed fields cannot be pushed below, so the
    # optimizer never substitutes (and so repeats) the parse inside a
    # pushed-down predicate. Each line is parsed exactly once.
    parsed = spread(nonblank(lines), "file_name", "line_no").select(
        *POSITION, *keep, "line",
        F.explode(F.array(F.try_parse_json(F.col("line")))).alias("_v"))
    line = F.col("line")
    alone = (F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull())
    # Most lines close their only bracket with their last character, which is quickly seen.
    flat = (line.startswith("{") & ~line.contains("]")
            & (F.octet_length(F.substring_index(line, "}", 1)) == F.octet_length(line) - 1))
    is_object = F.col("_v").isNotNull() & F.when(flat, F.lit(True)).otherwise(
        line.rlike(r"^\s*\{") & line.rlike(r"\}\s*$")
        & F.when(line.rlike(r"[}\]]\s*\S"), alone).otherwise(F.lit(True)))
    return parsed.withColumn("_is_object", is_object)


def _stage(df: DataFrame, name: str, fields: list[Column]) -> DataFrame:
    """Compute ``fields`` once per row behind a plan barrier, then flatten them.

    The fields pass through a one-element explode. Predicates on them
    (such as "the line is valid") stay above that node, so the optimizer
    substitutes only cheap struct-field reads into them, never the field
    expressions themselves. The expressions stand in a projection below it, where
    Spark computes what they have in common once; inside the explode it would not.
    """
    built = df.select("*", F.struct(*fields).alias("_built"))
    staged = built.select(*df.columns, F.explode(F.array("_built")).alias(name))
    return staged.select(*[c for c in df.columns], f"{name}.*")


def with_field_facts(parsed: DataFrame) -> DataFrame:
    """Adds, per event key, its raw variant value and its JSON type name."""
    v = F.col("_v")
    keys = STRING_FIELDS + ("timestamp", "price", "quantity")
    raw = _stage(parsed, "_raws", [
        F.when(F.col("_is_object"), _field(v, key)).alias(f"_raw_{key}") for key in keys])
    return _stage(raw, "_types", [
        F.schema_of_variant(F.col(f"_raw_{key}")).alias(f"_type_{key}") for key in keys])


def _string_value(key: str) -> Column:
    return F.when(F.col(f"_type_{key}") == "STRING",
                  F.try_variant_get(F.col(f"_raw_{key}"), "$", "string"))


def _is_number(key: str) -> Column:
    t = F.col(f"_type_{key}")
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def typed_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed lines with the nine typed event fields and the internal facts.

    Internal columns start with ``_``; public ones are the position, the raw
    line and ``event_id .. event_at`` as ``read_landing`` defines them.
    """
    staged = with_field_facts(parse_lines(lines, keep)).withColumn("_time", _string_value("timestamp"))
    qty_big = F.when(F.col("_type_quantity") == "BIGINT",
                     F.try_variant_get(F.col("_raw_quantity"), "$", "long"))
    return _stage(staged, "_typed", [
        *[_string_value(k).alias(k) for k in STRING_FIELDS],
        F.when(_is_number("price"),
               F.try_variant_get(F.col("_raw_price"), "$", "double")).alias("price"),
        F.when(qty_big.between(INT_MIN, INT_MAX), qty_big.cast("int")).alias("quantity"),
        iso_utc_timestamp(F.col("_time")).alias("event_at"),
    ])


def read_landing(lines: DataFrame) -> DataFrame:
    """One row per non-blank landed line with its nine typed event fields.

    A field is NULL when its key is absent, holds JSON null or the wrong JSON
    type, or when the line is not one JSON object. Strings are kept exactly.
    """
    return typed_lines(lines).select(*POSITION, *TYPED_FIELDS)
