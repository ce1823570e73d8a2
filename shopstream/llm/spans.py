"""Finding spans of text with column expressions, in time that grows with the text alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
_NONE = "cast(array() as array<struct<start:int,stop:int,value:string,before:string>>)"
CHUNK = 64
FAR = 1 << 30


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the value, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], size: int = CHUNK**3) -> Column:
    """For each number, all before it combined, from 0 on; the last item combines them all.

    An aggregate that appends to its result copies it each time, and so does a slice of a
    long array. So chunks of ``size`` items are cut into 64 smaller ones each, and
    aggregates only run over up to 64 items: the smallest chunks, and the totals of others.
    """
    begin = F.struct(F.lit(0).alias("at"), F.array(F.lit(0)).alias("out"))

    def walk(done: Column, value: Column) -> Column:
        return once(combine(done["at"], value), lambda at: F.struct(
            at.alias("at"), F.concat(done["out"], F.array(at)).alias("out")))

    def short(part: Column) -> Column:
        return F.aggregate(part, begin, walk, lambda done: done["out"])

    def join(parts: Column, totals: Column) -> Column:
        moved = F.zip_with(parts, F.slice(totals, F.lit(1), F.size(parts)), lambda part, before: F.transform(
            F.slice(part, F.lit(1), F.size(part) - 1), lambda x: combine(before, x)))
        return F.concat(F.flatten(moved), F.slice(totals, F.lit(-1), F.lit(1)))

    def long(values: Column) -> Column:
        cut = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int"))
        chunks = F.transform(cut, lambda k: running(
            F.slice(values, k * size + 1, F.lit(size)), combine, size // CHUNK))
        return once(chunks, lambda parts: once(
            short(F.transform(parts, lambda part: F.element_at(part, -1))), lambda totals: join(parts, totals)))

    if size == 1:
        return short(values)
    return once(values, lambda v: F.when(F.size(v) <= CHUNK, short(v)).otherwise(long(v)))


def matches(text: str, pattern: str, gate: Column) -> Column:
    """All leftmost non-overlapping matches, as ``start``, ``stop``, ``value`` and ``before``.

    Positions count code points and ``stop`` is exclusive. ``before`` holds up to
    40 characters since the previous match. ``gate`` is a cheap test that holds
    for every text with a match. Null texts have none.
    """
    between = F.split(text, pattern, -1)
    steps = F.filter(F.zip_with(
        between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(
            F.length(gap).alias("gap"), F.length(value).alias("length"), value.alias("value"),
            F.right(gap, F.lit(CONTEXT)).alias("before"))), lambda s: s["value"].isNotNull())

    def place(steps: Column) -> Column:
        begins = running(F.transform(steps, lambda s: s["gap"] + s["length"]), Column.__add__)
        return F.zip_with(steps, F.slice(begins, F.lit(1), F.size(steps)), lambda s, at: F.struct(
            (at + s["gap"]).alias("start"), (at + s["gap"] + s["length"]).alias("stop"),
            s["value"].alias("value"), s["before"].alias("before")))

    return F.when(gate & F.col(text).isNotNull(), once(steps, place)).otherwise(F.expr(_NONE))


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, in order of start."""
    def mark(s: Column, span: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), span.alias("span"))

    def free(all_spans: Column) -> Column:
        stops = F.transform(all_spans, lambda s: F.when(s["span"].isNull(), s["stop"]).otherwise(0))
        # From the end, the same with starts: negative, so that the largest is the nearest.
        starts = F.reverse(F.transform(all_spans, lambda s: F.when(s["span"].isNull(), -s["start"])
                                       .otherwise(-FAR) + FAR))
        before = running(stops, F.greatest)
        after = F.reverse(F.slice(running(starts, F.greatest), F.lit(1), F.size(all_spans)))
        around = F.zip_with(F.slice(before, F.lit(1), F.size(all_spans)), after,
                            lambda b, a: F.struct(b.alias("before"), (FAR - a).alias("after")))
        alone = F.zip_with(all_spans, around, lambda s, x: F.when(
            (s["start"] >= x["before"]) & (s["stop"] <= x["after"]), s["span"]))
        return F.filter(alone, lambda s: s.isNotNull())

    no_span = F.when(F.lit(False), F.get(spans, F.lit(0)))
    both = F.array_sort(F.concat(F.transform(spans, lambda s: mark(s, s)),
                                 F.transform(others, lambda o: mark(o, no_span))))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), once(both, free)).otherwise(spans)


def replace_spans(text: str, spans: Column) -> Column:
    """The text with each span, in order of start, replaced by its kind in angle brackets.

    A span that begins within an earlier one gets no mark of its own. Characters are
    taken from a form with four bytes for each, where their places are known.
    """
    wide = F.encode(F.concat(F.lit("x"), F.col(text)), "UTF-32")

    def cut(data: Column, start: Column, stop: Column) -> Column:
        return F.hex(data.substr(start * 4 + 5, (stop - start) * 4))

    def join(both: Column) -> Column:
        data, ends = both["data"], both["ends"]
        parts = F.zip_with(spans, F.slice(ends, F.lit(1), F.size(spans)), lambda s, end: F.when(
            s["start"] >= end, F.concat(cut(data, end, s["start"]), F.hex(F.encode(
                F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")), "UTF-32")))).otherwise(""))
        rest = cut(data, F.element_at(ends, -1), F.octet_length(data))
        # The first character keeps a byte order mark in the text from being taken for one of the form.
        whole = F.concat(F.hex(data.substr(F.lit(1), F.lit(4))), F.array_join(parts, ""), rest)
        return F.decode(F.unhex(whole), "UTF-32").substr(F.lit(2), F.lit(FAR))

    ends = running(F.transform(spans, lambda s: s["stop"]), F.greatest)
    changed = once(F.struct(wide.alias("data"), ends.alias("ends")), join)
    return F.when(F.size(spans) > 0, changed).otherwise(F.col(text))
