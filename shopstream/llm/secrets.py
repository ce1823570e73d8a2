"""Credentials in texts: assigned values, access keys, hexadecimal keys, random tokens.

Three patterns find the known forms. Any other long run of letters and digits is
put to a battery of randomness tests, since keys are random and words, names and
numbers are not. The characters decide the encoding, the smallest alphabet that has
them all (from hexadecimal to base 64, in either case), and so the number each
stands for. Tested are whether the numbers are spread
evenly (chi-squared), how often they cross the middle (runs), and whether each
depends on the one before (serial correlation). The three probabilities are
combined by Fisher's method. Over the whole corpus, the tokens that are not
random are then found at a fixed false-discovery rate, separately for each
length, since short tokens give weak evidence. What withstands that is reported.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.batches import read_table
from shopstream.llm.spans import apart, count_kind, listed, matches, once
from shopstream.sources.staging import materialize, remove_stages

KINDS = ("assign", "access", "hex", "random")

ASSIGN = (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"[A-Za-z0-9+/_.=-]++")
ASSIGNED = r"^(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$"
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
# At least 16 characters with a letter and a digit among them.
TOKEN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
         r"[A-Za-z0-9+/_-]{16,}+")

_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()
# Smallest first: characters drawn evenly from a larger alphabet that happen to lie
# in a smaller one are spread evenly over that one, too.
_CLEAR = _DIGITS + "ABCDEFGHJKMNPQRSTVWXYZ"  # base 32 without letters that look like others
ALPHABETS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _LOWER + "234567",
             _CLEAR, _CLEAR.lower(), _DIGITS + _UPPER, _DIGITS + _LOWER,
             _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/")
CLASSES = 8
FALSE_DISCOVERIES = 0.05


def _alphabet(value: Column) -> Column:
    """The smallest alphabet that has all characters of the value."""
    *smaller, largest = ALPHABETS
    return F.coalesce(*[F.when(value.rlike(f"^[{letters}]+$"), F.lit(letters)) for letters in smaller],
                      F.lit(largest))


def _numbers(value: Column, alphabet: Column) -> Column:
    """The middle of each character's share of the range from 0 to 1, in alphabetical place."""
    return F.transform(F.split(F.translate(value, "-_", "+/"), "(?!^)(?!$)"), lambda c: (
        F.call_function("locate", c, alphabet) - 0.5) / F.length(alphabet))


def _tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z``, by a logistic approximation."""
    return once(z, lambda z: 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0)))))


def _sum(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + term(x))


def randomness(numbers: Column, count: Column, base: Column) -> Column:
    """Probability that random characters would look at least as little random.

    ``base`` is the size of the alphabet. Where the classes don't divide it, they
    hold unequal numbers of characters, and as unequal counts are expected.
    """
    def expected(k: int) -> Column:
        upto = [F.ceil(base * edge / CLASSES - 0.5) for edge in (k, k + 1)]
        return count * (upto[1] - upto[0]) / base

    spread = reduce(Column.__add__, [
        F.pow(F.size(F.filter(numbers, _in_class(k))) - expected(k), F.lit(2)) / expected(k)
        for k in range(CLASSES)])
    free = CLASSES - 1
    spread_z = ((F.pow(spread / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))
    pairs = F.zip_with(F.slice(numbers, F.lit(1), count - 1), F.slice(numbers, F.lit(2), count - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    steps = count - 1
    crossings = F.size(F.filter(pairs, lambda p: (p["a"] < 0.5) != (p["b"] < 0.5)))
    # Crossings are whole numbers, so each stands for the half on either side.
    runs_z = F.greatest(F.abs(crossings - steps / 2) - 0.5, F.lit(0.0)) / F.sqrt(steps / 4)
    # Uniform numbers have mean 1/2 and variance 1/12.
    serial_z = F.abs(_sum(pairs, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5))) * 12 / F.sqrt(steps)
    logs = -2 * (F.log(_tail(spread_z)) + F.log(F.least(2 * _tail(runs_z), F.lit(1.0)))
                 + F.log(F.least(2 * _tail(serial_z), F.lit(1.0))))
    return once(logs / 2, lambda half: F.exp(-half) * (1 + half + half * half / 2))


def _in_class(k: int):
    return lambda x: F.floor(x * CLASSES) == k


def discoveries(counts: dict[tuple[int, int], int], rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each length class, the evidence from which tokens are held to be not random.

    ``counts`` has the tokens by length class and evidence, which is -10 log10 of
    the probability, rounded down. This is the Benjamini-Hochberg rule on bins.
    """
    limits = {}
    for size in {s for s, _ in counts}:
        own = sorted(((e, n) for (s, e), n in counts.items() if s == size), reverse=True)
        total, above, limit = sum(n for _, n in own), 0, 10_000
        for evidence, number in own:
            above += number
            if 10 ** (-evidence / 10) <= rate * above / total:
                limit = evidence
        limits[size] = limit
    return limits


def find_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``strict`` and ``spans``, arrays in order of start and kind.

    ``strict`` spans match a known form and always stay; ``spans`` adds the
    random tokens outside them. Null and empty texts have no span.
    """
    text, passing = F.col("text"), []
    announced = text.rlike(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]")
    raw = materialize(docs.select(
        *keep, matches("text", ASSIGN, announced).alias("_assign"),
        matches("text", ACCESS, text.contains("AKIA")).alias("_access"),
        matches("text", HEX, text.rlike("[0-9a-f]{32}")).alias("_hex"),
        matches("text", TOKEN, text.rlike(TOKEN)).alias("_random")), "tokens", passing)
    long_enough = {
        "assign": lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 8,
        "access": lambda s: F.length(s["value"]) >= 16, "hex": lambda s: F.lit(True)}
    strict = F.concat(*[F.transform(F.filter(f"_{kind}", test), _named(kind))
                        for kind, test in long_enough.items()])
    sure = raw.select(*keep, F.array_sort(strict).alias("strict"), "_random")
    tested = materialize(sure.select(*keep, "strict", F.transform(
        F.transform(apart(F.col("_random"), F.col("strict")), _decoded), _tested).alias("loose")), "tested")
    remove_stages(docs.sparkSession, passing)
    binned = (tested.select(F.explode("loose").alias("s"))
              .groupBy("s.size", "s.evidence").count().collect())  # bounded by the bins
    limits = discoveries({(r["size"], r["evidence"]): r["count"] for r in binned})
    added = F.transform(F.filter("loose", lambda s: reduce(Column.__or__, [
        (s["size"] == size) & (s["evidence"] < limit) for size, limit in sorted(limits.items())],
        F.lit(False))), _named("random"))
    return tested.select(*keep, "strict", F.array_sort(F.concat("strict", added)).alias("spans"))


def _named(kind: str):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                              s["stop"].alias("stop"), F.lit(kind).alias("kind"))


def _decoded(span: Column) -> Column:
    """The span with its alphabet, which is looked up once and not for each character."""
    return F.struct(span["start"].alias("start"), span["stop"].alias("stop"),
                    span["value"].alias("value"), _alphabet(span["value"]).alias("alphabet"))


def _tested(span: Column) -> Column:
    """The span with its length class (two to each power of two) and the evidence against randomness."""
    length = F.length(span["value"])
    chance = once(_numbers(span["value"], span["alphabet"]),
                   lambda numbers: randomness(numbers, length, F.length(span["alphabet"])))
    return F.struct(span["start"].alias("start"), span["stop"].alias("stop"),
                    F.floor(2 * F.log2(length)).cast("int").alias("size"),
                    F.floor(F.least(-10 * F.log10(F.greatest(chance, F.lit(1e-300))), F.lit(3000.0)))
                    .cast("int").alias("evidence"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials in every document."""
    found = find_secrets(read_table(spark, folder, "documents"), ["doc_id"])
    count = [count_kind("strict", kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *count, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
