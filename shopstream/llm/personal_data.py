"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the sure cases. Looser ones add candidates: numbers like a
card's whose check digit is wrong, phone numbers without a country code, and
e-mail addresses written in words. No labels exist for these, so simple labelers
vote on each span, strict or loose: its pattern, a list of known prefixes or
endings, the words before it, and its form. Expectation-maximisation finds how far
to trust each labeler from how often they agree, over the whole corpus. Its
probabilities then train the classifier that decides about the loose candidates.
Votes and features take few values, so all of this works on a table of counts.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.batches import read_table
from shopstream.llm.spans import apart, count_kind, listed, matches, replace_spans
from shopstream.sources.staging import materialize, remove_stages

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep long runs of digits or letters from being tried again.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SPELLED_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++"
                 r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++")
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
# What a kind usually ends or begins with, and the words that announce it.
KNOWN = {"email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
         "ip": r"^(?!0|127\.|255\.|22[4-9]\.|2[34][0-9]\.)",
         "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
         "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\()"}
ANNOUNCED = {"email": r"(?i)mail|contact|write", "ip": r"(?i)\bip\b|host|server|address",
             "card": r"(?i)card|visa|credit|payment", "phone": r"(?i)phone|call|tel|mobile|fax"}
USUAL = {"email": r"^.{1,64}@[^@]{3,}$", "ip": r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",
         "card": r"^(?:[0-9]{15,16}|[0-9]{4}(?:[\x20-][0-9]{4}){3})$",
         "phone": r"^\+?[0-9]{0,3}[\x20.-]?\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,4}$"}
VOTES = 4


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _strict(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return _digits(value).between(13, 19) & F.call_function(
            "luhn_check", F.regexp_replace(value, "[^0-9]", ""))
    if kind == "phone":
        return _digits(value).between(9, 15)
    return F.lit(True)


def _judged(kind: str, spans: str | Column, strict: Column | None = None) -> Column:
    """Spans with ``sure`` and ``traits``: a digit for each vote (1 yes, 2 no, 0 none) and feature."""
    def judge(span: Column) -> Column:
        value, before = span["value"], span["before"]
        sure = _strict(kind, value) if strict is None else strict
        yes_no = [sure, value.rlike(KNOWN[kind])]
        votes = [F.when(v, "1").otherwise("2") for v in yes_no]
        votes += [F.when(before.rlike(ANNOUNCED[kind]), "1").otherwise("0"),
                  F.when(value.rlike(USUAL[kind]), "1").otherwise("2")]
        features = [F.when(before.rlike(r"\w$"), "1").otherwise("0"),
                    F.when(value.rlike(r"[\x20().-]"), "1").otherwise("0"),
                    F.least(F.floor(_digits(value) / 4), F.lit(5)).cast("string")]
        return F.struct(F.lit(KINDS.index(kind)).alias("rank"), span["start"].alias("start"),
                        span["stop"].alias("stop"), F.lit(kind).alias("kind"), sure.alias("sure"),
                        F.concat(F.lit(str(KINDS.index(kind))), *votes, *features).alias("traits"))
    return F.transform(spans, judge)


def candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``strict`` and ``loose`` spans, stored for the passes that follow."""
    text, passing = F.col("text"), []
    raw = materialize(docs.select(
        *keep,
        matches("text", EMAIL, text.contains("@")).alias("_email"),
        matches("text", IP, text.rlike(r"[0-9]\.[0-9]")).alias("_ip"),
        matches("text", CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")).alias("_card"),
        matches("text", PHONE, text.contains("+")).alias("_phone"),
        matches("text", SPELLED_EMAIL, text.contains("at)") | text.contains("at]")).alias("_spelled"),
        matches("text", LOCAL_PHONE, text.rlike(r"[0-9]{3}[\x20.-][0-9]{4}")).alias("_local")), "spans", passing)
    number_like = F.filter("_card", lambda s: _digits(s["value"]).between(13, 19))
    judged = raw.select(
        *keep, F.concat(*[_judged(k, f"_{k}") for k in ("email", "ip", "phone")],
                        _judged("card", number_like)).alias("_found"),
        F.concat(_judged("email", "_spelled", F.lit(False)),
                 _judged("phone", "_local", F.lit(False))).alias("_more"))
    parted = judged.select(
        *keep, F.array_sort(F.filter("_found", lambda s: s["sure"])).alias("strict"),
        F.concat(F.filter("_found", lambda s: ~s["sure"] & (s["kind"] == "card")), "_more").alias("_more"))
    stored = materialize(parted.select(*keep, "strict", apart(F.col("_more"), F.col("strict"))
                                       .alias("loose")), "judged")
    remove_stages(docs.sparkSession, passing)
    return stored


def estimate(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a span with given traits is real, for each kind by its own labelers.

    Each labeler has a rate for every vote on real spans and on others. The rates
    start from the majority of votes and are re-estimated in turn with the
    probabilities until they settle.
    """
    def majority(traits: str) -> float:
        votes = traits[1:1 + VOTES]
        return (1 + votes.count("1")) / (2 + votes.count("1") + votes.count("2"))

    real = {t: majority(t) for t in counts}
    for _ in range(rounds):
        real = _bayes(counts, real, range(1, 1 + VOTES))
    return real


def _bayes(counts: dict[str, int], real: dict[str, float], places: range) -> dict[str, float]:
    """Probabilities from the rates that the given ones imply, places taken as independent."""
    mass: dict[tuple, float] = defaultdict(lambda: 1.0)
    total: dict[tuple, float] = defaultdict(lambda: 3.0)
    for traits, count in counts.items():
        for side, part in ((1, real[traits]), (0, 1 - real[traits])):
            total[traits[0], side] += count * part
            for at in places:
                mass[traits[0], side, at, traits[at]] += count * part
    out = {}
    for traits in counts:
        odds = math.log(total[traits[0], 1] / total[traits[0], 0])
        for at in places:
            odds += math.log(mass[traits[0], 1, at, traits[at]] / total[traits[0], 1])
            odds -= math.log(mass[traits[0], 0, at, traits[at]] / total[traits[0], 0])
        out[traits] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return out


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``strict`` and ``spans``, arrays in order of kind and start.

    ``strict`` spans always stay; ``spans`` adds the loose ones that the classifier
    takes for real. Null and empty texts have no span.
    """
    found = candidates(docs, keep)
    traits = found.select(F.explode(F.concat("strict", "loose")).alias("s")).groupBy("s.traits").count()
    counts = {r["traits"]: r["count"] for r in traits.collect()}  # a few thousand at most
    trained = _bayes(counts, estimate(counts), range(1, 1 + VOTES + 3))
    taken = [t for t, p in trained.items() if p >= 0.5] or [""]
    added = F.filter("loose", lambda s: s["traits"].isin(taken))
    return found.select(*keep, "strict", F.array_sort(F.concat("strict", added)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind; other columns stay."""
    whole = docs.select("text", F.struct("*").alias("document"))
    found = find_personal_data(whole, ["document"])
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    clean = found.select("document", by_start.alias("_spans")).select("document.*", "_spans")
    return (clean.withColumn("text", replace_spans("text", F.col("_spans")))
            .select(*docs.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])
    count = [count_kind("strict", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *count, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
