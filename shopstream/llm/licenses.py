"""License notices in texts, found by an exact set-similarity join with known notices.

A text is cut into overlapping blocks of words. A notice stands in a block when the
block holds at least 90 % of the notice's distinct words. Four filters find those
pairs without comparing every block with every notice:

* words are ordered by the number of documents that have them, rarest first;
* prefix: with all but a few of a notice's words in a block, one of the notice's
  rarest words is among them, so only those are joined on;
* length: a block with fewer known words than must be shared is out, and a notice is
  only looked for in blocks of its own size class;
* position: what comes after the first shared word must suffice for the rest.

What passes is counted in full. Phrases that settle a license by themselves are
found word by word at their exact places.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.batches import read_table
from shopstream.sources.staging import materialize, remove_stages

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Customary wording of license notices, and the label of the license.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def split_words(text: str) -> Column:
    """The words of a text in order, with A-Z lowered; null texts have none."""
    lowered = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lowered, GAP + "+"), lambda w: w != "")


def places(words: str, phrase: str) -> Column:
    """Where the words of a phrase stand one after another, as the place of the first."""
    parts = phrase.split()
    starts = F.when(F.size(words) >= len(parts), F.sequence(F.lit(0), F.size(words) - len(parts)))
    return F.coalesce(F.filter(starts, lambda i: reduce(Column.__and__, [
        F.get(words, i + k) == part for k, part in enumerate(parts)])), F.expr("cast(array() as array<int>)"))


def document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """The number of documents that hold each word of the vocabulary, over all of them."""
    known = F.array(*map(F.lit, vocabulary))
    counts = (docs.select(F.explode(F.array_intersect(known, split_words("text"))).alias("word"))
              .groupBy("word").count())
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts.collect()}


def index_notices(notices: dict[str, str], rank: dict[str, int], threshold: float) -> list[tuple]:
    """For each notice and prefix word: word, its place, size class, label, words, words needed."""
    rows = []
    for notice, label in notices.items():
        words = sorted(set(notice.split()), key=rank.__getitem__)
        needed = math.ceil(threshold * len(words) - 1e-9)
        for place, word in enumerate(words[:len(words) - needed + 1]):
            rows.append((word, place, size_class(notice), label, words, needed))
    return rows


def size_class(notice: str) -> int:
    """The smallest power of two that a notice's words fit into."""
    return 1 << (len(notice.split()) - 1).bit_length()


def cut_blocks(words: str, size: int, order: Column, rare: Column) -> Column:
    """Blocks of ``2 * size`` words, one every ``size``, as their known words in ``order``.

    Every passage of up to ``size`` words lies in a block as a whole. Blocks without a
    ``rare`` word can't match and are left out.
    """
    starts = F.sequence(F.lit(0), F.floor((F.size(words) - 1) / size).cast("int"))
    blocks = F.transform(starts, lambda b: F.struct(F.lit(size).alias("size"), F.array_intersect(
        order, F.slice(words, b * size + 1, F.lit(2 * size))).alias("words")))
    return F.filter(blocks, lambda b: F.arrays_overlap(b["words"], rare))


def join_notices(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Pairs of ``blocks(row, size, words)`` and notices that reach the threshold."""
    prefixes = blocks.select("row", "size", "words", F.posexplode("words").alias("at", "word"))
    rest = F.least(F.size("notice") - F.col("place"), F.size("words") - F.col("at"))
    candidates = prefixes.join(F.broadcast(index), ["word", "size"]).where(
        (F.size("words") >= F.col("needed")) & (rest + F.least("place", "at") >= F.col("needed")))
    shared = F.size(F.array_intersect("notice", "words"))
    return candidates.where(shared >= F.col("needed")).select(
        "row", "label", (shared / F.size("notice")).alias("score"))


def find_licenses(docs: DataFrame, keep: list[str], notices: dict[str, str] | None = None,
                  phrases: dict[str, str] | None = None, threshold: float = 0.9) -> DataFrame:
    """The ``keep`` columns with the licenses that each ``text`` names.

    ``n_words``; ``places``, where a phrase begins; ``base_labels`` of the phrases and
    ``labels`` of phrases and notices, sorted arrays; ``score``, the largest share of a
    notice's words that stand together (1 for phrases, 0 where none is found). Null and
    empty texts have no words and no license. Repeated rows and ids give rows of their own.
    """
    notices, phrases = notices or NOTICES, phrases or PHRASES
    vocabulary = sorted({w for notice in notices for w in notice.split()})
    counts = document_frequency(docs, vocabulary)
    ordered = sorted(vocabulary, key=lambda w: (counts[w], w))
    index = index_notices(notices, {w: i for i, w in enumerate(ordered)}, threshold)
    order = F.array(*map(F.lit, ordered))
    rare = {size: F.array(*[F.lit(r[0]) for r in index if r[2] == size]) for size in {r[2] for r in index}}
    any_rare = F.array(*map(F.lit, sorted({r[0] for r in index})))

    made: list[str] = []
    spark = docs.sparkSession
    # One-element arrays keep the words from being split anew for each use.
    split = docs.select(*keep, F.explode(F.array(split_words("text"))).alias("_words"))
    found = [F.transform(places("_words", phrase), _labelled(label)) for phrase, label in phrases.items()]
    blocks = F.concat(*[cut_blocks("_words", size, order, words) for size, words in sorted(rare.items())])
    marked = materialize(split.select(
        F.monotonically_increasing_id().alias("row"), *keep, F.size("_words").cast("long").alias("n_words"),
        F.concat(*found).alias("_found"),
        F.when(F.arrays_overlap("_words", any_rare), blocks).alias("_blocks")), "license-blocks", made)
    entries = spark.createDataFrame(
        index, "word string, place int, size int, label string, notice array<string>, needed int")
    matches = join_notices(marked.select("row", F.explode("_blocks").alias("b")).select("row", "b.*"), entries)
    best = matches.groupBy("row").agg(F.collect_set("label").alias("_labels"), F.max("score").alias("_score"))
    none = F.expr("cast(array() as array<string>)")
    base = F.array_sort(F.array_distinct(F.col("_found.label")))
    return marked.join(best, "row", "left").select(
        *keep, "n_words", F.array_sort(F.col("_found.at")).alias("places"), base.alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("_labels", none))).alias("labels"),
        F.when(F.size("_found") > 0, 1.0).otherwise(F.coalesce("_score", F.lit(0.0))).alias("score"))


def _labelled(label: str):
    return lambda at: F.struct(at.alias("at"), F.lit(label).alias("label"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Number, outermost places and labels of the license notices in every document."""
    found = find_licenses(read_table(spark, folder, "documents"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0)).cast("long").alias("first_word"),
        F.try_element_at("places", F.lit(-1)).cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score")
