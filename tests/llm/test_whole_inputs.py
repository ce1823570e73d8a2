"""Nothing is left out: late parts of texts, rare insults, short keys, large groups, missing ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopstream.llm import language, mixing, secrets, sharding, toxicity


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up syllables. Only the last part of each long text tells the languages apart.
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ent", "ung", "ber"]}

    def words(lang, count):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(count))

    rows = [(i, "xyz " * 6000 + words(lang, 3000), lang) for i in range(12) for lang in parts]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                     F.lit(True))
    fresh = [(words(lang, 12), lang) for _ in range(40) for lang in parts]
    assert language.predict(model, [t for t, _ in fresh])[0] == [lang for _, lang in fresh]


def test_repeated_rows_are_learned_once(spark):
    docs = spark.createDataFrame([(None, "ka lo mi tu", "aa")] * 500 + [(1, "schung entber", "bb")],
                                 "doc_id long, text string, lang string")
    model = language.learn_languages(docs, F.lit(True), per_language=5)
    assert language.predict(model, ["lo mi", "entber"])[0] == ["aa", "bb"]


def test_every_insult_is_learned(spark):
    # 700 made-up insults, each in its own toxic texts.
    rng = random.Random(3)
    insults = ["".join(rng.choices("bcdfgklmnprstvz", k=3)) for _ in range(700)]
    texts = [f"you {w} there" for w in insults for _ in range(6)] + ["you calm there"] * 5000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 4200).cast("int").alias("toxic"))
    learned = toxicity.learn_toxicity(docs, labels, F.lit(True)).weights
    assert min(learned[w] for w in insults) > 0


@pytest.mark.parametrize("size", [16, 20])
def test_short_random_keys_are_found(spark, size):
    # Made-up keys and made-up names of the same length.
    rng = random.Random(size)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = ["see " + "".join(rng.choices(letters, k=size - 1)) + "7" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert secrets.find_secrets(docs, ["doc_id"]).where("size(spans) > 0").count() >= 270


def test_shards_equal_a_plain_schedule(spark):
    # Few bundles, so that by a hash alone two of the large groups would share one.
    texts = [None] * 3 + [""] * 2 + [c * 900 for c in "abcdefgh"] * 5 + [f"small {i}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = sharding.shard_documents(docs, shards=8, bundles=64).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(texts)))
    loads, homes, slots = [0] * 8, {}, {}
    for r in placed:
        text = texts[r.doc_id] or ""
        assert r["size"] == len(text) + 1
        loads[r.shard] += r["size"]
        homes.setdefault(text, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({shard for c in "abcdefgh" for shard in homes[c * 900]}) == 8
    assert max(loads) - min(loads) <= 200


@pytest.mark.parametrize("ids", ["null", "7", "id % 3"])
def test_missing_and_repeated_ids_meet_the_targets(spark, ids):
    docs = spark.range(900).selectExpr(
        f"cast({ids} as long) as doc_id", "if(id % 3 = 0, 'web', null) as source",
        "concat('w ', id, repeat(' w', cast(id % 40 as int))) as text")
    sums = mixing.mix(docs).groupBy("source_size").agg(F.sum("taken").alias("t"), F.max("target").alias("g"))
    assert all(abs(r.t - r.g) <= 1 for r in sums.collect())


def test_equal_rows_share_what_is_left(spark):
    docs = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b c d e f g h i j").alias("text"),
                                    F.when(F.col("id") < 300, "a").otherwise("b").alias("source"))
    for r in mixing.mix(docs).groupBy("source_size").agg(
            F.sum("taken").alias("t"), F.max("target").alias("g"), F.count("*").alias("n")).collect():
        assert r.g - r.n - 1 <= r.t <= r.g + 1
