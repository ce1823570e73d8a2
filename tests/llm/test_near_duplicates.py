"""Groups of near duplicates against all pairs, and which row of each stays. The texts are made up."""

from __future__ import annotations

import numpy as np

from shopstream.llm import near_duplicates

DOCS = "doc_id long, text string, bits string"


def made_up_texts(count):
    """Texts of their own, each with up to three copies that differ in the last word."""
    rng = np.random.default_rng(6)
    for i in range(count):
        words = [f"w{n}" for n in rng.integers(0, 5000, 400)]
        for copy in range(i % 4 + 1):
            yield " ".join([*words, f"end{copy}"])


def brute_force(texts, distance=3):
    """For each text, the first position that links of close fingerprints reach."""
    bits = np.array([near_duplicates.simhash(t) for t in texts], dtype=np.int64).view(np.uint64)
    label = np.arange(len(bits))
    close = np.bitwise_count(bits[:, None] ^ bits[None]) <= distance
    while ((least := np.where(close, label[None], len(bits)).min(axis=1)) != label).any():
        label = least
    return label


def test_groups_equal_all_pairs(spark):
    texts = [*made_up_texts(120), "", None, "..."]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    label = brute_force(texts)
    assert [found[i] for i in range(len(texts))] == label.tolist()
    assert len(set(label)) < len(texts) - 100


def test_different_texts_with_one_id_stay_and_copies_without_an_id_go(spark, workdir):
    texts = list(made_up_texts(40))
    label = brute_force(texts)
    ids = [None if i % 3 == 0 else i % 5 for i in range(len(texts))]
    rows = [(i, t, "clash") for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows + rows[:9], DOCS)
    docs.write.parquet(f"{workdir}/docs")
    for table in (docs, spark.read.parquet(f"{workdir}/docs")):
        kept = near_duplicates.keep_one_of_each(table)
        assert kept.columns == docs.columns
        found = [r.text for r in kept.collect()]
        assert sorted(label[texts.index(t)] for t in found) == sorted(set(label))
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_the_smallest_id_of_a_group_stays(spark):
    docs = spark.createDataFrame([(None, "a b c d", ""), (7, "a b c d", ""), (3, "A b c  d", ""), (3, "x y z", "")], DOCS)
    assert sorted((r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(docs).collect()) == [
        (3, "A b c  d"), (3, "x y z")]
