"""License notices against a plain search of every block. The texts are made up."""

from __future__ import annotations

import re

import numpy as np

from shopstream.llm import licenses

DOCS = "doc_id long, text string, labels string, row int"


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(licenses.WORD + "+", lowered)


def brute_force(text, notices, threshold):
    words, labels, best = words_of(text), set(), 0.0
    for notice, label in notices.items():
        wanted, size = set(notice.split()), licenses.size_class(notice)
        for start in range(0, max(len(words), 1), size):
            share = len(wanted & set(words[start:start + 2 * size])) / len(wanted)
            if share >= threshold:
                labels.add(label)
                best = max(best, share)
    return sorted(labels), best


def test_notices_equal_a_search_of_every_block(spark):
    rng = np.random.default_rng(2)
    notices = {"a b c d e f g h i j": "ten", "a b c k": "four", "l m": "two", "a l x y z": "five"}
    texts = [" ".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(0, 120)))
             for _ in range(300)]
    docs = spark.createDataFrame([(i // 2, t, "", 0) for i, t in enumerate(texts)], DOCS)
    for threshold in (0.6, 0.9):
        found = licenses.find_licenses(docs, ["doc_id", "text"], notices, {"no such phrase": "none"}, threshold)
        assert sorted((r.text, r.labels, r.score) for r in found.collect()) == sorted(
            (t, *brute_force(t, notices, threshold)) for t in texts)


def test_phrases_are_found_at_every_place_in_texts_of_any_kind(spark):
    texts = [None, "", "...", "mit", "Under the MIT-License, under\nthe mit license!", "under thé mit license",
             "Apache License, Version 2.0; CC BY-NC", "word " * 50_000 + "UNDER THE MIT LICENSE",
             "This program is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "", 0) for i, t in enumerate(texts)], DOCS)
    rows = {r.text: r for r in licenses.find_licenses(docs, ["doc_id", "text"]).collect()}
    assert [rows[t].n_words for t in texts] == [len(words_of(t)) for t in texts]
    assert [rows[t].places for t in texts] == [[], [], [], [], [0, 4], [], [0, 5], [50_000], []]
    assert [rows[t].base_labels for t in texts[4:]] == [["mit"], [], ["apache-2", "cc-by-nc"], ["mit"], []]
    assert rows[texts[-1]].labels == ["gpl-3"] and rows[texts[5]].labels == []
    assert all((r.score > 0) == bool(r.labels) for r in rows.values())
    assert licenses.find_licenses(docs.limit(0), ["doc_id"]).count() == 0
