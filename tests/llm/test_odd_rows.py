"""Corpus operators on whole tables with nulls, repeats, ties, extra columns, or no rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopstream.llm import  neighbours


def test_neighbours_equal_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(11)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)], "clash") for i in range(200)]
    odd = [(1000, None, ""), (1001, [0.0] * 4, ""), (1002, [1.0, None, 1.0, 1.0], ""),
           (1003, [1.0, float("nan"), 1.0, 1.0], ""), (1004, [float("inf")] * 4, ""), (None, [9.0] * 4, "")]
    table = spark.createDataFrame(rows + rows[:30] + odd, "vec_id long, embedding array<double>, score string")
    found = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, count=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = [(i, np.array(v)) for i, v, _ in rows if any(v)]
    assert found == {q: [(i, -s) for s, i in sorted((-float(v @ u), i) for i, u in usable if i != q)[:5]]
                     for q, v in usable if q % 20 == 0}
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
