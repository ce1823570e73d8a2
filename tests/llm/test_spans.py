"""Spans, their overlaps and their replacement against plain Python, in texts with very many."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from shopstream.llm.spans import apart, matches, replace_spans, running


def test_spans_of_texts_with_few_and_many_matches(spark):
    draw = random.Random(3)
    texts = ["", None, "﻿12 a", "a1b", "1" * 5 + "x"]
    texts += ["".join(draw.choice("ab1é😀 ") for _ in range(draw.choice([5, 300, 9000]))) for _ in range(40)]

    def named(kind):
        return lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("kind"))

    table = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", matches("text", "[0-9]+", F.lit(True)).alias("a"), matches("text", "[é1]a+", F.lit(True)).alias("b"))
    table = table.withColumn("both", F.array_sort(F.concat(F.transform("a", named("a")), F.transform("b", named("b")))))
    for r in table.select("*", apart(F.col("a"), F.col("b")).alias("alone"),
                          replace_spans("text", F.col("both")).alias("new")).collect():
        text = r.text or ""
        numbers = [m.span() for m in re.finditer("[0-9]+", text)]
        taken = {i for m in re.finditer("[é1]a+", text) for i in range(*m.span())}
        assert [(s.start, s.stop) for s in r.a] == numbers
        assert [s.value for s in r.a] == [text[a:b] for a, b in numbers]
        assert [(s.start, s.stop) for s in r.alone] == [s for s in numbers if not taken & set(range(*s))]
        at, new = 0, ""
        for s in r.both:
            if s.start >= at:
                new += f"{text[at:s.start]}<{s.kind.upper()}>"
            at = max(at, s.stop)
        assert r.text is None or r.new == new + text[at:]


def test_running_sums_over_all_lengths(spark):
    lengths = [0, 1, 63, 64, 65, 4096, 4097, 300_000]
    table = spark.createDataFrame([(n,) for n in lengths], "n int").select(
        "n", F.expr("if(n = 0, cast(array() as array<int>), transform(sequence(1, n), x -> x % 3))").alias("v"))
    for r in table.select("n", running(F.col("v"), lambda a, b: a + b).alias("sums")).collect():
        sums = [0]
        for x in range(1, r.n + 1):
            sums.append(sums[-1] + x % 3)
        assert r.sums == sums


def test_time_follows_the_number_of_matches(spark, workdir):
    took = {}
    for count in (20_000, 20_000, 200_000):  # the first run is for warming up
        path = f"{workdir}/{len(took)}-{count}"
        spark.createDataFrame([("ab@c.de 10 " * count,)], "text string").write.mode("overwrite").parquet(path)
        found = spark.read.parquet(path).withColumn("s", F.explode(F.array(matches("text", "[a-z]+@[a-z.]+", F.lit(True)))))
        spans = F.transform("s", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"),
                                                    F.lit("email").alias("kind")))
        begun = time.monotonic()
        assert found.select(F.length(replace_spans("text", spans))).first()[0] == 11 * count
        took[count] = time.monotonic() - begun
    assert took[200_000] < 30 * took[20_000]
