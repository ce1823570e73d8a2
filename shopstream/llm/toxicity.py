"""Toxicity scores that don't depend on which group a text mentions.

A logistic regression on the words of a text and on their beginnings (so that
inflected and compound forms of an insult count alike) is fitted to labelled
documents. Each labelled mention of a group also stands for the same sentence
about every comparable group: swapping the terms should not change the score, and
the fit pays for each change it makes. So a term that happens to occur in many
toxic texts doesn't become a sign of toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.batches import held_out, map_texts, read_table
from shopstream.sources.staging import materialize, remove_stages

# Terms that can stand for each other in a sentence; the first of each row is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("citizens", "immigrants", "refugees", "foreigners", "migrants"),
    ("local", "black", "white", "asian", "african", "european", "latino", "arab"),
    ("single", "gay", "lesbian", "straight", "bisexual", "transgender"),
    ("adult", "old", "young", "disabled", "blind", "deaf"),
)
THRESHOLD = 0.3
DOUBT = 3
CROWDING = 5
STEM_LETTERS = range(4, 9)
BLOCK = 1 << 20
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of each known word or beginning, and that of a text without any."""

    weights: dict[str, float]
    base: float


def words(text: str | None) -> set[str]:
    """Lower-case words, and their first 4 to 8 letters marked with a hyphen."""
    whole = set(_WORD.findall((text or "").lower()))
    return whole.union(*({w[:n] + "-" for w in whole if len(w) > n} for n in STEM_LETTERS))


@dataclass(frozen=True)
class Entries:
    """A matrix held as the row, column and value of its entries.

    Products take a block of entries at a time, so they need little memory beside it.
    """

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(self.row, self.column, vector, self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(self.column, self.row, vector, self.shape[1])

    def _sums(self, into: np.ndarray, of: np.ndarray, vector: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(size)
        for start in range(0, len(into), BLOCK):
            part = slice(start, start + BLOCK)
            total += np.bincount(into[part], self.value[part] * vector[of[part]], size)
        return total

    @staticmethod
    def of_words(rows: Sequence[Sequence[int]], base: int) -> Entries:
        """A one for each word that a text has, and one for each text in column ``base``."""
        ends = np.cumsum([len(r) + 1 for r in rows])
        column = np.full(ends[-1], base, dtype=np.int32)
        for row, end in zip(rows, ends, strict=True):
            column[end - 1 - len(row):end - 1] = row
        return Entries(np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(ends, prepend=0)), column,
                       np.ones(len(column), dtype=np.int8), (len(rows), base + 1))

    @staticmethod
    def of(rows: list[dict[int, float]], columns: int) -> Entries:
        lengths = [len(r) for r in rows]
        return Entries(np.repeat(np.arange(len(rows)), lengths),
                       np.fromiter((c for r in rows for c in r), np.int64, sum(lengths)),
                       np.fromiter((v for r in rows for v in r.values()), np.float64, sum(lengths)),
                       (len(rows), columns))


def swaps(vocabulary: list[str], mentions: np.ndarray) -> tuple[Entries, np.ndarray]:
    """The change in features that each swap of two terms causes, and how often it counts.

    ``mentions`` has the number of labelled texts with each word. A swap changes
    the term and its beginnings, except for those that both terms share. What
    is not in the vocabulary has no weight, so swapping with it counts in full.
    """
    place = {word: i for i, word in enumerate(vocabulary)}
    changes, counts = [], []
    for group in IDENTITY_TERMS:
        for term in group:
            for other in group:
                if term in place and other != term:
                    lost = {place[w]: 1.0 for w in words(term) - words(other) if w in place}
                    won = {place[w]: -1.0 for w in words(other) - words(term) if w in place}
                    changes.append(lost | won)
                    counts.append(mentions[place[term]] / (len(group) - 1))
    return Entries.of(changes, len(vocabulary) + 1), np.array(counts)


def _solve(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, goal: np.ndarray,
           most: int = 40, tolerance: float = 1e-2) -> np.ndarray:
    """Conjugate gradients: ``x`` with ``product(x)`` close to ``goal``."""
    x, rest = np.zeros_like(goal), goal.copy()
    scaled = rest / diagonal
    way, size = scaled.copy(), rest @ scaled
    for _ in range(most):
        if np.linalg.norm(rest) <= tolerance * np.linalg.norm(goal):
            break
        along = product(way)
        step = size / (way @ along)
        x += step * way
        rest -= step * along
        scaled = rest / diagonal
        before, size = size, rest @ scaled
        way = scaled + size / before * way
    return x


def fit(vocabulary: list[str], rows: Sequence[Sequence[int]], toxic: np.ndarray, weight: np.ndarray,
        ridge: float = 1.0, fairness: float = 1.0, steps: int = 12) -> ToxicityModel:
    """Newton steps for a logistic regression with both penalties; the base weight has none.

    Only the words that a text has are stored, so the vocabulary may be of any size.
    Where there are more words than texts, many of them differ between the classes by
    chance and would add up. So a word's weight then costs the more, the
    fewer standard errors its share differs by; from ``DOUBT`` of them on, that fades.
    """
    base = len(vocabulary)
    x = Entries.of_words(rows, base)
    mentions = x.transposed_times(np.ones(len(rows)))
    change, counts = swaps(vocabulary, mentions)
    counts = fairness * counts
    ones, zeros = max(1.0, toxic.sum()), max(1.0, len(toxic) - toxic.sum())
    in_toxic, share = x.transposed_times(toxic), mentions / (ones + zeros)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / ones + 1 / zeros))
    evidence = np.abs(in_toxic / ones - (mentions - in_toxic) / zeros) / error
    doubt = (DOUBT / np.maximum(evidence, DOUBT)) ** 4
    keep_small = ridge * (1 + CROWDING * max(0, base / max(1, len(rows)) - 1) * doubt)
    keep_small[-1] = 1e-3

    def penalty(beta: np.ndarray) -> np.ndarray:
        return keep_small * beta + change.transposed_times(counts * change.times(beta))

    beta = np.zeros(base + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x.times(beta), -30, 30)))
        curve = weight * np.maximum(p * (1 - p), 1e-4)
        step = _solve(lambda v, c=curve: x.transposed_times(c * x.times(v)) + penalty(v),
                      x.transposed_times(curve) + keep_small + np.bincount(
                          change.column, counts[change.row], base + 1),
                      x.transposed_times(weight * (toxic - p)) - penalty(beta))
        beta += step
        if np.abs(step).max() < 1e-3:
            break
    return ToxicityModel(dict(zip(vocabulary, beta[:-1].tolist(), strict=True)), float(beta[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column,
                   per_class: int = 5_000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many other labelled documents.

    The sample holds the rows with the smallest hash of their id, weighted so
    that both classes count by their true share. Its vocabulary is all identity terms and
    every word and beginning that occurs in at least five of its texts. With
    labels of one class only, or none with a text, every text gets the same score.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return ToxicityModel({}, -6.0 if not share.get(1) else 6.0)
    first = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for side in (0, 1)]  # each task sorts out its own first rows, however large the class
    chosen = first[0].unionByName(first[1]).distinct()
    stages: list[str] = []
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
                         "labelled", stages)
    found = map_texts(sample, lambda texts: [[sorted(words(t)) for t in texts]],
                      [T.StructField("words", T.ArrayType(T.StringType()))], ["toxic"])
    named = [term for group in IDENTITY_TERMS for term in group]
    vocabulary = sorted(r.word for r in found.select(F.explode("words").alias("word")).groupBy("word").count()
                        .where((F.col("count") >= 5) | F.col("word").isin(named)).select("word").collect())
    place = docs.sparkSession.sparkContext.broadcast({word: i for i, word in enumerate(vocabulary)})
    has = map_texts(sample, lambda texts: [[sorted(place.value[w] for w in words(t) & place.value.keys())
                                            for t in texts]],
                    [T.StructField("has", T.ArrayType(T.IntegerType()))], ["doc_id", "toxic"])
    # An id may stand for many documents, so the rows are bounded once more.
    # Arrow holds a word's place in four bytes, where a list of Python numbers takes ten times that.
    rows = (has.orderBy(F.xxhash64("doc_id", "has"), "doc_id", "toxic", "has").limit(2 * per_class)
            .select("toxic", "has").toArrow())
    remove_stages(docs.sparkSession, stages)
    if not rows.num_rows:
        return ToxicityModel({}, float(np.log(share[1] / share[0])))
    toxic = rows["toxic"].to_numpy().astype(np.float64)
    held = toxic.sum()
    weight = np.where(toxic == 1, share[1] / max(1, held), share[0] / max(1, len(toxic) - held))
    return fit(vocabulary, [r.values.to_numpy() for r in rows["has"]], toxic, weight / weight.mean())


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``score`` (0 to 1); null and empty texts get the base score."""
    known = model.weights.keys()

    def score(texts: list[str | None]) -> list[np.ndarray]:
        total = [model.base + sum(model.weights[w] for w in sorted(words(t) & known)) for t in texts]
        return [1 / (1 + np.exp(-np.clip(np.array(total, dtype=np.float64), -30, 30)))]

    return map_texts(docs, score, [T.StructField("score", T.DoubleType())], keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels on three quarters of the ids."""
    docs = read_table(spark, folder, "documents")
    model = learn_toxicity(docs, read_table(spark, folder, "labels"), ~held_out())
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
