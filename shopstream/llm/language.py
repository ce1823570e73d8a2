"""Language identification with a blended-spectrum string kernel.

Two texts are alike as far as the same short byte sequences (one to four
bytes) occur in both; how often they occur doesn't matter. This presence
kernel is compared with a few hundred landmark texts only (the Nyström
approximation), and a ridge regression for each language, one against the
rest, is solved in that space. A text is scored in windows of fixed length, so
that a very long text fills its presence vector no more than a short one does,
and a batch of windows takes two matrix products.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.batches import held_out, limit_batches, map_texts, read_table
from shopstream.sources.staging import materialize, remove_stages

UNDETERMINED = "und"

ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 13
WINDOW_BYTES = 4096
LEARNED_BYTES = 2048
# ASCII bytes that are no letters carry no language and become spaces.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]


@dataclass(frozen=True)
class Space:
    """Landmarks, and the matrix that turns likeness to them into coordinates."""

    landmarks: np.ndarray
    root: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks (one presence vector a row) and the regression weights on them."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: list[bytes], window: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Presence vectors of all windows of the texts, and the text each window is from."""
    gap = b" " * max(ORDERS)
    sizes = np.array([len(t) + len(gap) for t in texts], dtype=np.int64)
    data = np.frombuffer(gap.join(texts) + gap * 2, dtype=np.uint8).astype(np.uint32)
    counts = -(-sizes // window)
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    position = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    row = np.repeat(np.cumsum(counts) - counts, sizes) + position // window
    row *= BUCKETS
    flags = np.zeros(len(owner) * BUCKETS, dtype=np.float32)
    code = np.zeros(len(position), dtype=np.uint32)
    for n in range(1, max(ORDERS) + 1):
        code = (code << np.uint32(8)) | data[n - 1:n - 1 + len(position)]
        if n in ORDERS:
            mixed = (code + np.uint32(n)) * np.uint32(2654435761)
            flags[row + (mixed >> np.uint32(32 - 13))] = 1
    return flags.reshape(len(owner), BUCKETS), owner


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared sequences over the geometric mean of the two texts' own counts."""
    scale = np.sqrt(left.sum(axis=1))[:, None] * np.sqrt(right.sum(axis=1))[None, :]
    return (left @ right.T) / np.maximum(scale, 1)


def prepare(text: str | None) -> bytes:
    """Lower-case letters with single spaces between words."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())


def cuts(data: bytes) -> list[bytes]:
    """What is learned of a prepared text: each of its windows, and two short cuts of every one."""
    found = []
    for start in range(0, len(data), LEARNED_BYTES):
        window = data[start:start + LEARNED_BYTES]
        at = zlib.crc32(window) % max(1, len(window) - 60)
        found += [window, window[at:at + 200], window[at:at + 40]]
    return [c for c in found if c.strip()]


def nystrom(examples: list[tuple[str, str]], landmarks: int) -> Space:
    """Choose landmarks among the cuts of (text, language) pairs, the languages in turn."""
    pieces = [(c, lang) for text, lang in examples for c in cuts(prepare(text))]
    if not pieces:
        return Space(np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0)))
    labels = np.array([lang for _, lang in pieces], dtype=object)
    rank = np.zeros(len(pieces), dtype=np.int64)  # place among the cuts of the same language
    for k, lang in enumerate(sorted(set(labels))):
        own = np.flatnonzero(labels == lang)
        rank[own] = np.random.default_rng(k).permutation(len(own))
    chosen = np.argsort(rank, kind="stable")[:landmarks]
    marks, _ = presence([pieces[i][0] for i in chosen], window=WINDOW_BYTES)
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(np.float64))
    use = values > 1e-6 * values.max()
    return Space(marks, vectors[:, use] / np.sqrt(values[use]))


def moments(space: Space, examples: Iterable[tuple[str, int, float]],
            languages: int) -> tuple[np.ndarray, np.ndarray]:
    """The two sums that the regression needs, over all cuts of (text, language, weight) rows.

    A text's weight is shared by its cuts. Sums of parts of the texts add up to
    those of all, so each task sends only these two small matrices.
    """
    size = space.root.shape[1]
    gram, cross = np.zeros((size, size)), np.zeros((size, languages))
    for text, lang, weight in examples:
        pieces = cuts(prepare(text))
        for start in range(0, len(pieces), 384):
            rows, _ = presence(pieces[start:start + 384], window=WINDOW_BYTES)
            at = kernel(rows, space.landmarks) @ space.root
            gram += weight / len(pieces) * (at.T @ at)
            cross[:, lang] += weight / len(pieces) * at.sum(axis=0)
    return gram, cross


def solve(space: Space, languages: tuple[str, ...], gram: np.ndarray, cross: np.ndarray,
          ridge: float = 1e-3) -> LanguageModel:
    """The ridge regression for each language against the rest."""
    solved = np.linalg.solve(gram + ridge * np.eye(len(gram)), cross)
    return LanguageModel(languages, space.landmarks, (space.root @ solved).astype(np.float32))


def fit(examples: list[tuple[str, str]], landmarks: int = 256) -> LanguageModel:
    """Learn from (text, language) pairs in this process; each language counts alike."""
    count = Counter(lang for _, lang in examples)
    languages = tuple(sorted(count))
    space = nystrom(examples, landmarks)
    return solve(space, languages, *moments(
        space, [(text, languages.index(lang), 1 / count[lang]) for text, lang in examples], len(languages)))


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share of the languages' positive scores."""
    has_letter = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    names = np.full(len(texts), UNDETERMINED, dtype=object)
    score = np.zeros(len(texts))
    if not model.languages:
        return names.tolist(), score
    for block in _blocks(np.flatnonzero(has_letter), texts):
        rows, owner = presence([data for _, data in block])
        scores = (kernel(rows, model.landmarks) @ model.weights) * np.sqrt(rows.sum(axis=1))[:, None]
        total = np.zeros((len(block), len(model.languages)))
        np.add.at(total, owner, scores)  # a text's windows count by what they hold
        at = [i for i, _ in block]
        positive = np.maximum(total, 0)
        names[at] = np.array(model.languages, dtype=object)[total.argmax(axis=1)]
        score[at] = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-12)
    return names.tolist(), np.clip(score, 0, 1)


def _blocks(places: np.ndarray, texts: list[str | None],
            most: int = 64 * WINDOW_BYTES) -> Iterator[list[tuple[int, bytes]]]:
    """The prepared texts at these places, in blocks of about ``most`` bytes."""
    block, held = [], 0
    for i in places.tolist():
        data = prepare(texts[i])
        if block and held + len(data) > most:
            yield block
            block, held = [], 0
        block.append((i, data))
        held += len(data)
    if block:
        yield block


def learn_languages(docs: DataFrame, usable: Column, per_language: int = 400,
                    landmarks: int = 256) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language, whole texts.

    The sample is the same whatever the partitioning: the rows with the smallest
    hash of id and text, repeated rows once. The landmarks are cut from one
    window of some of them. Tasks add up the regression's sums over all windows.
    """
    spark = docs.sparkSession
    labelled = (docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
                .select("lang", "text", F.xxhash64("doc_id", "text").alias("key")))
    by_hash = Window.partitionBy("lang").orderBy("key")
    chosen = (labelled.select("lang", "key").withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= per_language).groupBy("lang", "key").agg(F.min("place").alias("place")))
    stages: list[str] = []
    sample = materialize(labelled.join(F.broadcast(chosen), ["lang", "key"])
                         .dropDuplicates(["lang", "key"]).sortWithinPartitions("lang", "key"),
                         "language-sample", stages)
    count = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    languages = tuple(sorted(count))
    start = F.pmod("key", F.greatest(F.length("text") - LEARNED_BYTES, F.lit(1))).cast("int") + 1
    some = (sample.where(F.col("place") <= -(-landmarks // max(1, len(languages))))
            .select("lang", "key", F.substring("text", start, F.lit(LEARNED_BYTES)).alias("text")).collect())
    space = nystrom([(r.text, r.lang) for r in sorted(some, key=lambda r: (r.lang, r.key))], landmarks)
    shared = spark.sparkContext.broadcast(space)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((text, languages.index(lang), 1 / count[lang])
                for batch in batches for text, lang in zip(batch["text"], batch["lang"], strict=True))
        gram, cross = moments(shared.value, rows, len(languages))
        yield pd.DataFrame({"gram": [gram.tobytes()], "cross": [cross.tobytes()]})

    limit_batches(spark)
    sums = (sample.select("text", "lang").coalesce(16)
            .mapInPandas(add_up, "gram binary, `cross` binary").collect())
    remove_stages(spark, stages)
    size = space.root.shape[1]
    gram = sum((np.frombuffer(r["gram"]).reshape(size, size) for r in sums), np.zeros((size, size)))
    cross = sum((np.frombuffer(r["cross"]).reshape(size, -1) for r in sums if len(r["cross"])),
                np.zeros((size, len(languages))))
    return solve(space, languages, gram, cross)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0. So is every
    text if there was no labelled one to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: list(predict(shared.value, texts)), _FIELDS, keep)


def language_of(docs: DataFrame, model: LanguageModel) -> Column:
    """The predicted language of ``docs.text`` as a column; other columns stay in the JVM."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def guess(texts: pd.Series) -> pd.Series:
        return pd.Series(predict(shared.value, texts.tolist())[0], dtype=object)

    # A filter on the language would otherwise be pushed below it and predict a second time.
    return guess.asNondeterministic()(docs["text"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs, ~held_out())
    return (identify(docs, model, ["doc_id"])
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
