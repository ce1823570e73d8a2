"""Clustering vectors around centroids, with a VA-file in front of the full vectors.

Vectors are scaled to whole numbers, so sums and distances are exact and reruns
agree. A second, smaller table holds each vector's cells: every dimension is cut
into at most 256 ranges, and a vector keeps one byte for each. For a centroid, a
lookup table gives the smallest and largest distance that each cell allows, and
their sums bound the distance to the whole vector. A round reads the cells alone
and fetches a full vector only where the intervals of two centroids overlap or
where the vector moved: sums of clusters change by what enters and leaves them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.batches import read_table
from shopstream.sources.staging import materialize, remove_stages

# Scaled components stay below this, so that distances fit into 64 bits.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Cells:
    """The ranges of each dimension: all whole numbers from ``low`` to ``high``, by cell."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, stats: np.ndarray, bits: int) -> Cells:
        """Even ranges over three deviations around the mean; the outer ones reach all values.

        ``stats`` has a row for each dimension: count, sum, sum of squares, least, largest.
        """
        count, total, squares, least, largest = stats.T
        mean = total / count
        spread = 3 * np.sqrt(np.maximum(squares / count - mean**2, 0)) + 1
        steps = np.linspace(-1, 1, (1 << bits) - 1)[:, None]
        edges = np.clip(np.floor(mean + steps * spread), least, largest + 1).astype(np.int64)
        return cls(np.vstack([least.astype(np.int64), edges]),
                   np.vstack([edges - 1, largest.astype(np.int64)]))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The cell number of every component."""
        return np.stack([np.searchsorted(self.low[1:, j], vectors[:, j], side="right")
                         for j in range(vectors.shape[1])], axis=1).astype(np.uint8)

    def table(self, centroids: np.ndarray) -> np.ndarray:
        """Bounds of each cell's part of the distance: dimension, cell, then centroids' least and largest.

        The square of the component itself is left out. It is the same for every
        centroid, and without it the intervals are narrower.
        """
        middle = (self.low[0] + self.high[-1]) // 2
        at = (centroids - middle).T[:, None, :]
        ends = [at * at - 2 * at * (edge - middle).T[:, :, None] for edge in (self.low, self.high)]
        return np.concatenate([np.minimum(*ends), np.maximum(*ends)], axis=2)


def nearest_by_cells(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The nearest centroid where the cells alone decide it, else -1."""
    bounds = np.zeros((len(codes), table.shape[2]), dtype=np.int64)
    for j in range(codes.shape[1]):
        bounds += table[j][codes[:, j]]
    least, largest = np.split(bounds, 2, axis=1)
    rivals = (least <= largest.min(axis=1, keepdims=True)).sum(axis=1)
    return np.where(rivals == 1, largest.argmin(axis=1), -1)


def nearest_exactly(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid, ties to the smaller number, and its squared distance."""
    away = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(away)), best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _statistics(vectors: DataFrame, width: int) -> np.ndarray:
    """Count, sum, sum of squares, least and largest of every dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            if len(x):
                yield pa.RecordBatch.from_pydict({
                    "dim": np.arange(width), "count": np.full(width, float(len(x))),
                    "total": x.sum(axis=0).astype(float), "squares": (x.astype(float) ** 2).sum(axis=0),
                    "least": x.min(axis=0).astype(float), "largest": x.max(axis=0).astype(float)})

    parts = vectors.select("vector").mapInArrow(
        run, "dim long, count double, total double, squares double, least double, largest double")
    rows = parts.groupBy("dim").agg(F.sum("count"), F.sum("total"), F.sum("squares"), F.min("least"),
                                    F.max("largest")).orderBy("dim").collect()
    return np.array([tuple(r)[1:] for r in rows], dtype=float)


def _encoded(vectors: DataFrame, cells: Cells, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = cells.encode(_matrix(batch.column(1), width))
            yield pa.RecordBatch.from_pydict(
                {"row": batch.column(0), "cells": pa.array([c.tobytes() for c in codes], pa.binary())})

    return vectors.select("row", "vector").mapInArrow(run, "row long, cells binary")


def _unsettled(encoded: DataFrame, cells: Cells, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Rows whose cells don't show that they stay with their centroid."""
    tables, width = [cells.table(c) for c in (before, after)], before.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, width)
            old, new = (nearest_by_cells(codes, t) for t in tables)
            yield batch.select(["row"]).filter(pa.array((old < 0) | (new < 0) | (old != new)))

    return encoded.select("row", "cells").mapInArrow(run, "row long")


def _moves(vectors: DataFrame, before: np.ndarray | None, after: np.ndarray) -> np.ndarray:
    """What each cluster's sums and count gain and lose; without ``before``, all is gained."""
    k, width = after.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, width + 1), dtype=np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), width)
            x = np.hstack([x, np.ones((len(x), 1), dtype=np.int64)])
            for centroids, sign in ((before, -1), (after, 1)):
                if centroids is not None:
                    best, _ = nearest_exactly(x[:, :-1], centroids)
                    change += sign * np.stack([x[best == c].sum(axis=0) for c in range(k)])
        cluster, dim = np.nonzero(change)
        yield pa.RecordBatch.from_pydict(
            {"cluster": cluster, "dim": dim, "change": change[cluster, dim]})

    parts = vectors.select("vector").mapInArrow(run, "cluster long, dim long, change long")
    total = np.zeros((k, width + 1), dtype=np.int64)
    for r in parts.groupBy("cluster", "dim").agg(F.sum("change").alias("change")).collect():
        total[r["cluster"], r["dim"]] = r["change"]
    return total


def find_centroids(vectors: DataFrame, first: np.ndarray, rounds: int, bits: int = 8) -> np.ndarray:
    """Lloyd's rounds over ``vectors(row, vector)``, a stored table, from the ``first`` centroids.

    A centroid becomes the floor of its vectors' mean; one without vectors stays.
    """
    made: list[str] = []
    cells = Cells.fit(_statistics(vectors, first.shape[1]), bits)
    encoded = materialize(_encoded(vectors, cells, first.shape[1]), "cells", made)
    before, centroids, sums = None, first, np.zeros((len(first), first.shape[1] + 1), dtype=np.int64)
    for _ in range(rounds):
        fetched = vectors if before is None else vectors.join(
            _unsettled(encoded, cells, before, centroids), "row", "left_semi")
        sums = sums + _moves(fetched, before, centroids)
        count = sums[:, -1:]
        before, centroids = centroids, np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)
        if (before == centroids).all():
            break
    remove_stages(vectors.sparkSession, made)
    return centroids


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, away = nearest_exactly(_matrix(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch.column(0), "cluster": best.astype(np.int32), "distance": away})

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(table: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64,
                    scale: int = 1024, seed: str = "3") -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    A component x counts as floor(scale * x). Clusters start at the vectors with the
    smallest hashes of seed and id. Vectors without exactly ``width`` components, with
    null or non-finite ones, or with one of 2^26 or more after scaling take no part.
    Repeated rows and rows without an id do, but the latter start no cluster while
    others can. With fewer vectors than ``clusters``, each starts one; an empty table
    gives an empty result.
    """
    spark, made = table.sparkSession, []
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    vectors = materialize(table.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        whole.alias("vector")), "vectors", made)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(key.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        remove_stages(spark, made)
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = find_centroids(vectors, np.array([r["vector"] for r in first], dtype=np.int64), rounds)
    assigned = materialize(_assigned(vectors, centroids), "clusters")
    remove_stages(spark, made)
    sums = {r["cluster"]: r["total"] for r in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
