"""Centroids and clusters against plain numpy, and the cells' bounds against true distances."""

from __future__ import annotations

import hashlib

import numpy as np

from shopstream.llm import clustering

NAN = float("nan")


def brute_force(rows, k, rounds, scale):
    x = np.array([[int(np.floor(scale * c)) for c in v] for _, v in rows], dtype=np.int64)
    order = sorted(range(len(rows)), key=lambda i: (
        rows[i][0] is None, hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]].copy()
    for _ in range(rounds):
        best = ((x[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        for c in range(len(centroids)):
            if (best == c).any():
                centroids[c] = x[best == c].sum(axis=0) // (best == c).sum()
    away = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    best, inertia = away.argmin(axis=1), away.min(axis=1)
    return sorted((str(i), int(c), int(d), int(inertia[best == c].sum()), int(inertia.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), c, d in zip(rows, best, inertia, strict=True))


def test_clusters_equal_brute_force_with_ties_repeats_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(c) for c in rng.integers(-3, 4, 4)]) for i in range(150)]
    rows += rows[:20] + [(None, [1.5, -0.25, 9e3, 0.0]), (7, [0.1, 0.2, 0.3, 0.4])]
    odd = [(900, None), (901, [1.0] * 3), (902, [1.0, None, 1.0, 1.0]), (903, [1.0, NAN, 1.0, 1.0]),
           (904, [float("-inf")] * 4), (905, [1e300] * 4)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd],
                                  "vec_id long, embedding array<double>, cluster string")
    for k, rounds in ((5, 4), (300, 2)):
        found = clustering.cluster_vectors(table, k, rounds, width=4, scale=8)
        assert sorted((str(r[0]), *tuple(r)[1:]) for r in found.collect()) == brute_force(rows, k, rounds, 8)
    assert clustering.cluster_vectors(table.limit(0), width=4).count() == 0


def test_cells_bound_distances_and_decide_only_where_intervals_are_apart():
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(40 * (i % 3), 9, (400, 6)) for i in range(3)]).astype(np.int64)
    x[0] = 300
    stats = np.stack([np.full(6, len(x)), x.sum(0), (x**2).sum(0), x.min(0), x.max(0)], axis=1).astype(float)
    centroids = x[[5, 450, 900]]
    exact, _ = clustering.nearest_exactly(x, centroids)
    shares = []
    for bits in (2, 8):
        cells = clustering.Cells.fit(stats, bits)
        codes = cells.encode(x)
        at = np.arange(6)
        assert ((cells.low[codes, at] <= x) & (x <= cells.high[codes, at])).all()
        decided = clustering.nearest_by_cells(codes, cells.table(centroids))
        assert ((decided == exact) | (decided < 0)).all()
        shares.append((decided >= 0).mean())
    assert shares[0] < shares[1] > 0.5
