"""Approximate nearest neighbours by largest inner product.

Vectors are dealt over shards, and each shard gets a hierarchical navigable
small-world graph, kept as flat arrays: a node's neighbours on a layer are a row
of positions. A search starts at the top layer, which has few nodes, and on each
layer moves to ever nearer neighbours of the best nodes found so far. Every query
searches every shard, and the shards' best are merged.

For an inner product to behave like a distance, each indexed vector gets one more
component that brings all of them to the same length; the query has 0 there.
Equal vectors are indexed once and stand for the smallest of their ids.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.batches import read_table
from shopstream.sources.staging import materialize

LINKS = 24
BEAM = 96


@dataclass
class Graph:
    """Layers from the bottom up: the nodes on a layer and their neighbours, -1 for none."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int


def _beam(graph_vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best nodes found on one layer and their inner products, nearest first, for all queries."""
    many = len(queries)
    rows = np.arange(many)[:, None]
    nodes = np.full((many, width), -1, dtype=np.int64)
    near = np.full((many, width), -np.inf, dtype=np.float32)
    nodes[:, :start.shape[1]] = start
    near[:, :start.shape[1]] = np.einsum("qnd,qd->qn", graph_vectors[start], queries)
    seen = np.zeros((many, len(graph_vectors) + 1), dtype=bool)
    seen[rows, start] = True
    spent = nodes < 0
    step = min(4, width)
    while True:
        active = np.flatnonzero(~spent.all(axis=1))
        if not len(active):
            break
        waiting = np.where(spent[active], -np.inf, near[active])
        best = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        from_nodes = np.where(np.isfinite(np.take_along_axis(waiting, best, 1)),
                              nodes[active[:, None], best], -1)
        spent[active[:, None], best] = True
        found = np.where(from_nodes[:, :, None] < 0, -1, links[from_nodes]).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        product = np.einsum("qnd,qd->qn", graph_vectors[found], queries[active])
        product[found < 0] = -np.inf
        all_near = np.concatenate([near[active], product], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        near[active] = np.take_along_axis(all_near, order, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), order, 1)
        fresh = np.concatenate([spent[active], found < 0], axis=1)
        spent[active] = np.take_along_axis(fresh, order, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)


def _descend(graph: Graph, queries: np.ndarray, to_layer: int) -> np.ndarray:
    """The node from which each query enters ``to_layer``."""
    at = np.full((len(queries), 1), graph.entry)
    for layer in range(len(graph.layers) - 1, to_layer, -1):
        at = _beam(graph.vectors, graph.layers[layer], queries, at, 4)[0][:, :1]
    return at


def _connect(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, found: np.ndarray) -> None:
    """Link new nodes with those found and back; full rows keep diverse near neighbours."""
    sources = np.repeat(new, found.shape[1])
    targets = found.ravel()
    keep = (targets >= 0) & (targets != sources)
    pairs = np.stack([np.concatenate([sources[keep], targets[keep]]),
                      np.concatenate([targets[keep], sources[keep]])])
    touched, place = np.unique(pairs[0], return_inverse=True)
    order = np.argsort(place, kind="stable")
    bounds = np.append(np.searchsorted(place[order], np.arange(len(touched))), len(order))
    for i, node in enumerate(touched):
        own = np.unique(np.concatenate([links[node][links[node] >= 0],
                                        pairs[1][order[bounds[i]:bounds[i + 1]]]]))
        if len(own) > links.shape[1]:
            own = _diverse(vectors, int(node), own, links.shape[1])
        links[node] = -1
        links[node, :len(own)] = own


def _diverse(vectors: np.ndarray, node: int, own: np.ndarray, most: int) -> np.ndarray:
    """Nearest first, skipping those nearer to a chosen one than to the node; then the nearest skipped."""
    near = vectors[own] @ vectors[node]
    own = own[np.argsort(-near, kind="stable")][:3 * most]
    between = vectors[own] @ vectors[own].T
    near = vectors[own] @ vectors[node]
    blocked = np.zeros(len(own), dtype=bool)
    chosen = []
    for i in range(len(own)):
        if not blocked[i]:
            chosen.append(i)
            if len(chosen) == most:
                break
            blocked |= between[i] > near
    rest = [i for i in range(len(own)) if i not in set(chosen)]
    return own[(chosen + rest)[:most]]


def build_graph(vectors: np.ndarray, links: int = LINKS, beam: int = 64, seed: int = 0) -> Graph:
    """Insert the vectors in growing batches, each searched in the graph so far and in itself."""
    size = len(vectors)
    longest = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    extra = np.sqrt(np.maximum(longest.max() - longest, 0))
    points = np.concatenate([vectors, extra[:, None]], axis=1).astype(np.float32)
    height = np.floor(-np.log(1 - np.random.default_rng(seed).random(size)) / np.log(links)).astype(int)
    height[0] = max(height.max(), 0)
    layers = [np.full((size + 1, links * (2 if layer == 0 else 1)), -1, dtype=np.int32)
              for layer in range(height[0] + 1)]
    graph = Graph(np.concatenate([points, np.zeros((1, points.shape[1]), np.float32)]), layers, 0)
    done = 1
    while done < size:
        batch = np.arange(done, min(size, done + min(512, done)))
        for layer in range(height[batch].max(), -1, -1):
            new = batch[height[batch] >= layer]
            queries = points[new]
            found = _beam(graph.vectors, layers[layer], queries, _descend(graph, queries, layer),
                          beam)[0][:, :links]
            among = queries @ queries.T
            np.fill_diagonal(among, -np.inf)
            close = np.argsort(-among, axis=1, kind="stable")[:, :min(links // 2, len(new) - 1)]
            _connect(points, layers[layer], new, np.concatenate([found, new[close]], axis=1))
        done = batch[-1] + 1
    return graph


def search(graph: Graph, queries: np.ndarray, count: int, beam: int = BEAM) -> np.ndarray:
    """Positions of about the ``count`` largest inner products for each query, -1 for none."""
    wide = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
    block = max(1, min(512, (1 << 26) // len(graph.vectors)))
    return np.concatenate([
        _beam(graph.vectors, graph.layers[0], part, _descend(graph, part, 0), max(beam, count))[0]
        for part in (wide[i:i + block] for i in range(0, len(wide), block))])[:, :count]


def usable(vector: str = "embedding") -> Column:
    """Not null, not zero, and every component finite."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(value.isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))


def _upto(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, least_shards: int = 12,
            shard_rows: int = 100_000, query_block: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for rows of ``vectors(vec_id, embedding)``.

    Rows that match ``is_query`` are searched among all others. Vectors that are
    null, zero, or hold a null or non-finite component take no part. Ties go to
    the smaller id, and scores are computed in double precision. With few
    candidates a query gets fewer rows. Repeated rows count once, and rows without
    an id not at all. One task holds a shard, so their number
    grows with the table; blocks of queries spread the search.
    """
    rows = materialize(vectors.where(usable() & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
        is_query.alias("asks")), "vectors")
    shards = max(least_shards, -(-rows.count() // shard_rows))
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    members = (rows.select("vec_id", "embedding", F.dense_rank().over(alike).alias("copy"))
               .where(F.col("copy") <= count + 1)
               .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    dealt = members.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ids", key=lambda c: c.str[0], kind="stable")
        data = np.array(group["embedding"].tolist(), dtype=np.float64)
        stored = pickle.dumps((build_graph(data), data, [np.asarray(i) for i in group["ids"]]), 5)
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "graph": [stored]})

    graphs = materialize(dealt.groupBy("shard").applyInPandas(index, "shard long, graph binary"), "graphs")
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    blocks = max(1, -(-queries.count() // query_block))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
             .withColumn("shard", F.explode(_upto(shards))))
    offered = graphs.withColumn("block", F.explode(_upto(blocks)))

    def look_up(asking: pd.DataFrame, offer: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"query_id": [], "found": []}), *_answers(asking, offer, count)])

    best = (asked.groupBy("shard", "block").cogroup(offered.groupBy("shard", "block"))
            .applyInPandas(look_up, "query_id long, found array<struct<score:double,vec_id:long>>"))
    merged = best.groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    nearest_first = F.slice(F.array_sort(F.transform("found", lambda x: F.struct(
        (-x["score"]).alias("away"), x["vec_id"].alias("vec_id")))), 1, count)
    return (merged.select("query_id", F.posexplode(nearest_first).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id",
                    (-F.col("hit.away")).alias("score")))


def _answers(asking: pd.DataFrame, offer: pd.DataFrame, count: int) -> Iterator[pd.DataFrame]:
    """The ``count`` best ids of one shard for each query, the query's own left out."""
    if not len(asking) or not len(offer):
        return
    graph, data, ids = pickle.loads(offer["graph"].iloc[0])
    queries = np.array(asking["embedding"].tolist(), dtype=np.float64)
    found = []
    for query, own, places in zip(queries, asking["query_id"], search(graph, queries, count + 1),
                                  strict=True):
        places = places[places >= 0]
        scores = np.einsum("nd,d->n", data[places], query)
        hits = [(-score, int(i)) for place, score in zip(places, scores.tolist(), strict=True)
                for i in ids[place] if i != own]
        found.append([{"score": -s, "vec_id": i} for s, i in sorted(hits)[:count]])
    yield pd.DataFrame({"query_id": asking["query_id"].to_numpy(), "found": found})


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
