"""Near-duplicate documents by SimHash, joined through vantage-point trees.

Each text becomes a 64-bit fingerprint. Two fingerprints that differ in at most
``distance`` bits are linked, and linked documents form a group. The pairs are
exact: if at most 2k+1 bits differ, one half of the fingerprint has at most k
of them. So each half gets a tree of vantage points, searched with radius k
only. At a vantage point the fingerprints within the split radius go one way
and the others the other way; by the triangle inequality only those at the k
distances just beyond the radius must go both ways. The leaves are the shards
of the join. Within one, no pair is written out: each linked fingerprint is
tied to the first of its group, so a group of any size gives one link a member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.batches import map_texts, read_table
from shopstream.llm.components import connected_components
from shopstream.sources.staging import materialize

LOCAL_LEAF = 1024


def simhash(text: str | None, words: int = 3) -> int:
    """Majority bits of the shingles' hashes, as a signed 64-bit number.

    A-Z are lowered, words are split at ASCII white space. A text with fewer
    words than a shingle is one shingle; without any word the result is 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    count = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * count > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(docs: DataFrame, keep: list[str], words: int = 3) -> DataFrame:
    """The ``keep`` columns with the SimHash of ``text`` as ``bits``."""
    return map_texts(docs, lambda texts: [[simhash(t, words) for t in texts]],
                     [T.StructField("bits", T.LongType())], keep)


@dataclass(frozen=True)
class Node:
    """Fingerprints within ``radius`` of ``point`` go ``near``; a leaf has a number only."""

    leaf: int = -1
    point: int = 0
    radius: int = 0
    near: Node | None = None
    far: Node | None = None


def _split(points: np.ndarray, slack: int, rng: np.random.Generator) -> tuple[int, int] | None:
    """The vantage point and radius that leave the smallest larger part, or None."""
    best, found = 0.85 * len(points), None
    for point in rng.choice(points, size=min(8, len(points)), replace=False):
        upto = np.cumsum(np.bincount(np.bitwise_count(points ^ point), minlength=34))
        for radius in range(33 - slack):
            larger = max(upto[radius + slack], upto[-1] - upto[radius])
            if larger < best:
                best, found = larger, (int(point), radius)
    return found


def _parts(points: np.ndarray, point: int, radius: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    away = np.bitwise_count(points ^ np.uint32(point)).astype(np.int64)
    return np.flatnonzero(away <= radius + slack), np.flatnonzero(away > radius)


def plant(sample: np.ndarray, leaf_size: float, slack: int, seed: int = 0) -> tuple[Node, int]:
    """A tree whose leaves hold at most ``leaf_size`` of the sample where it can be split."""
    rng, leaves = np.random.default_rng(seed), 0

    def grow(points: np.ndarray, depth: int) -> Node:
        nonlocal leaves
        found = _split(points, slack, rng) if len(points) > leaf_size and depth < 40 else None
        if found is None:
            leaves += 1
            return Node(leaf=leaves - 1)
        near, far = _parts(points, *found, slack)
        return Node(point=found[0], radius=found[1], near=grow(points[near], depth + 1),
                    far=grow(points[far], depth + 1))

    return grow(sample, 0), leaves


def route(node: Node, points: np.ndarray, rows: np.ndarray,
          slack: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows that each leaf gets; a row near a boundary reaches more than one."""
    if not len(rows):
        return
    if node.leaf >= 0:
        yield node.leaf, rows
        return
    near, far = _parts(points[rows], node.point, node.radius, slack)
    yield from route(node.near, points, rows[near], slack)
    yield from route(node.far, points, rows[far], slack)


def link(bits: np.ndarray, half: np.ndarray, distance: int, slack: int) -> np.ndarray:
    """For each fingerprint, the smallest position in its group; positions are in input order."""
    label = np.arange(len(bits))
    tree, _ = plant(half, LOCAL_LEAF, slack)
    for _, rows in route(tree, half, np.arange(len(bits)), slack):
        own = bits[rows]
        for start in range(0, len(rows), 256):
            close = np.bitwise_count(own[start:start + 256, None] ^ own[None, start:]) <= distance
            for i in np.flatnonzero(close.sum(axis=1) > 1):
                roots = label[rows[start + np.flatnonzero(close[i])]]
                if (first := roots.min()) != roots.max():
                    label[np.isin(label, roots)] = first
    return label


def halves(bits: np.ndarray) -> list[np.ndarray]:
    whole = bits.astype(np.int64).view(np.uint64)
    return [(whole >> np.uint64(32)).astype(np.uint32), whole.astype(np.uint32)]


def near_links(points: DataFrame, distance: int = 3, shard_rows: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that join all of ``points(bits, first)`` within ``distance``.

    ``bits`` must not repeat; ``first`` names a point. The trees are laid out on
    a sample that grows with the points, from 20,000 to 2 million, so that their leaves
    do, too. All points are routed through them.
    """
    spark, slack = points.sparkSession, distance // 2
    total = points.count()
    sample_rows = min(max(20_000, 8 * total // shard_rows), 2_000_000)
    rows = points.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(sample_rows).collect()
    sample = halves(np.array([r.bits for r in rows], dtype=np.int64))
    leaf = max(8.0, shard_rows * len(rows) / max(total, 1))
    trees, shift = [], 0
    for part in sample:
        tree, leaves = plant(part, leaf, slack)
        trees.append((tree, shift))
        shift += leaves
    shared = spark.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, shards, sides = [], [], []
            for side, half in enumerate(halves(batch["bits"].to_numpy())):
                tree, first = shared.value[side]
                for leaf, at in route(tree, half, np.arange(len(batch)), slack):
                    rows.append(at)
                    shards.append(np.full(len(at), first + leaf))
                    sides.append(np.full(len(at), side))
            if rows:
                yield batch.iloc[np.concatenate(rows)].assign(
                    shard=np.concatenate(shards), side=np.concatenate(sides))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first", kind="stable")
        bits, first = group["bits"].to_numpy(), group["first"].to_numpy()
        label = link(bits.view(np.uint64), halves(bits)[group["side"].iloc[0]], distance, slack)
        tied = label != np.arange(len(label))
        return pd.DataFrame({"a": first[label[tied]], "b": first[tied]})

    dealt = points.select("bits", "first").mapInPandas(
        deal, "bits long, first long, shard long, side long")
    return dealt.groupBy("shard").applyInPandas(join, "a long, b long")


def _groups(marked: DataFrame, distance: int) -> DataFrame:
    """``bits``, ``group`` and ``component_id``: the groups that links join, and their smallest ids.

    A group is named by one of its fingerprints, since ids may be missing or repeat.
    """
    points = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "points")
    roots = connected_components(near_links(points.select("bits", F.col("bits").alias("first")), distance))
    grouped = materialize(points.join(roots, points["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("group")), "groups")
    return grouped.select("bits", "group").join(
        grouped.groupBy("group").agg(F.min("first").alias("component_id")), "group")


def group_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest id reachable over links.

    Null and empty texts share fingerprint 0 and are linked like any other.
    Repeated rows give repeated rows with one component. A component without any id
    has a null ``component_id``.
    """
    marked = materialize(fingerprint(docs, ["doc_id"], words), "simhash")
    return marked.join(_groups(marked, distance), "bits").select("doc_id", "bits", "component_id")


def with_position(docs: DataFrame) -> DataFrame:
    """The documents with ``_file`` and ``_row``, which name a row each time the table is read.

    Tables that no Parquet files hold are stored first.
    """
    try:
        return docs.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    except AnalysisException:
        return materialize(docs.withColumns(
            {"_file": F.lit(0).cast("long"), "_row": F.monotonically_increasing_id()}), "numbered")


def keep_one_of_each(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates, and every text without any.

    The row with the smallest id stays, one without an id only if there is no other; a
    hash of the text settles ties. Different texts that share an id are judged apart.
    """
    rows = with_position(docs)
    marked = materialize(fingerprint(rows.withColumn("_text", F.xxhash64("text")),
                                     ["doc_id", "_text", "_file", "_row"], words), "simhash")
    best = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_text", "_file", "_row")).alias("best")
    kept = marked.join(_groups(marked, distance), "bits").groupBy("group").agg(best)
    return (rows.join(kept.select("best._file", "best._row"), ["_file", "_row"], "left_semi")
            .select(*docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = group_near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")
