"""The trie of conversation beginnings: who shares which first turns, and what sharing saves.

A conversation becomes a path of fixed-size turn keys. Paths are sorted over the
cluster and cut into shards of neighbouring paths, so a beginning that very many
conversations share spreads over as many shards as it needs. Each shard packs
its paths into a double-array trie over dense turn ids: from state s, turn c
leads to slot BASE[s] + c, if CHECK there names s. Walking all paths through it
gives the nodes and their counts. Only nodes on a shard's first and last path can
occur in other shards, too; their parts are merged over all shards, and the rest
are final where they were made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sources.staging import materialize, remove_stages

# A turn's key: 16 bytes of hash and 4 with the length of its text.
KEY = 20
IDS_IN_A_ROW = 4096

ENDS = "path binary, first long, members long, ids string"
COUNTS = ("members", "children", "leaves", "shared_bytes", "own_bytes")
NODES = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, edge boolean, "
         + ", ".join(f"{c} long" for c in COUNTS) + ", ends_sha256 string")


@dataclass
class DoubleArray:
    """BASE and CHECK of a trie over dense codes; slot 0 is the root."""

    base: np.ndarray = field(default_factory=lambda: np.zeros(1024, dtype=np.int64))
    check: np.ndarray = field(default_factory=lambda: np.where(np.arange(1024) == 0, 0, -1))
    used: int = 1
    fresh: int = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def add_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give states their children: distinct pairs, sorted by parent, whose parents have none yet."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[starts, len(parents)])
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            self._place(parents[start], codes[start:start + size])
        single = starts[sizes == 1]
        self.used += len(parents)
        self._reserve(self.used)
        slots = np.flatnonzero(self.check < 0)[:len(single)]
        self.base[parents[single]] = slots - codes[single]
        self.check[slots] = parents[single]

    def _place(self, parent: int, codes: np.ndarray) -> None:
        """The lowest free slots that fit all codes at once; gaps are left for single children."""
        offsets = codes - codes[0]
        while True:
            self._reserve(self.fresh + int(offsets[-1]) + 1)
            if (self.check[self.fresh + offsets] < 0).all():
                break
            self.fresh += 1
        self.base[parent] = self.fresh - codes[0]
        self.check[self.fresh + offsets] = parent
        self.fresh += 1

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The slots that ``codes`` lead to, -1 where a state has no such child."""
        slots = self.base[states] + codes
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == states), slots, -1)


def dense_codes(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Dense turn ids of sorted paths, one after another, and where each path starts.

    Ids follow the first place of a turn by depth and path, so that the turns after
    one beginning mostly have ids close together.
    """
    lengths = np.array([len(p) // KEY for p in paths], dtype=np.int64)
    starts = np.r_[0, np.cumsum(lengths)]
    keys = np.frombuffer(b"".join(paths), dtype=f"V{KEY}")
    _, first, turn = np.unique(keys, return_index=True, return_inverse=True)
    depth = np.arange(len(keys)) - np.repeat(starts[:-1], lengths)
    order = np.lexsort((first, depth[first]))
    ids = np.empty(len(first), dtype=np.int64)
    ids[order] = np.arange(len(first))
    return ids[turn], starts


def build_trie(codes: np.ndarray, starts: np.ndarray) -> DoubleArray:
    """Pack the paths level by level."""
    trie, lengths = DoubleArray(), np.diff(starts)
    states, alive = np.zeros(len(lengths), dtype=np.int64), np.flatnonzero(lengths > 0)
    depth = 0
    while len(alive):
        turn = codes[starts[alive] + depth]
        pairs = np.unique(np.stack([states[alive], turn], axis=1), axis=0)
        trie.add_children(pairs[:, 0], pairs[:, 1])
        states[alive] = trie.step(states[alive], turn)
        depth += 1
        alive = alive[lengths[alive] > depth]
    return trie


def shard_nodes(paths: list[bytes], first: np.ndarray, members: np.ndarray, ends: list[str]) -> dict:
    """The nodes of distinct sorted paths, as columns of ``NODES``.

    A node on the first or last path is an ``edge``. It counts nothing of children
    that are edges as well, since those may have more members in other shards.
    """
    codes, starts = dense_codes(paths)
    trie, lengths = build_trie(codes, starts), np.diff(starts)
    size = len(trie.check)
    out = {c: np.zeros(size, dtype=np.int64) for c in COUNTS}
    depth, least = np.full(size, -1), np.full(size, np.iinfo(np.int64).max)
    edge, ended, levels = np.zeros(size, dtype=bool), np.full(size, -1), []
    states, alive, level = np.zeros(len(paths), dtype=np.int64), np.arange(len(paths)), 0
    text_bytes = np.frombuffer(b"".join(paths), dtype=np.uint8).reshape(-1, KEY)[:, -4:].copy().view(">u4")[:, 0]
    while len(alive):
        if level:
            turns = starts[alive] + level - 1
            states[alive] = trie.step(states[alive], codes[turns])
            out["own_bytes"][states[alive]] = text_bytes[turns]
        here = states[alive]
        levels.append(np.unique(here))
        depth[levels[-1]] = level
        np.add.at(out["members"], here, members[alive])
        np.minimum.at(least, here, first[alive])
        edge[here[(alive == 0) | (alive == len(paths) - 1)]] = True
        done = alive[lengths[alive] == level]
        ended[states[done]] = done
        alive, level = alive[lengths[alive] > level], level + 1
    for nodes in reversed(levels):
        inner = nodes[~edge[nodes]]
        out["leaves"][inner] += out["children"][inner] == 0
        out["shared_bytes"][inner] += (out["members"][inner] - 1) * out["own_bytes"][inner]
        inner = inner[depth[inner] > 0]
        parents = trie.check[inner]
        np.add.at(out["children"], parents, 1)
        for name in ("leaves", "shared_bytes"):
            np.add.at(out[name], parents, out[name][inner])
    nodes = np.concatenate(levels)
    keys = _edge_keys(trie, codes, starts, paths)
    parent = np.where(depth[nodes] > 0, trie.check[nodes], -1)
    named = (parent >= 0) & ~edge[parent]
    return {"key": [keys.get(n) for n in nodes.tolist()],
            "parent_key": [keys.get(n) for n in parent.tolist()], "depth": depth[nodes],
            "conv_id": pa.array(least[nodes]),
            "parent_conv_id": pa.array(least[parent], mask=~named), "edge": edge[nodes],
            **{name: values[nodes] for name, values in out.items()},
            "ends_sha256": [ends[i] if i >= 0 else None for i in ended[nodes].tolist()]}


def _edge_keys(trie: DoubleArray, codes: np.ndarray, starts: np.ndarray, paths: list[bytes]) -> dict:
    """Names that edges bear in all shards: hashes of the turns that lead to them."""
    keys = {}
    for i in {0, len(paths) - 1}:
        state, digest = np.zeros(1, dtype=np.int64), hashlib.sha256()
        keys[0] = digest.digest()
        for depth in range(len(paths[i]) // KEY):
            at = starts[i] + depth
            state = trie.step(state, codes[at:at + 1])
            digest.update(paths[i][depth * KEY:(depth + 1) * KEY])
            keys[int(state[0])] = digest.digest()
    return keys


def merge_edges(edges: list[dict]) -> list[dict]:
    """One row for each edge over all shards, with what its subtree counts."""
    merged: dict[bytes, dict] = {}
    for e in edges:
        m = merged.setdefault(e["key"], {**e, **dict.fromkeys(COUNTS, 0)})
        m["conv_id"] = min(m["conv_id"], e["conv_id"])
        m["ends_sha256"] = m["ends_sha256"] or e["ends_sha256"]
        for name in COUNTS[:-1]:
            m[name] += e[name]
        m["own_bytes"] = e["own_bytes"]
    for m in sorted(merged.values(), key=lambda m: -m["depth"]):
        m["leaves"] += m["children"] == 0
        m["shared_bytes"] += (m["members"] - 1) * m["own_bytes"]
        if m["parent_key"] is not None:
            parent = merged[m["parent_key"]]
            m["parent_conv_id"] = parent["conv_id"]
            parent["children"] += 1
            for name in ("leaves", "shared_bytes"):
                parent[name] += m[name]
    return list(merged.values())


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the keys of its turns in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text)
    key = F.concat(F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
                                 .cast("binary"))), F.unhex(F.lpad(F.hex(size), 8, "0")))
    keyed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), key.alias("key")).alias("turn"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    ordered = F.array_sort(F.collect_list("turn"))
    return keyed.groupBy("conv_id").agg(F.unhex(F.array_join(
        F.transform(ordered, lambda t: F.hex(t["key"])), "")).alias("path"))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversations, up to 4,096 with one path as a row that lists their ids."""
    held: list[int] = []
    path, rows = None, []

    def flush() -> None:
        if held:
            rows.append({"path": path, "first": held[0], "members": len(held), "ids": ",".join(map(str, held))})
            held.clear()

    for batch in batches:
        for here, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if here != path or len(held) == IDS_IN_A_ROW:
                flush()
            path = here
            held.append(conv)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _arrow_schema(ENDS))
            rows.clear()
    flush()
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _arrow_schema(ENDS))


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, whose rows of ``ENDS`` come sorted by path and first id."""
    paths, first, members, ends, digest = [], [], [], [], None
    for batch in batches:
        for path, conv, count, ids in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if not paths or path != paths[-1]:
                if digest:
                    ends.append(digest.hexdigest())
                paths.append(path)
                first.append(conv)
                members.append(0)
                digest = hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
            members[-1] += count
    if paths:
        ends.append(digest.hexdigest())
        nodes = shard_nodes(paths, np.array(first), np.array(members), ends)
        yield pa.RecordBatch.from_pydict(nodes, _arrow_schema(NODES))


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _shards(turns: int, partitions: int) -> int:
    """Shards of at least 20,000 turns, and of 500,000 at most whatever the partitions."""
    return max(min(turns // 20_000, partitions), turns // 500_000) + 1


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    names more by ``conv_id``, which may have no turn. Turns go by number, null first;
    equal numbers go by a hash of role and text. Null roles and texts count as empty.
    Turns without a ``conv_id`` belong to no conversation and are left out. Repeated
    rows are turns of their own. Without conversations there is no row.

    Columns: ``conv_id``, the smallest member; ``depth`` in turns; ``parent_conv_id``,
    the parent's ``conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves`` below or
    at the node; ``saved_tokens``, the bytes of text that storing each turn of the
    subtree once saves; ``ends_sha256``, a hash of the sorted ids that end there.
    The turn keys of one conversation, 20 bytes each, must fit into a task.
    """
    spark, made = turns.sparkSession, []
    paths = materialize(conversation_paths(turns, conversations), "paths", made)
    total = paths.agg(F.sum(F.octet_length("path") / KEY)).first()[0] or 0
    shards = _shards(int(total), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ends = materialize(
        paths.select("path", "conv_id").repartitionByRange(shards, "path", "conv_id")
        .sortWithinPartitions("path", "conv_id").mapInArrow(_fold, ENDS), "ends", made)
    nodes = materialize(
        ends.repartitionByRange(shards, "path").sortWithinPartitions("path", "first")
        .mapInArrow(_shard, NODES), "nodes")
    # Two paths a shard, whatever the number of conversations.
    edges = merge_edges([r.asDict() for r in nodes.where("edge").collect()])
    merged = spark.createDataFrame([tuple(e.values()) for e in edges], NODES)
    remove_stages(spark, made)
    above = F.broadcast(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above")))
    inner = nodes.where(~F.col("edge")).join(above, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return inner.select(*merged.columns).unionByName(merged).select(
        "conv_id", "depth", "parent_conv_id", F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("shared_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
