"""Sharding a corpus into parts of nearly equal size, copies kept together.

Longest-processing-time scheduling: groups that must stay together are sorted
by size, and each goes to the shard with the least load so far, which a heap
finds. Documents with equal text form a group. Every group that holds at least a
65,536th of the corpus is placed by itself; there can't be more of them than that.
The many small ones are dealt into as many bundles by a hash of their text. So the
schedule has a bounded length however large the corpus is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.batches import read_table
from shopstream.llm.numbering import number_rows
from shopstream.sources.staging import materialize

BUNDLES = 1 << 16


def schedule(sizes: dict, shards: int) -> dict:
    """Largest first, each to the least loaded shard; ties go to the smaller number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 8, bundles: int = BUNDLES) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0 in each shard).

    A document's size is its UTF-8 bytes plus 1, so null and empty texts weigh
    1. Null texts count as empty ones. Equal texts always share a shard, repeated
    rows included, so a group above the mean load makes its shard the largest.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(data).cast("long") + 1).alias("size"),
        F.crc32(data.cast("binary")).alias("text_crc32"),
        F.xxhash64(data).alias("group")), "sizes")
    whole = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod("group", F.lit(bundles))
    large = F.col("load") * bundles >= whole
    loads = (rows.groupBy("group").agg(F.sum("size").cast("double").alias("load"))
             .groupBy(F.when(large, F.col("group")).alias("group"), F.when(~large, bundle).alias("bundle"))
             .agg(F.sum("load").cast("long").alias("load")).collect())  # at most twice the bundles
    placed = schedule({(r["bundle"] is None, r["group"] or r["bundle"] or 0): r["load"] for r in loads}, shards)
    single, shared = (docs.sparkSession.createDataFrame(
        [(key, shard) for (alone, key), shard in placed.items() if alone == wanted], schema)
        for wanted, schema in ((True, "group long, alone int"), (False, "bundle long, together int")))
    dealt = (rows.join(F.broadcast(single), "group", "left").withColumn("bundle", bundle)
             .join(F.broadcast(shared), "bundle", "left")
             .withColumn("shard", F.coalesce("alone", "together")))
    return (number_rows(dealt, "shard", "doc_id", "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of the documents with nearly equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
