"""The ids of all loaded events, in buckets, so that a load finds known ids cheaply.

An id's hash names its bucket. Every load adds its ids as one file a bucket, and
Spark reads the whole as a bucketed table: a load's few ids are dealt to the
buckets, and the history is joined where it lies, without a shuffle. Buckets
that none of the load's ids fall into are not opened.

Without an index, loads compare their ids with the event table itself.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.sources.warehouse import Warehouse, new_load_token

TABLE = "loaded_ids"
# Off, a join on bucket and id takes a table bucketed by the first as it lies. Elsewhere it
# stays on, since joins dealt by some of their keys only can be skewed.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
IDS_IN_A_BUCKET = 5_000_000


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")


@contextlib.contextmanager
def _table_name(warehouse: Warehouse) -> Iterator[str]:
    """A name in the session's catalog for the time of one use; the files stay."""
    name = f"ids_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        warehouse.spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextlib.contextmanager
def _setting(warehouse: Warehouse, key: str, value: str) -> Iterator[None]:
    before = warehouse.spark.conf.get(key)
    warehouse.spark.conf.set(key, value)
    try:
        yield
    finally:
        warehouse.spark.conf.set(key, before)


def _write(warehouse: Warehouse, events: DataFrame, load_id: str, buckets: int) -> str:
    path = warehouse.new_folder(TABLE, load_id)
    ids = events.select("event_id", bucket_of(buckets).alias("id_bucket"))
    with _table_name(warehouse) as name:
        (ids.repartition(buckets, "id_bucket").write.bucketBy(buckets, "id_bucket").sortBy("event_id")
         .option("path", path).saveAsTable(name))
    return path


def build_id_index(warehouse: Warehouse, ids_in_a_bucket: int = IDS_IN_A_BUCKET) -> int:
    """Index all loaded events, in place of an earlier index; returns the number of buckets."""
    events = warehouse.read("raw_events")
    buckets = events.count() // ids_in_a_bucket + 8
    with warehouse.transaction():
        path = _write(warehouse, events, new_load_token("index"), buckets)
        warehouse.include(TABLE, path, warehouse.sources(TABLE))
        warehouse.change(id_buckets=buckets)
    return buckets


def add_ids(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Add a load's new events to the index, if there is one."""
    if buckets := warehouse.snapshot().id_buckets:
        path = _write(warehouse, events, load_id, buckets)
        warehouse.include(TABLE, path, warehouse.sources(TABLE, load_id))


@contextlib.contextmanager
def indexed_ids(warehouse: Warehouse, candidates: DataFrame,
                exclude_load: str | None = None) -> Iterator[DataFrame]:
    """``event_id`` and ``id_bucket`` of loaded events, from the candidates' buckets.

    Join on both columns, and finish before the block ends. ``exclude_load`` leaves
    out what one load added.
    """
    buckets = warehouse.snapshot().id_buckets
    hit = [r[0] for r in candidates.select(bucket_of(buckets)).distinct().collect()]
    own = warehouse.sources(TABLE, exclude_load) if exclude_load else []
    parts = [p for p in warehouse.sources(TABLE) if p not in own]
    with _table_name(warehouse) as name, _setting(warehouse, ALL_KEYS, "false"):
        warehouse.spark.sql(
            f"CREATE TABLE {name} (event_id STRING, id_bucket INT, part INT) USING parquet "
            f"PARTITIONED BY (part) CLUSTERED BY (id_bucket) SORTED BY (event_id) INTO {buckets} BUCKETS "
            f"LOCATION '{warehouse.root}/tables/{TABLE}'")
        if parts:
            listed = " ".join(f"PARTITION (part={i}) LOCATION '{p}'" for i, p in enumerate(parts))
            warehouse.spark.sql(f"ALTER TABLE {name} ADD {listed}")
        ids = warehouse.spark.table(name).select("event_id", "id_bucket")
        yield ids if len(hit) == buckets else ids.where(F.col("id_bucket").isin(hit))
