"""Running numpy code over texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 1 << 22
BATCH_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def limit_batches(spark: SparkSession) -> None:
    """Send few rows at a time to Python, since each may hold a long text.

    Spark's default of 10,000 rows suits numbers; with texts, a batch and its copies
    in Python take several hundred MB. The setting stays for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def bounded(batch: pa.RecordBatch, column: int, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``chunk_bytes`` of text, or one row."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and held + size > chunk_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(df: DataFrame, compute: Callable[..., list], fields: list[T.StructField],
              keep: list[str], texts: list[str] | None = None,
              chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The ``keep`` columns of ``df`` and the columns that ``compute`` makes of its texts.

    ``compute`` gets a list of strings (None for null) for each column in
    ``texts`` and returns a list of values or an array for each field. Only
    the named columns travel to Python, so other columns may bear any name.
    """
    limit_batches(df.sparkSession)
    texts = texts or ["text"]
    source = df.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)],
                       *[F.col(c).cast("string").alias(f"t{i}") for i, c in enumerate(texts)])
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in keep] + fields)
    types = [_arrow_type(f.dataType) for f in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, len(keep), chunk_bytes):
                columns = [part.column(len(keep) + i).to_pylist() for i in range(len(texts))]
                made = [pa.array(v, t) for v, t in zip(compute(*columns), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))] + made, names=names)

    return source.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)
