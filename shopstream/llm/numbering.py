"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: str, by: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0, so that no task holds a whole group.

    Rows are dealt into parts by a hash of ``by``. Each part numbers its own rows
    and starts where the part before it ends. ``df`` is read twice; pass a
    stored table. Rows that are equal in ``by`` get their numbers in any order.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
              .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_part").orderBy(by)
    return (dealt.join(starts, [group, "_part"])
            .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
            .drop("_part", "_start"))
