"""The product catalog: reading the source, publishing it, exporting it as CSV."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.schema import PRODUCTS
from shopstream.sources.landing import numbered_lines, path_exists
from shopstream.sources.warehouse import Warehouse


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV (header ``product_id,product_category,price``) with
    an explicit schema; nothing is inferred."""
    return (spark.read.schema(PRODUCTS).option("header", "true")
            .option("quote", '"').option("escape", '"').csv(path))


def load_products(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Publish ``source`` as the warehouse catalog, replacing the old copy.

    Every row is kept as it is (repeats, NULLs, odd case). Returns the
    published rows as read back from the warehouse.
    """
    published = source.select(*PRODUCTS.fieldNames())
    warehouse.replace("catalog_snapshot", published)
    return warehouse.read("catalog_snapshot")


def export_products(products: DataFrame, out_file: str) -> DataFrame:
    """Write the catalog as one repeatable CSV file; return its lines.

    Header, then one line per row ordered by product id, category and price
    (NULLs first). Fields needing it are quoted with inner quotes doubled,
    NULL is an empty field, lines end with LF. The catalog is a dimension, so
    it is gathered into one task to produce a single, ordered file.
    """
    spark = products.sparkSession
    if path_exists(spark, out_file):
        raise FileExistsError(out_file)
    names = ("product_id", "product_category", "price")
    header = spark.createDataFrame([(0, ",".join(names))], "part int, line string")
    fields = [_csv_field(F.col(names[0])), _csv_field(F.col(names[1])), _plain_number("price")]
    rows = products.select(F.lit(1).alias("part"), *names, F.concat_ws(",", *fields).alias("line"))
    ordered = (header.unionByName(rows, allowMissingColumns=True).repartition(1)
               .sortWithinPartitions("part", *[F.col(n).asc_nulls_first() for n in names])
               .select("line"))
    staging = f"{out_file}.parts-{uuid.uuid4().hex[:8]}"
    ordered.write.mode("errorifexists").option("lineSep", "\n").text(staging)
    _promote_single_part(spark, staging, out_file)
    return numbered_lines(spark, [out_file]).select("line_no", "line")


def _csv_field(value: Column) -> Column:
    """The text as it is, quoted only if it holds a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike('[,"\\r\\n]'), quoted).otherwise(value), F.lit(""))


def _plain_number(name: str) -> Column:
    """A double without exponent and with at least one decimal; empty for NULL."""
    text = F.col(name).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,15)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.coalesce(F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text), F.lit(""))


def _promote_single_part(spark: SparkSession, staging: str, target: str) -> None:
    """Move the one part file the writer produced to ``target`` and remove the
    staging folder this function created."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(staging)
    fs = folder.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(folder)
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    dest = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dest):
        raise FileExistsError(target)
    if not fs.rename(parts[0], dest):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    fs.delete(folder, True)
