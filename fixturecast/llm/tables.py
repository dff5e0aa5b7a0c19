"""Reading the text tables and numbering rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows of an Arrow batch. Texts can be long, so a batch holds few of them.
BATCH_ROWS = 500


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``<folder>/<table>.parquet``; Arrow batches get BATCH_ROWS rows where the session leaves Spark's default."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) == 10_000:
        spark.conf.set(key, str(BATCH_ROWS))
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def spread(spark: SparkSession, *by: str) -> Column:
    """A number below the session's shuffle partitions, from a hash of ``by``: it splits hot groups over tasks."""
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return F.pmod(F.xxhash64(*by), F.lit(parts)).cast("int")


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps inside each ``group``, however many rows one group holds.

    Rows of a group are dealt over buckets by a hash of ``order``. Counts per (group,
    bucket) give each bucket its first number, and a window numbers the rows of one
    bucket, so no task sees a whole hot group. ``df`` is read twice; rows equal in all
    ``order`` columns must be interchangeable.
    """
    dealt = df.withColumn("_bucket", spread(df.sparkSession, *order))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        dealt.join(first, [group, "_bucket"])
        .withColumn(name, F.col("_first") + F.row_number().over(inside) - 1)
        .drop("_bucket", "_first")
    )
