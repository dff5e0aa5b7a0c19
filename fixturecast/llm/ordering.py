"""Places in an order inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.session import new_run_dir, store


def name_key(column: Column, nulls_first: bool = True) -> Column:
    """A string without nulls that sorts as ``column`` does by code point, with null before or after all names."""
    null, name = ("0", "1") if nulls_first else ("1", "0")
    return F.coalesce(F.concat(F.lit(name), column), F.lit(null))


def number_in_order(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place`` (0, 1, 2 ... by ``order`` inside each ``group``, nulls first) and ``total``, the rows of the group.

    Rows are dealt by ranges of (group, order), so a hot group lies in many tasks. The
    ranges' counts, one row per range and group, give each range its first place. ``group``
    must not be null; rows equal in all ``order`` columns must be interchangeable. ``df`` is
    read twice, so hand in a stored table or a cheap plan.
    """
    spark = df.sparkSession
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = df.repartitionByRange(ranges, group, *order).withColumn("_range", F.spark_partition_id())
    dealt = store(dealt, new_run_dir(spark, "ordered-rows"))  # range numbers must not change on a second run
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            group, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"),
            F.sum("_rows").over(Window.partitionBy(group)).alias("total"),
        )
    )
    inside = Window.partitionBy(group, "_range").orderBy(*order)
    return (
        dealt.join(first, [group, "_range"])
        .withColumn("place", F.col("_first") + F.row_number().over(inside) - 1)
        .drop("_range", "_first")
    )
