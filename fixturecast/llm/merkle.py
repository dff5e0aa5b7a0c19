"""A Merkle tree over the rows of a table: one root that proves the content of every row.

Rows are the leaves. Each group of rows (say, a language) is a tree of its own, and the
groups' roots are the leaves of a last tree, whose root stands for the whole dataset. Every
row comes back with its path: the digests beside it on the way up, enough to work out the
root from the row alone.

A tree is built in blocks of FANOUT-fold runs: one shuffle brings a block's leaves
together, and inside it a node is kept on the row of its first leaf. Siblings are then a
fixed number of rows away, so lag and lead columns, masked by the node's slot in its run
and by the run's length, supply them, and first-child rows hash the parents. Block roots
are the leaves of the next pass, so a billion rows take three.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.llm.ordering import name_key, number_in_order
from fixturecast.session import new_run_dir, store

# Leaves of a block: at most this many, and a power of the fanout.
BLOCK = 1024
RESULT = ["leaf", "subroot", "root", "path"]
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts joined, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field is its length in bytes, a colon and its value, or a dash for null."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def siblings(path: Column) -> Column:
    """All digests of a path in one string, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Add ``_top``, the root of each block on the row of its first leaf, and ``_path``, every leaf's way up to it."""
    block = Window.partitionBy("tree", "_block").orderBy("place")
    place, total = F.col("place"), F.col("total")
    nodes = nodes.withColumn("_top", F.col("digest"))
    for level in range(levels):
        step = fanout**level  # rows from one node to the next
        slot = F.floor(place / step) % fanout
        lagged = {f"_lag{j}": F.lag("_top", j * step).over(block) for j in range(1, fanout)}
        leading = {f"_lead{j}": F.lead("_top", j * step).over(block) for j in range(1, fanout)}
        before = [F.when(slot >= j, F.col(f"_lag{j}")).otherwise("") for j in range(fanout - 1, 0, -1)]
        after = [
            F.when((slot + j < fanout) & (place + j * step < total), F.col(f"_lead{j}")).otherwise("") for j in range(1, fanout)
        ]
        is_node, grows = place % step == 0, total > step  # a tree is done once one node is left
        run = F.when(is_node & grows, F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after")))
        nodes = nodes.withColumns(lagged | leading).withColumn(f"_run{level}", run)
        parent = F.when(grows, digest(F.col("_top"), F.col(f"_run{level}.after"))).otherwise(F.col("_top"))
        nodes = nodes.withColumn("_top", F.when(place % (step * fanout) == 0, parent)).drop(*lagged, *leading)
    # A leaf's siblings on a level are those of the node above it, which lie on the last row that holds a node.
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    runs = [F.when(total > fanout**i, F.last(f"_run{i}", ignorenulls=True).over(so_far)) for i in range(levels)]
    return nodes.withColumn("_path", F.array_compact(F.array(*runs))).drop(*(f"_run{i}" for i in range(levels)))


def prove(nodes: DataFrame, fanout: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to nodes with ``tree``, ``place``, ``total`` and ``digest``.

    Once every tree is a single node, ``finish`` gives those columns by ``tree``.
    """
    largest = nodes.agg(F.max("total")).first()[0] or 0
    if largest <= 1:
        return nodes.join(finish(nodes), "tree")
    levels = 1
    while fanout**levels < largest and fanout ** (levels + 1) <= BLOCK:
        levels += 1
    size = fanout**levels
    blocked = nodes.withColumn("_block", F.floor(F.col("place") / size))
    tops = climb(blocked, fanout, levels).filter(F.col("place") % size == 0)
    tops = tops.select("tree", F.col("_block").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("_top").alias("digest"))
    above = prove(store(tops, new_run_dir(nodes.sparkSession, "merkle-blocks")), fanout, finish)
    above = above.select("tree", F.col("place").alias("_block"), "subroot", "root", F.col("path").alias("_above"))
    joined = climb(blocked.join(above, ["tree", "_block"]), fanout, levels)
    return joined.withColumn("path", F.concat("_path", "_above")).drop("_block", "_top", "_path", "_above")


def join_trees(roots: DataFrame, fanout: int) -> DataFrame:
    """The root and path of every tree's own root: in the order of the trees' names, these are the leaves of one last tree."""

    def done(top: DataFrame) -> DataFrame:
        return top.select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))

    leaves = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = prove(number_in_order(leaves, "tree", ["name"]), fanout, done)
    return top.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")


def seal(rows: DataFrame, leaf: Column, group: str, order: list[str], fanout: int = 2) -> DataFrame:
    """Add ``leaf``, ``subroot`` (the root of the row's group), ``root`` and ``path`` to ``rows``.

    Leaves of a group ascend by ``order``, groups by code point, nulls first. While several
    nodes remain, every ``fanout`` consecutive ones become the digest of their digests joined;
    the last run may be shorter, even a single node. ``path`` lists, per level, the digests
    before and after the row's own node in its run. Repeated rows are a leaf each; a table
    without rows gives none; columns of ``rows`` with the names of results are replaced.
    Carry few columns: all of them move through the shuffles.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in RESULT]
    leaves = rows.select(
        name_key(F.col(group).cast("string")).alias("tree"), F.struct(*order).alias("order"), leaf.alias("digest"),
        F.struct(F.lit(0).alias("_"), *kept).alias("row"),
    )
    nodes = store(number_in_order(store(leaves, new_run_dir(spark, "merkle-leaves")), "tree", ["order", "digest"]), new_run_dir(spark, "merkle-places"))
    proved = prove(nodes, fanout, lambda roots: join_trees(roots, fanout))
    return proved.select(*(F.col("row")[c].alias(c) for c in kept), F.col("digest").alias("leaf"), "subroot", "root", "path")
