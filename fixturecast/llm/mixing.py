"""Mixing sources to target weights: how many copies of each document a training mix takes.

A document's copies are its source's target over the source's size. The whole part is
certain; the fraction is a probability, settled by pivotal rounding: two documents with open
fractions trade words at random, fair for both, until one of them is taken or left out for
good. The sum of expected words never changes, so a source ends within one document of its
target. Blocks of documents are settled side by side; each leaves at most one open
fraction, and those are settled in the next level of a reduction tree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.ordering import name_key, number_in_order
from fixturecast.session import new_run_dir, store

# Documents that are settled together, and open fractions that meet on each further level.
BLOCK = 4096


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``total`` shared out by ``weight``, at most ``most`` times ``source_size`` each.

    What a source can't take is shared among the others by weight, until none is above its
    limit. Each round is one aggregate over ``sources``; only its two sums reach the driver.
    """
    limit = most * F.col("source_size")
    rate, full = 0.0, -1
    while True:
        above = rate * F.col("weight") > limit
        at_limit, taken, weight = sources.agg(
            F.count_if(above), F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)),
        ).first()
        if at_limit == full or not weight:
            return sources.withColumn("target", F.least(rate * F.col("weight"), limit) if weight else limit)
        rate, full = (total - taken) / weight, at_limit


def settle(block: pa.Table, level: int, last: bool) -> pa.Table:
    """Settle the open fractions of ``part`` against each other, largest documents first; at most one stays open.

    If ``last``, that one goes to the nearer whole number.
    """
    block = block.sort_by([("size", "descending"), ("ticket", "ascending")])
    sizes, parts = block["size"].to_numpy().astype(float), block["part"].to_numpy().copy()
    draws = np.random.default_rng([level, int(block["ticket"][0].as_py()) % 2**64]).random(len(parts))
    held = -1
    for i in np.flatnonzero((parts > 0) & (parts < 1)):
        if held < 0:
            held = i
            continue
        # Words that may go from the held document to this one, and the other way round.
        give = min(parts[held] * sizes[held], (1 - parts[i]) * sizes[i])
        get = min((1 - parts[held]) * sizes[held], parts[i] * sizes[i])
        words = -give if draws[i] * (give + get) < get else get
        parts[held] += words / sizes[held]
        parts[i] -= words / sizes[i]
        # The one that reached an end is settled; the other stays open, unless it reached one too.
        done, held = (i, held) if min(parts[i], 1 - parts[i]) <= min(parts[held], 1 - parts[held]) else (held, i)
        parts[done] = round(parts[done])
        if min(parts[held], 1 - parts[held]) < 1e-9:
            parts[held], held = round(parts[held]), -1
    if last and held >= 0:
        parts[held] = round(parts[held])
    return block.set_column(block.schema.get_field_index("part"), "part", pa.array(parts))


def settler(level: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    def settled(block: pa.Table) -> pa.Table:
        return settle(block, level, last)

    return settled


def mix(
    rows: DataFrame, source: str, size: str, row: str, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block: int = BLOCK,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``rows``: how often the mix takes each of them.

    Sources, in the order of their names with null last, get ``weights`` in turn and share
    ``share`` times all of ``size``; none gets more than ``most`` times its own. ``size`` is a
    long without nulls; rows of size 0 are never taken. ``row`` tells documents apart: the
    draws come from its hash, so a second run takes the same ones. Repeated rows are drawn
    each for itself. A table without rows gives none; columns of ``rows`` with the names of
    results are replaced. Carry few columns: all of them move through the shuffles.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("source_size", "target", "copies")]
    slim = rows.select(
        name_key(F.col(source).cast("string"), nulls_first=False).alias("name"), F.col(size).alias("size"), F.xxhash64(row).alias("ticket"),
        F.struct(*kept).alias("row"),
    )
    slim = store(slim, new_run_dir(spark, "mix-sizes"))
    sources = slim.groupBy("name").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("rows"))
    turn = F.array(*map(F.lit, weights))[(F.col("place") % len(weights)).cast("int")]
    sources = number_in_order(store(sources.withColumn("all", F.lit("")), new_run_dir(spark, "mix-sources")), "all", ["name"])
    sources = store(sources.withColumn("weight", turn), new_run_dir(spark, "mix-weights"))
    total, largest = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.max("rows"), F.lit(0))).first()
    sources = share_out(sources, share * total, most).select(
        "name", "source_size", "target", F.ceil(F.col("rows") / block).alias("blocks"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"),
    )
    dealt = slim.join(sources, "name").select(
        "name", "size", "ticket", "row", "source_size", "target", F.when(F.col("size") > 0, F.floor("expected")).otherwise(0).alias("whole"),
        F.when(F.col("size") > 0, F.col("expected") % 1).otherwise(0.0).alias("part"),
        F.pmod(F.xxhash64("ticket"), F.greatest("blocks", F.lit(1))).alias("block"),
    )
    blocks, level, done, is_open = -(-largest // block), 0, [], (F.col("part") > 0) & (F.col("part") < 1)
    while True:
        last = blocks <= 1
        settled = dealt.groupBy("name", "block").applyInArrow(settler(level, last), dealt.schema)
        settled = store(settled, new_run_dir(spark, "mix-settled"))
        done.append(settled.filter(~is_open))
        if last:
            break
        dealt = settled.filter(is_open).withColumn("block", F.floor(F.col("block") / block))
        blocks, level = -(-blocks // block), level + 1
    copies = (F.col("whole") + F.col("part")).cast("int")
    return reduce(DataFrame.union, done).select(*(F.col("row")[c].alias(c) for c in kept), "source_size", "target", copies.alias("copies"))
