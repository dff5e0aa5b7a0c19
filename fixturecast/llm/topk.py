"""Exact top-k search by inner product, in tiles.

Vectors are packed into small integer matrices. Queries are dealt into groups and candidates
into shares, and a task compares one group with one share: it holds the queries and their best
partners so far, and the candidates stream past them. One ranking by query merges the tasks'
lists. The result equals a comparison of every query with every vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.session import new_run_dir, store

BLOCK = 512
SCALE = 256
# Most queries that one task holds, fewest candidates worth a task, and queries multiplied at once.
GROUP_ROWS = 65_536
SHARE_ROWS = 8_192
QUERIES_AT_ONCE = 2_048
# The score of a place in a list that no partner has taken yet.
NOTHING = -np.iinfo(np.int64).max


def scaled(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Columns id and vector: floor(SCALE x component) as long, without null or non-finite vectors.

    Rows that repeat an id with the same vector count once.
    """
    bad = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter(F.col(vector_column).isNotNull() & F.col(id_column).isNotNull()).filter(~bad)
    ints = F.transform(vector_column, lambda x: F.floor(SCALE * x.cast("double")))
    return whole.select(F.col(id_column).cast("long").alias("id"), ints.alias("vector")).distinct()


def blocks(vectors: DataFrame) -> DataFrame:
    """Pack id and vector into matrices of up to BLOCK rows of one width: size, width, ids, matrix.

    A matrix has the narrowest integers that hold its values.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, list[int]]]] = {}

        def out(width: int) -> pa.RecordBatch:
            ids, rows = zip(*held.pop(width))
            matrix = np.array(rows, "<i8")
            most = int(np.abs(matrix).max(initial=0))
            matrix = matrix.astype("<i2" if most < 2**15 else "<i4" if most < 2**31 else "<i8")
            return pa.RecordBatch.from_pydict({
                "size": pa.array([len(ids)], pa.int32()), "width": pa.array([width], pa.int32()),
                "ids": [np.array(ids, "<i8").tobytes()], "matrix": [matrix.tobytes()],
            })

        for batch in batches:
            for row in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
                width = len(row[1])
                held.setdefault(width, []).append(row)
                if len(held[width]) == BLOCK:
                    yield out(width)
        for width in list(held):
            yield out(width)

    return vectors.mapInArrow(pack, "size int, width int, ids binary, matrix binary")


def opened(size: int, width: int, ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of one block."""
    values = np.frombuffer(matrix, f"<i{len(matrix) // (size * width)}") if width else np.zeros(0, "<i2")
    return np.frombuffer(ids, "<i8"), values.reshape(size, width)


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left x right transposed, exact: in floating point while it can hold every sum."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return left.astype(kind) @ right.T.astype(kind)


class Lists:
    """The k best partners so far of some queries, best first; of equal scores the smaller id goes first."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.scores = np.full((len(ids), k), NOTHING)
        self.partners = np.full((len(ids), k), np.iinfo(np.int64).max)

    def meet(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        """Compare the queries with one block of candidates."""
        scores, k = product(self.matrix, matrix), self.k
        floor = self.scores[:, -1].astype(scores.dtype)
        if len(ids) > k + 1 and (self.scores[:, -1] == NOTHING).any():
            # One more than k, as the query itself may be among the candidates.
            floor = np.maximum(floor, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
        rows, at = np.nonzero(scores >= floor[:, None])
        found, partners = scores[rows, at].astype(np.int64), ids[at]
        last, last_partner = self.scores[rows, -1], self.partners[rows, -1]
        better = (partners != self.ids[rows]) & ((found > last) | ((found == last) & (partners < last_partner)))
        touched = np.unique(rows[better])
        rows = np.concatenate([rows[better], np.repeat(touched, k)])
        found = np.concatenate([found[better], self.scores[touched].ravel()])
        partners = np.concatenate([partners[better], self.partners[touched].ravel()])
        order = np.lexsort((partners, -found, rows))
        place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        first = order[place < k]
        self.scores[touched], self.partners[touched] = found[first].reshape(-1, k), partners[first].reshape(-1, k)

    def rows(self) -> pa.RecordBatch:
        taken = self.scores != NOTHING
        columns = np.broadcast_to(self.ids[:, None], taken.shape), self.partners, self.scores
        return pa.RecordBatch.from_arrays([pa.array(c[taken]) for c in columns], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, group_rows: int = GROUP_ROWS, share_rows: int = SHARE_ROWS) -> DataFrame:
    """The k best partners of every query: query_id, rank (from 1), vec_id, score.

    Both inputs have id and vector as ``scaled`` makes them. A vector with a query's own id
    is no partner of it, and vectors of another width are none. A task holds about
    ``group_rows`` queries at most, however many there are.
    """
    spark = vectors.sparkSession
    # Stored, so that every task sees the same blocks and their number is known.
    left, right = (store(blocks(v), new_run_dir(spark, f"search-{name}")) for name, v in (("queries", queries), ("vectors", vectors)))
    asked, stored = (df.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] for df in (left, right))
    groups = max(1, math.ceil(asked / group_rows))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = max(1, min(math.ceil(parts / groups), math.ceil(stored / share_rows)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("ids"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = left.withColumn("_group", dealt(groups)).withColumn("_share", each(shares)).withColumn("_candidate", F.lit(False))
    right = right.withColumn("_share", dealt(shares)).withColumn("_group", each(groups)).withColumn("_candidate", F.lit(True))
    cell = (F.col("_group") * shares + F.col("_share")).alias("cell")
    tiles = left.unionByName(right).select(cell, "_candidate", "size", "width", "ids", "matrix")
    tiles = tiles.repartition(groups * shares, "cell").sortWithinPartitions("cell", "_candidate")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asked, lists = None, {}, {}
        for batch in batches:
            for row in range(batch.num_rows):
                cell, candidate, size, width, ids, matrix = (column[row].as_py() for column in batch.columns)
                if cell != current:
                    yield from (own.rows() for same in lists.values() for own in same)
                    current, asked, lists = cell, {}, {}
                block = opened(size, width, ids, matrix)
                if not candidate:
                    asked.setdefault(width, []).append(block)
                    continue
                if width in asked:
                    ids, matrix = (np.concatenate(x) for x in zip(*asked.pop(width)))
                    cuts = range(0, len(ids), QUERIES_AT_ONCE)
                    lists[width] = [Lists(ids[i : i + QUERIES_AT_ONCE], matrix[i : i + QUERIES_AT_ONCE], k) for i in cuts]
                for own in lists.get(width, []):
                    own.meet(*block)
        yield from (own.rows() for same in lists.values() for own in same)

    found = tiles.mapInArrow(compared, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
