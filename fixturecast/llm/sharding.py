"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree halves the corpus again and again: a node that still holds several shards is cut
along its widest dimension, at the weighted median of its bytes (or the matching quantile
for an odd number of shards). Documents of one shard so have similar metadata. Equal texts
have equal coordinates and stay together unless a cut inside their group is needed to keep
the shards equal. All cuts of a level come from a few histograms of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A position on an axis has 16 bits; 44 bits order the rows that share it: 30 of the text's hash, 14 of the row's.
AXIS_BITS, TEXT_BITS, ROW_BITS = 16, 30, 14
KEY_BITS = AXIS_BITS + TEXT_BITS + ROW_BITS
DIGIT_BITS = 12


@dataclass
class Node:
    """Shards ``low`` to ``high`` - 1; a node that was cut has an axis, a key to cut at and two children."""

    low: int
    high: int
    axis: int = 0
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def leaves(self) -> list[Node]:
        return self.left.leaves() + self.right.leaves() if self.left and self.right else [self]

    def at(self, leaf: Callable[[Node], Column]) -> Column:
        """The value that ``leaf`` gives for the leaf that a row falls into."""
        if not (self.left and self.right):
            return leaf(self)
        return F.when(key(self.axis) < self.cut, self.left.at(leaf)).otherwise(self.right.at(leaf))


def key(axis: int) -> Column:
    """A row's place in the order along an axis."""
    return F.shiftleft(F.col(f"_axis{axis}"), TEXT_BITS + ROW_BITS).bitwiseOR(F.col("_tie"))


def category(column: str) -> Column:
    """A position on an axis for a column of names; null is a name of its own."""
    return F.pmod(F.xxhash64(column), F.lit(1 << AXIS_BITS))


def magnitude(column: str) -> Column:
    """A position on an axis for a column of sizes from 0 on, on a logarithmic scale up to 2^63."""
    return F.floor(F.log2(F.coalesce(F.col(column), F.lit(0)) + 1.0) * 1024).cast("long")


def cuts(rows: DataFrame, root: Node, nodes: list[Node], tolerance: float) -> None:
    """Set each node's cut so that its left part gets its share of the weight, as near as ``tolerance`` or one row.

    The cut is found digit by digit: a histogram of the rows that share the digits so far tells the next one.
    """
    known = {n.low: 0 for n in nodes}
    wanted: dict[int, float] = {}
    open_nodes, shift = {n.low: n for n in nodes}, KEY_BITS
    while open_nodes and shift:
        shift -= DIGIT_BITS

        def slot(leaf: Node) -> Column:
            if leaf.low not in open_nodes:
                return F.lit(None).cast("long")
            digits = F.shiftright(key(leaf.axis), shift)
            value = F.lit(leaf.low << DIGIT_BITS) + digits.bitwiseAND((1 << DIGIT_BITS) - 1)
            return F.when(F.shiftright(digits, DIGIT_BITS) == known[leaf.low], value)

        found: dict[int, list[tuple[int, float]]] = {low: [] for low in open_nodes}
        counted = rows.groupBy(root.at(slot).alias("slot")).agg(F.sum("_weight").alias("weight"))
        for r in counted.filter("slot IS NOT NULL").collect():  # at most 2^DIGIT_BITS rows a node
            found[r["slot"] >> DIGIT_BITS].append((r["slot"] & ((1 << DIGIT_BITS) - 1), r["weight"]))
        for low, node in list(open_nodes.items()):
            half = (node.low + node.high) // 2
            if low not in wanted:
                wanted[low] = sum(w for _, w in found[low]) * (half - node.low) / (node.high - node.low)
            digit, weight = 0, 0.0  # a node without rows is cut anywhere
            for digit, weight in sorted(found[low]):
                if wanted[low] <= weight:
                    break
                wanted[low] -= weight
            known[low] = known[low] << DIGIT_BITS | digit
            if weight <= tolerance or not shift:
                node.cut = (known[low] + (wanted[low] > weight / 2)) << shift
                del open_nodes[low]


def tree(rows: DataFrame, axes: int, shards: int, tolerance: float) -> Node:
    """The k-d tree over rows with _axis0 ..., _tie and _weight."""
    root = Node(0, shards)
    while inner := [n for n in root.leaves() if n.high - n.low > 1]:
        low = root.at(lambda leaf: F.lit(leaf.low)).alias("low")
        width = [(F.max(f"_axis{a}") - F.min(f"_axis{a}")).alias(f"w{a}") for a in range(axes)]
        widths = {r["low"]: r[1:] for r in rows.groupBy(low).agg(*width).collect()}
        for node in inner:
            own = widths.get(node.low, [0] * axes)
            node.axis = max(range(axes), key=lambda a: own[a])
        cuts(rows, root, inner, tolerance)
        for node in inner:
            half = (node.low + node.high) // 2
            node.left, node.right = Node(node.low, half), Node(half, node.high)
    return root


def shard(rows: DataFrame, axes: list[Column], weight: str, text_hash: str, row: str, shards: int, near: float = 0.001) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) so that the shards' sums of ``weight`` are near equal.

    ``axes`` are positions as ``category`` and ``magnitude`` give them, ``text_hash`` is a long
    that equal texts share, ``row`` tells rows of equal text apart. A cut is off by at most
    ``near`` of a shard, or by one row where a row is larger. ``rows`` is read several times
    for each level of the tree: hand in a stored table without texts.
    """
    tie = F.shiftleft(F.pmod(F.col(text_hash), F.lit(1 << TEXT_BITS)), ROW_BITS).bitwiseOR(F.pmod(F.xxhash64(row), F.lit(1 << ROW_BITS)))
    keyed = rows.withColumns({f"_axis{i}": a for i, a in enumerate(axes)} | {"_tie": tie, "_weight": F.col(weight)})
    total = rows.agg(F.sum(weight)).first()[0] or 0
    root = tree(keyed, len(axes), shards, near * total / shards)
    return keyed.withColumn("shard", root.at(lambda leaf: F.lit(leaf.low))).select(*rows.columns, "shard")
