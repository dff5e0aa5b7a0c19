"""Near-copy classes: documents linked by a Jaccard similarity of 0.8 or more of their five-word shingles.

Two sets that similar share several of their first shingles in any order that holds for the
whole corpus. So each set is indexed under a prefix of its shingles, rare ones first. A rare
shingle is a key by itself. A frequent one would bring together documents that share a passage
and little else; those shingles are indexed in pairs. The prefix is extended by as many
shingles as there are classes of frequent shingles, so that two similar sets share a rare
shingle or, by the pigeonhole principle, two frequent ones of one class: no link is lost.

Sets that share a key meet under the smallest of them, where sketches tell most of them
apart. A sketch holds, for each bucket of shingle hashes, whether a set has an odd number of
shingles there. Two sets differ by at least as many shingles as their sketches have different
bits, so a pair whose sketches differ too much can't be similar. What remains falls into small
groups, and only there are sets compared on all their shingles; each set is sent to its group once.

Both comparisons run in tiles of bounded size, and a tile returns a spanning forest of its
links. Equal sets are one set throughout, so exact copies cost nothing beyond the first step.
Shingles are compared by KEPT_BYTES of a hash: of two sets of a thousand shingles each, one pair
in a million finds a shingle too many in common, which matters only at the very threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.llm import words as W
from fixturecast.session import new_run_dir, store

WIDTH = 5
# Two sets link when OVER * intersection >= UNDER * union.
UNDER, OVER = 4, 5
# Shingles that tasks counted this often are frequent: the MOST_FREQUENT of them, from COUNTERS in each task.
FREQUENT, MOST_FREQUENT, COUNTERS = 4, 1 << 17, 1 << 22
TILE = 512
# The least bits of a sketch, and how many of them are compared at once.
SKETCH_BITS, BITS_AT_ONCE = 64, 1 << 14
# Bytes of a shingle's hash that are compared.
KEPT_BYTES = 5


class Sets:
    """The distinct shingles of each text of a batch, as hashes; the sets lie one after the other."""

    def __init__(self, column: pa.Array):
        t = W.Texts(column)
        words = t.words()
        hashes, first = t.windows(words, WIDTH)
        owner = t.owner()[first]
        short = np.flatnonzero((t.count > 0) & (t.count < WIDTH))  # a text of fewer words is one shingle
        hashes = np.concatenate([hashes, W.spans(words, t.first[short], t.first[short + 1])])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(t.count)))
        for a, b in zip([0, *ends], ends):
            hashes[a:b].sort()
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (np.diff(hashes) != 0) | (np.diff(owner) != 0)
        self.hashes, self.owner = hashes[fresh], owner[fresh]
        self.size = np.bincount(self.owner, minlength=len(t.count))
        self.end = np.cumsum(self.size)
        self.start = self.end - self.size
        self.id = W.spans(self.hashes, self.start, self.end).view(np.int64)

    def firsts(self) -> np.ndarray:
        """Which texts are not empty and the first of the batch with their set."""
        first = np.zeros(len(self.id), bool)
        first[np.unique(self.id, return_index=True)[1]] = True
        return first & (self.size > 0)

    def sketches(self) -> pa.Array:
        """Per set a bit for each value of a hash modulo a power of two that is no less than the set's size."""
        bits = sketch_bits(self.size)
        end = np.cumsum(bits)
        place = (end - bits)[self.owner] + (self.hashes & (bits[self.owner] - 1).astype(np.uint64)).astype(np.int64)
        odd = (np.bincount(place, minlength=int(end[-1]) if len(end) else 0) & 1).astype(np.uint8)
        offsets = np.concatenate([[0], end // 8]).astype(np.int32)
        data = np.packbits(odd, bitorder="little")
        return pa.Array.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def sketch_bits(size: np.ndarray) -> np.ndarray:
    """Bits in the sketch of a set: none if it is empty."""
    bits = 1 << np.ceil(np.log2(np.maximum(size, SKETCH_BITS))).astype(np.int64)
    return np.where(size > 0, bits, 0)


def batch_of(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and sketch of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.parts(batch):
                sets = Sets(part.column("text"))
                yield batch_of(doc_id=part.column("doc_id"), n_shingles=sets.size, set_id=sets.id, sketch=sets.sketches())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_id long, sketch binary")


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The corpus's most frequent shingles, the most frequent last; at most MOST_FREQUENT.

    When a task runs out of COUNTERS, all give way by the largest count that is to go, and
    counts of one are not passed on. So a shingle is missed only if it stands in few of each
    task's documents; it then is a key by itself, which costs time but no link.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for part in W.parts(batch):
                sets = Sets(part.column("text"))
                new, more = np.unique(sets.hashes[sets.firsts()[sets.owner]], return_counts=True)
                known, at = np.unique(np.concatenate([known, new]), return_inverse=True)
                counts = np.bincount(at, weights=np.concatenate([counts, more]), minlength=len(known)).astype(np.int64)
                if len(known) > COUNTERS:
                    counts -= np.partition(counts, -COUNTERS // 2)[-COUNTERS // 2]
                    known, counts = known[counts > 0], counts[counts > 0]
        yield batch_of(shingle=known[counts > 1].view(np.int64), n=counts[counts > 1])

    counted = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.filter(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT)
    found = top.toPandas().sort_values(["n", "shingle"])
    return found["shingle"].to_numpy(np.int64).view(np.uint64)


def classes(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The level of a set of ``size`` shingles, and the classes of frequent shingles at that level."""
    level = np.floor(np.log2(np.maximum(size, 1))).astype(np.int64)
    return level, np.maximum(1, (1 << level) // 40)


def index_keys(sets: Sets, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each first set of a batch: (text of the batch, key)."""
    by_hash = np.argsort(frequent)
    at = np.searchsorted(frequent, sets.hashes, sorter=by_hash)
    at = by_hash[np.minimum(at, len(by_hash) - 1)] if len(frequent) else np.zeros(len(sets.hashes), np.int64)
    place = np.where(frequent[at] == sets.hashes, at + 1, 0) if len(frequent) else at
    # A pair of sets is indexed at the level of the larger one, which is at most OVER / UNDER times the smaller.
    own, top = classes(sets.size), classes(sets.size * OVER // UNDER)
    base = sets.size // OVER + 1
    order = np.lexsort((place, sets.owner))
    rank = np.arange(len(order)) - sets.start[sets.owner]
    use = order[(rank < (base + top[1])[sets.owner]) & sets.firsts()[sets.owner]]
    single = use[place[use] == 0]
    texts, keys = [sets.owner[single]], [sets.hashes[single]]
    often = use[place[use] > 0]
    owners, first, count = np.unique(sets.owner[often], return_index=True, return_counts=True)
    for text, a, n in zip(owners[count > 1], first[count > 1], count[count > 1]):
        rare = min(sets.size[text], base[text] + top[1][text]) - n
        for level, parts in {(own[0][text], own[1][text]), (top[0][text], top[1][text])}:
            hashes = sets.hashes[often[a : a + max(0, min(n, base[text] + parts - rare))]]
            for part in range(parts):
                near = hashes[hashes % np.uint64(parts) == part]
                i, j = np.triu_indices(len(near), 1)
                texts.append(np.full(len(i), text))
                keys.append(W.mix(W.mix(near[i]) + near[j] + np.uint64(level)))
    return np.concatenate(texts), np.concatenate(keys)


def meetings(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """lead, set_id: sets that share a key, under the smallest set of that key; a lead meets itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.parts(batch):
                sets = Sets(part.column("text"))
                text, key = index_keys(sets, frequent)
                yield batch_of(key=key.view(np.int64), set_id=sets.id[text], size=sets.size[text].astype(np.int32))

    same = Window.partitionBy("key")
    by_size = same.orderBy("size", "set_id")
    index = docs.select("text").mapInArrow(run, "key long, set_id long, size int")
    # Without a set of similar size under a key, there is nothing to compare there.
    near = index.withColumns({"below": F.lag("size").over(by_size), "above": F.lead("size").over(by_size)}).filter(
        (OVER * F.col("below") >= UNDER * F.col("size")) | (OVER * F.col("size") >= UNDER * F.col("above"))
    )
    led = near.withColumns({"lead": F.min("set_id").over(same), "last": F.max("set_id").over(same)})
    return led.filter(F.col("lead") != F.col("last")).select("lead", "set_id").distinct()


def packed(hashes: np.ndarray) -> bytes:
    return (hashes >> np.uint64(64 - 8 * KEPT_BYTES)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes()


def similar(size: np.ndarray, bodies: list[bytes]) -> np.ndarray:
    """Which sets link, as a matrix, from all their shingles."""
    owner = np.repeat(np.arange(len(size)), size)
    wide = np.zeros((len(owner), 8), np.uint8)
    wide[:, :KEPT_BYTES] = np.frombuffer(b"".join(bodies), np.uint8).reshape(-1, KEPT_BYTES)
    _, column, count = np.unique(wide.view("<u8").ravel(), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = (np.cumsum(count > 1) - 1)[column[shared]], owner[shared]
    both = np.zeros((len(size), len(size)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, BITS_AT_ONCE):
        x, y = np.searchsorted(column, [a, a + BITS_AT_ONCE])
        holds = np.zeros((len(size), min(BITS_AT_ONCE, int(column[-1]) + 1 - a)), np.float32)
        holds[owner[x:y], column[x:y] - a] = 1
        both += holds @ holds.T
    return OVER * both >= UNDER * (size[:, None] + size - both)


def perhaps_similar(size: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """Which sets may link, as a matrix: every pair that ``similar`` finds, and few others.

    Sets of a and b shingles link if they differ by at most (a + b) / 9 of them. Sets that similar
    have sketches of one length, or of two that follow each other; the longer one is folded then.
    """
    bits = sketch_bits(size)
    may = np.zeros((len(size), len(size)), bool)
    for length in np.unique(bits):
        at = np.flatnonzero((bits == length) | (bits == 2 * length))
        differ = np.zeros((len(at), len(at)), np.float32)
        for a in range(0, length // 8, BITS_AT_ONCE // 8):
            b = min(a + BITS_AT_ONCE // 8, length // 8)
            rows = np.zeros((len(at), b - a), np.uint8)
            for row, one in enumerate(at):
                held = np.frombuffer(sketches[one], np.uint8)
                rows[row] = held[a:b] if bits[one] == length else held[a:b] ^ held[length // 8 + a : length // 8 + b]
            odd = np.unpackbits(rows, axis=1).astype(np.float32)
            n = odd.sum(axis=1)
            differ += n[:, None] + n - 2 * (odd @ odd.T)
        least = np.maximum(differ, np.abs(size[at][:, None] - size[at]))
        may[np.ix_(at, at)] |= (OVER + UNDER) * least <= (OVER - UNDER) * (size[at][:, None] + size[at])
    return may


def forest(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the matrix ``linked`` connects."""
    left, right, fresh = [], [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if fresh[root]:
            fresh[root], queue = False, [root]
            while queue:
                one = queue.pop()
                found = np.flatnonzero(linked[one] & fresh)
                fresh[found] = False
                queue += found.tolist()
                left += [one] * len(found)
                right += found.tolist()
    return ids[left], ids[right]


def tiles(met: DataFrame) -> DataFrame:
    """Add ``tiles``, the number of tiles of each lead's sets, and ``own``, the tile of each set."""
    count = F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")
    own = F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int")
    return met.join(met.groupBy("lead").agg(count), "lead").withColumn("own", own)


def compare(tiled: DataFrame, matrix: Callable[[np.ndarray, list[bytes]], np.ndarray]) -> DataFrame:
    """a, b: links between the sets of each lead, as ``matrix`` finds them from sizes and values.

    ``tiled`` has lead, tiles, own, set_id, size and value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sizes, held = None, [], [], []

        def found() -> tuple[np.ndarray, np.ndarray]:
            return forest(np.array(ids, np.int64), matrix(np.array(sizes, np.int64), held))

        for batch in batches:
            a, b = [], []
            for *here, set_id, size, value in zip(*(column.to_pylist() for column in batch.columns)):
                if here != cell:
                    if len(ids) > 1:
                        x, y = found()
                        a.append(x)
                        b.append(y)
                    cell, ids, sizes, held = here, [], [], []
                ids.append(set_id)
                sizes.append(size)
                held.append(value)
            if a:
                yield batch_of(a=np.concatenate(a), b=np.concatenate(b))
        if len(ids) > 1:
            yield batch_of(**dict(zip("ab", found())))

    cells = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "lead", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "size", "value"
    )
    dealt = cells.repartition("lead", "i", "j").sortWithinPartitions("lead", "i", "j")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node, component for every node of ``edges`` (a, b); nodes are random numbers.

    Each round moves every node to its smallest neighbour and keeps the edges between the
    places moved to. With random numbers a round removes a fixed share of the nodes.
    """
    spark, moves = edges.sparkSession, []
    edges = store(edges, new_run_dir(spark, "links"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves.append(store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), new_run_dir(spark, "moves")))
        to = moves[-1]
        edges = (
            edges.join(to, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(to, "a")
            .select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).filter("a != b").distinct()
        )
        edges = store(edges, new_run_dir(spark, "links"))
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[-1].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for move in moves[-2::-1]:
        at = found.select(F.col("node").alias("to"), "component")
        found = move.join(at, "to", "left").select(F.col("a").alias("node"), F.coalesce("component", "to").alias("component"))
    return found


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of the class) of each row with doc_id and text.

    Words are lower-cased in A-Z. A text of fewer than five words is one shingle. A text
    without words, or null, has none and is a class of its own. Rows with equal texts are
    in one class, repeated ids included. Texts are read four times, never held together.
    """
    spark = docs.sparkSession
    sets = store(shingle_sets(docs), new_run_dir(spark, "shingle-sets"))
    met = store(meetings(docs, frequent_shingles(docs)), new_run_dir(spark, "meetings"))
    filled = sets.filter("n_shingles > 0")
    sketched = filled.join(met.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.first("n_shingles").alias("size"), F.first("sketch").alias("value")
    )
    groups = components(compare(tiles(met).join(sketched, "set_id"), perhaps_similar))
    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    grouped = tiles(groups.select(F.col("node").alias("set_id"), F.col("component").alias("lead")))
    needed = store(grouped.join(first, "set_id"), new_run_dir(spark, "compared"))

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.parts(batch):
                found = Sets(part.column("text"))
                # Another text under the same doc_id is not the one asked for.
                asked = np.flatnonzero(found.id == part.column("set_id").to_numpy())
                body = [packed(found.hashes[found.start[i] : found.end[i]]) for i in asked]
                kept = part.select(["lead", "tiles", "own", "set_id"]).take(pa.array(asked))
                yield batch_of(**dict(zip(kept.schema.names, kept.columns)), size=found.size[asked], value=pa.array(body, pa.binary()))

    # These ids grow with the corpus, so they are never broadcast.
    compared = docs.select("doc_id", "text").join(needed.hint("merge"), "doc_id").drop("doc_id")
    compared = compared.mapInArrow(bodies, "lead long, tiles int, own int, set_id long, size long, value binary")
    linked = components(compare(compared, similar)).withColumnRenamed("node", "set_id")
    classed = first.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = classed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = classed.join(smallest, "component").select("set_id", "component_id")
    return sets.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
