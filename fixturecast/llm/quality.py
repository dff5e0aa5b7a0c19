"""Quality rules: signals of single texts, and lines that many documents of one host repeat.

A boilerplate line stands in many documents of a host. A group of copies counts as one document,
so lines that are frequent only because whole documents were copied are not boilerplate, and
copies change nothing for the other documents of the host. Boilerplate lines are removed, and a
document of which they leave too little is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.llm import words as W
from fixturecast.session import new_run_dir, store

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
FEWEST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated windows of three
# A line in more than this share of a host's documents, and in more than so many, is boilerplate.
# A group of copies counts as one document.
MOST_SHARE = 0.04
MOST_DOCUMENTS = 20
# Copies are as long as what most of them have in common, or at least by this share.
COPIED = 0.9
# A document is depleted when this share of its words is boilerplate.
DEPLETED = 0.8

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def repeated(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share owner and value with another entry, and which of those come after the first."""
    order = np.lexsort((value, owner))  # stable, so equal entries keep their order
    same = (np.diff(owner[order]) == 0) & (np.diff(value[order]) == 0)
    later, any_ = np.zeros(len(value), bool), np.zeros(len(value), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def measure(column: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The SIGNALS of each text, and its lines that hold a word as (number, hash, words, whether it came before)."""
    t = W.Texts(column)
    data, offsets = t.data, t.offsets
    out = {"n_words": t.count, "n_symbols": sums(SYMBOLS[data], offsets)}
    out["word_chars"] = sums(~W.SPACE[data] & (data & 0xC0 != 0x80), offsets)
    hashes, start = t.windows(t.words(lower=False), 3)
    again = start[repeated(t.owner()[start], hashes)[0]]
    covered = np.zeros(len(t.starts) + 2, bool)
    for step in range(3):
        covered[again + step] = True
    out["n_repeat_words"] = sums(covered[: len(t.starts)], t.first)
    # Lines: every text start and every character after a line break opens one.
    opens = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    ends = np.append(opens[1:], len(data))
    ends = np.where((ends > opens) & (data[np.maximum(ends, 1) - 1] == 10) if len(data) else False, ends - 1, ends)
    first, last = np.searchsorted(t.starts, opens), np.searchsorted(t.starts, ends)
    owner = np.searchsorted(offsets, opens, side="right") - 1
    number = np.arange(len(opens)) - np.searchsorted(owner, owner)
    real = last > first
    opens, ends, first, last, owner, number = (x[real] for x in (opens, ends, first, last, owner, number))
    out["n_dup_lines"] = np.bincount(owner[repeated(owner, W.spans(data, opens, ends))[1]], minlength=len(t.count))
    normal = W.spans(t.words(), first, last).view(np.int64)  # the words alone: case and spacing don't matter
    again = repeated(owner, normal)[1]
    lines = pa.StructArray.from_arrays([pa.array(x) for x in (number, normal, last - first, again)], ["number", "line", "words", "again"])
    ranges = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(t.count)))])
    return out, pa.ListArray.from_arrays(pa.array(ranges, pa.int32()), lines)


def signals(docs: DataFrame) -> DataFrame:
    """doc_id, host, text_hash, the SIGNALS and ``lines`` of each row with columns doc_id, text, source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "host", "text_hash"]
        for batch in batches:
            for part in W.parts(batch):
                found, lines = measure(part.column("text"))
                columns = [*(part.column(c) for c in names), *(pa.array(found[s], pa.int64()) for s in SIGNALS), lines]
                yield pa.RecordBatch.from_arrays(columns, [*names, *SIGNALS, "lines"])

    own = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    kinds = ", ".join(f"{c} {own.schema[c].dataType.simpleString()}" for c in ("doc_id", "host", "text_hash"))
    counts = ", ".join(f"{s} long" for s in SIGNALS)
    return own.mapInArrow(run, f"{kinds}, {counts}, lines array<struct<number: long, line: long, words: long, again: boolean>>")


def base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


KEY = ["doc_id", "text_hash"]


def grouped(lines: DataFrame) -> DataFrame:
    """``lines`` with ``copies``: the same value for all copies of a document, null for a document without any.

    A document's key is its rarest shared line, but for a tenth of its shared words. The lines that
    at least half of the holders of a key have in common are compared with the document: if both
    are as long, but for a tenth, and half of its words stand in shared lines, it is a copy, also
    where some of its lines were edited. Pages that share a template and have more than a tenth of
    their words to themselves are no copies.
    """
    own = Window.partitionBy("host", *KEY)
    ranked = lines.withColumn("held", F.sum("words").over(own.orderBy(F.desc("documents"), "line", "number")))
    ranked = ranked.withColumn("shared", F.sum("words").over(own))
    reached = F.when(F.col("held") >= COPIED * F.col("shared"), F.struct("held", "line"))
    ranked = store(
        ranked.withColumn("key", F.min(reached).over(own)["line"]).drop("held", "documents"),
        new_run_dir(lines.sparkSession, "line-keys"),
    )
    keys = ranked.select("host", F.col("key").alias("line"), F.lit(True).alias("is_key")).distinct()
    held = ranked.join(keys, ["host", "line"], "left")
    held = held.withColumn("keys", F.collect_set(F.when(F.col("is_key"), F.col("line"))).over(own))
    holders = F.count_if(~F.col("again"))
    parts = held.select("host", "line", "words", "again", F.explode("keys").alias("key")).groupBy("host", "key", "line")
    parts = parts.agg(holders.alias("holders"), (F.sum("words") / holders).alias("words"))
    # All of them hold the key itself, so no line has more holders.
    parts = parts.withColumn("most", F.max("holders").over(Window.partitionBy("host", "key"))).filter("2 * holders >= most")
    # Different keys of one group of copies lead to the same lines, and so to the same value.
    common = parts.groupBy("host", "key").agg(F.sum("words").alias("common"), F.bit_xor("line").alias("name"))
    as_long = F.least("common", "n_words") >= COPIED * F.greatest("common", "n_words")
    copies = F.when(as_long & (2 * F.col("shared") >= F.col("n_words")), F.col("name"))
    return ranked.join(common, ["host", "key"]).withColumn("copies", copies).drop("common", "name", "key", "shared")


def once(rows: DataFrame, *keys: str) -> DataFrame:
    """``documents`` per ``keys`` of rows that stand for one document each; a group of copies counts as one."""
    groups = rows.groupBy(*keys, "copies").agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy(*keys).agg(F.sum(F.when(F.col("copies").isNull(), F.col("n")).otherwise(1)).alias("documents"))


def host_sizes(measured: DataFrame, shared: DataFrame) -> DataFrame:
    """host, size: its documents; a group of copies counts as one."""
    every = measured.select("host", *KEY).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("rows"))
    copied = shared.filter("copies IS NOT NULL").select("host", *KEY, "copies").distinct()
    spare = copied.groupBy("host").agg((F.count(F.lit(1)) - F.count_distinct("copies")).alias("spare"))
    return every.join(spare, "host", "left").select("host", (F.col("rows") - F.coalesce("spare", F.lit(0))).alias("size"))


def boilerplate(measured: DataFrame, most: int = MOST_DOCUMENTS, share: float = MOST_SHARE) -> DataFrame:
    """doc_id, text_hash, number, words: the boilerplate lines of each document that has any."""
    spark = measured.sparkSession
    lines = measured.select(*KEY, "host", "n_words", F.inline("lines")).distinct()
    # A document counts once for a line, however often it repeats it.
    documents = lines.filter(~F.col("again")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    # Few lines stand in several documents: what follows is small beside the corpus.
    shared = store(lines.join(documents.filter("documents > 1"), ["host", "line"]), new_run_dir(spark, "shared-lines"))
    shared = store(grouped(shared), new_run_dir(spark, "grouped-lines"))
    template = once(shared.filter(~F.col("again")), "host", "line").filter(F.col("documents") > most)
    template = template.join(host_sizes(measured, shared), "host").filter(F.col("documents") > share * F.col("size"))
    return shared.join(template, ["host", "line"]).select(*KEY, "number", "words")


def judge(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, text_hash, the SIGNALS, base_failed, boilerplate_words, boilerplate_lines and kept.

    ``kept`` is false where the text has under FEWEST_WORDS words, is mostly repetition, or is
    depleted. Hosts are the values of ``source``; null is a host of its own. A null text has
    no words. Repeated rows count once as documents and each get their row.
    """
    measured = store(signals(docs), new_run_dir(docs.sparkSession, "quality-signals"))
    removed = boilerplate(measured).groupBy(*KEY).agg(F.sum("words").alias("boilerplate_words"), F.collect_set("number").alias("boilerplate_lines"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    joined = measured.join(removed.withColumnsRenamed({c: f"_{c}" for c in KEY}), same, "left")
    spent = F.coalesce("boilerplate_words", F.lit(0))
    return joined.select(
        *KEY, *SIGNALS, base_failed().alias("base_failed"), spent.alias("boilerplate_words"), "boilerplate_lines",
        (~base_failed() & (spent < DEPLETED * F.col("n_words"))).alias("kept"),
    )


def clean(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, without their boilerplate lines; ``n_chars``, if there, is counted anew."""
    # Names that no column of ``docs`` has, so that extra columns pass through.
    names = {c: f"__{c}" for c in ("doc_id", "text_hash", "kept", "boilerplate_lines")}
    verdict = judge(docs).select(*(F.col(c).alias(n) for c, n in names.items())).dropDuplicates(["__doc_id", "__text_hash"])
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text_hash"))
    left = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("__boilerplate_lines", number.cast("long")))
    kept = docs.join(verdict.filter("__kept"), same)
    kept = kept.withColumn("text", F.when(F.col("__boilerplate_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)
