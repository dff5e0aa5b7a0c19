"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms. The factorization machine also learns
a weight for each pair of terms, from a few latent factors a term, so that an insult next to
the mention of a group counts for more than both alone. Terms are a text's words and the
opening bytes of longer words, which catch inflected and compounded forms that no labelled
text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fixturecast.llm import words as W

# Hash buckets for terms, and how many of them, the most telling by chi-squared test, the model sees.
BUCKETS = 1 << 18
SELECTED = 1000
# Terms whose share of toxic texts could be chance, at one in a thousand, are left out.
LEAST_CHI_SQUARED = 10.83
# The model is fitted on about this many labelled texts at most, drawn by a hash of their ids.
MOST_LABELLED = 50_000
OPENINGS = (4, 5, 6)
FACTORS, ROUNDS, STEP, PENALTY = 4, 200, 0.05, 1e-4
# Bytes that end a word: everything in ASCII but letters and digits.
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of each text: (text, bucket), with repetitions."""
    t = W.Texts(column, NO_LETTER)
    data, owner = W.LOWER[t.data], t.owner()
    texts, hashes = [owner], [W.spans(data, t.starts, t.ends)]
    for n in OPENINGS:
        longer = t.ends - t.starts > n
        texts.append(owner[longer])
        hashes.append(W.mix(W.spans(data, t.starts[longer], t.starts[longer] + n) + np.uint64(n)))
    return np.concatenate(texts), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class Machine:
    """A factorization machine over the SELECTED buckets, in ascending order."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The selected terms of each text, each once: (text, place in ``buckets``)."""
        text, bucket = terms(column)
        at = np.minimum(np.searchsorted(self.buckets, bucket), len(self.buckets) - 1)
        found = self.buckets[at] == bucket
        both = np.unique(text[found] * len(self.buckets) + at[found])
        return both // len(self.buckets), both % len(self.buckets)

    def scores(self, text: np.ndarray, at: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each text, and the sum of its terms' factors."""
        v = self.factors[at]
        total = np.stack([np.bincount(text, v[:, f], texts) for f in range(FACTORS)], axis=1)
        pairs = ((total**2).sum(axis=1) - np.bincount(text, (v**2).sum(axis=1), texts)) / 2
        margin = self.bias + np.bincount(text, self.weights[at], texts) + pairs
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30))), total

    def learn(self, text: np.ndarray, at: np.ndarray, labels: np.ndarray) -> None:
        """Minimise the log loss by gradient steps with adaptive moments (Adam)."""
        size = len(self.buckets)
        first, second = np.zeros((size + 1, FACTORS + 1)), np.zeros((size + 1, FACTORS + 1))
        for step in range(1, ROUNDS + 1):
            score, total = self.scores(text, at, len(labels))
            error = (score - labels) / len(labels)
            each = error[text]
            slope = np.zeros_like(first)
            slope[size, 0] = error.sum()
            slope[:size, 0] = np.bincount(at, each, size) + PENALTY * self.weights / size
            for f in range(FACTORS):
                pull = each * (total[text, f] - self.factors[at, f])
                slope[:size, f + 1] = np.bincount(at, pull, size) + PENALTY * self.factors[:, f] / size
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            move = STEP * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            self.bias -= move[size, 0]
            self.weights -= move[:size, 0]
            self.factors -= move[:size, 1:]


def draw(labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """About ``most`` rows of ``labels`` (doc_id, label), drawn by a hash of their ids; all if there are fewer."""
    rows = labels.filter(F.col("label").isin(0, 1))
    share = min(1.0, most / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit(labelled: DataFrame) -> Machine | None:
    """Fit on columns text and label (0 or 1) of a bounded number of rows, see ``draw``.

    Rows without a label are left out. With no row of one of the labels there is nothing
    to tell apart, and the result is None. Only counts and the selected terms of the
    rows reach the driver. ``labelled`` is read three times: hand in a stored table.
    """
    drawn = labelled.filter(F.col("label").isin(0, 1)).select("text", "label")
    counts = {r["label"]: r["count"] for r in drawn.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            text, bucket = terms(batch.column("text"))
            both = np.unique(text * BUCKETS + bucket)
            for label in (0, 1):
                seen[label] += np.bincount(both[labels[both // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
        held = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, seen[0, held], seen[1, held])], ["bucket", "clean", "toxic"])

    n0, n1 = (F.lit(float(counts[label])) for label in (0, 1))
    seen = drawn.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("a"), F.sum("toxic").alias("b"))
    # Chi-squared of a two-by-two table, corrected for small counts: how far a bucket's share of toxic texts is from the corpus's.
    n, held = n0 + n1, F.col("a") + F.col("b")
    gap = F.greatest(F.abs(F.col("b") * n0 - F.col("a") * n1) - n / 2, F.lit(0.0))
    apart = gap**2 * n / (n0 * n1 * held * F.greatest(n - held, F.lit(1.0)))
    telling = seen.withColumn("apart", apart).filter(F.col("apart") >= LEAST_CHI_SQUARED)
    top = [r["bucket"] for r in telling.orderBy(F.desc("apart"), "bucket").limit(SELECTED).collect()] or [0]
    start = np.random.default_rng(7).normal(0, 0.01, (len(top), FACTORS))
    machine = Machine(np.array(sorted(top), np.int64), 0.0, np.zeros(len(top)), start)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, at = machine.features(batch.column("text"))
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at))
            yield pa.RecordBatch.from_arrays([lists, batch.column("label").cast(pa.int64())], ["at", "label"])

    sample = drawn.mapInArrow(select, "at array<long>, label long").toPandas()
    sizes = sample["at"].map(len).to_numpy()
    machine.learn(np.repeat(np.arange(len(sample)), sizes), np.concatenate(sample["at"].to_list()).astype(np.int64), sample["label"].to_numpy())
    return machine


def score(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5 on) to ``docs``.

    Null and empty texts get the score of a text without any telling term, and without a
    model every text gets 0. Other columns stay as they are; an earlier score is replaced.
    """

    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(machine.scores(*machine.features(column), len(column))[0])

    found = scored("text") if machine else F.lit(0.0)
    return docs.drop("score", "predicted").withColumn("score", found).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
