"""Best-fit decreasing packing of token sequences into training sequences of a fixed capacity.

Only lengths decide where a piece goes, and there are no more lengths than the capacity.
So the corpus is counted by length, the packing is planned once over those counts, and
every piece finds its place by its length and its number among the pieces of that length.
The plan equals best-fit decreasing over all pieces of the corpus, not over one task's share.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fixturecast.llm import tables
from fixturecast.llm.bpe import REMEMBERED, Known, byte_letters, chunks, read_merges
from fixturecast.session import new_run_dir, store

# str.split also cuts at the four information separators, which tokenizers keep as symbols.
SEPARATOR, SPACE = re.compile("[\x1c-\x1f]"), re.compile(r"[^\S\x1c-\x1f]+")
CAPACITY = 2048
END_OF_DOCUMENT = 0


class OpenBins:
    """A segment tree over remaining capacities: how many open bins have each, and the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, remaining: int, bins: int) -> None:
        node = self.leaves + remaining
        while node:
            self.count[node] += bins
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open bin has."""
        node = self.leaves + length
        if self.count[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces by length, 1 to ``capacity``).

    Returns runs (length, first, rows, per_bin, sequence, offset): the pieces of that length
    numbered first to first + rows - 1 fill consecutive sequences from ``sequence`` on,
    ``per_bin`` in each, from ``offset`` on. Bins of equal remaining capacity are kept as
    ranges of sequence numbers, so the work depends on the lengths, not on the pieces.
    """
    tree, ranges, runs, sequences = OpenBins(capacity), defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            remaining = tree.tightest(length)
            if remaining is None:  # open as many new bins as the rest needs
                remaining, start, bins = capacity, sequences, -(-left // (capacity // length))
                sequences += bins
            else:
                start, bins = ranges[remaining].pop()
                tree.add(remaining, -bins)
            fits = remaining // length  # a bin that took one piece is then the tightest for the next
            full, rest = divmod(min(left, bins * fits), fits)
            used = full + (rest > 0)
            runs.append((length, placed, full * fits + rest, fits, start, capacity - remaining))
            for at, n, now in (
                (start, full, remaining - fits * length),
                (start + full, used - full, remaining - rest * length),
                (start + used, bins - used, remaining),
            ):
                if n and now:
                    ranges[now].append((at, n))
                    tree.add(now, n)
            placed += full * fits + rest
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns doc_id, piece, length (1 to ``capacity``).

    The pieces of a sequence lie gapless from offset 0. ``pieces`` is read three times; hand
    in a stored table. The plan that is broadcast grows with the capacity, not with the rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "_length long, _from long, _rows long, _per long, _sequence long, _offset long"
    runs = pieces.sparkSession.createDataFrame(plan(counts, capacity), schema)
    at = F.col("_number") - F.col("_from")
    return (
        tables.number_within(pieces, "length", ["doc_id", "piece"], "_number")
        .join(F.broadcast(runs), (F.col("length") == F.col("_length")) & at.between(0, F.col("_rows") - 1))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_per")))
        .withColumn("offset", F.col("_offset") + at % F.col("_per") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


class Words:
    """A tokenizer file of the word kind: text is normalised, white space dropped, and BPE runs within words.

    Ids equal the tokenizer's own. It normalises all new words in one call; words with
    a special token's text are left to it altogether.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = read_merges(spec)
        # The spaces between words are found too: they tell which pieces belong to one word.
        self.cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.inner, self.final = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.inner[byte], self.final[byte] = vocab[letter], vocab[letter + end]
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.forget()

    def forget(self) -> None:
        self.known = Known()
        self.known.add([""], np.zeros(0, np.int64), np.array([0]))

    def learn(self, words: list[str]) -> None:
        if self.special.search(" ".join(words)):
            odd = [w for w in words if self.special.search(w)]
            ids = [e.ids for e in self.tokenizer.encode_batch(odd, add_special_tokens=False)]
            self.known.add(odd, np.concatenate([np.array(i, np.int64) for i in ids]), np.array([len(i) for i in ids]))
            words = [w for w in words if w not in self.known.at]
        if not words:
            return
        raw = list(map(str.encode, self.cut.findall(self.tokenizer.normalizer.normalize_str(" ".join(words)))))
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        space = data[np.cumsum(size) - 1] == 32
        owner, size, data = np.cumsum(space)[~space], size[~space], data[data != 32]
        symbols, last = self.inner[data], np.cumsum(size) - 1
        symbols[last] = self.final[data[last]]
        ids, length = self.merges.apply(symbols, size) if len(size) else (symbols, size)
        self.known.add(words, ids, np.bincount(owner, length, len(words)).astype(np.int64))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's number of ids."""
        each = [SPACE.split(t) if SEPARATOR.search(t) else t.split() for t in texts]
        if len(self.known.at) > REMEMBERED:
            self.forget()
        self.learn(list(set().union(*each) - self.known.at.keys()))
        return self.known.join(each)


@lru_cache(maxsize=2)
def load(path: str) -> Words:
    return Words(path)


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, id_type: str = "<u4") -> DataFrame:
    """Cut each document's tokens into pieces of at most ``capacity`` ids.

    ``path`` is a tokenizer file that keeps no white space and joins nothing across it, so
    a text's ids are those of its words. A document is its text's ids and END_OF_DOCUMENT;
    a null or empty text is that one id. Returns doc_id, piece (from 0), start, length and
    tokens (binary: ids of ``id_type``, by default unsigned 32-bit little-endian integers). Only
    documents above the capacity are cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load(path)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            docs, done = batch.column("doc_id"), 0
            for part in chunks(texts):
                ids, sizes = words.encode(part)
                rows, ends = [], np.cumsum(sizes)
                for doc, a, b in zip(range(done, done + len(part)), ends - sizes, ends):
                    own = np.append(ids[a:b], END_OF_DOCUMENT).astype(id_type)
                    rows += [(doc, i // capacity, i, own[i : i + capacity]) for i in range(0, len(own), capacity)]
                done += len(part)
                doc, piece, start, own = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [docs.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(o) for o in own], pa.int64()), pa.array([o.tobytes() for o in own], pa.binary())],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, tokens binary")


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents: the pieces with their tokens, ``sequence_id`` and ``offset``.

    Tokens are unsigned little-endian ids of 16 bits, or of 32 if the vocabulary needs them. The
    pieces are written to the session's shared folder once and read from there. A sequence is
    its pieces' tokens in the order of ``offset``.
    """
    id_type = "<u2" if load(path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    pieces = token_pieces(docs, path, capacity, id_type)
    return pack(store(pieces, new_run_dir(docs.sparkSession, "token-pieces")), capacity)
