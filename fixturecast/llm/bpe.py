"""Byte-level BPE: text to token ids and back, many words per numpy step.

A text is cut into pieces by the byte-level split pattern. Distinct pieces that a
worker has not met yet are encoded together: their symbols lie in one flat array, a
round finds every word's lowest-ranked adjacent pair by binary search over the sorted
pair keys and merges it in all words at once, and rounds end when no word has a pair
left. Results stay in a bounded per-process vocabulary, so frequent pieces are looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int64).max
# Pieces a process remembers, and characters it encodes in one go.
REMEMBERED = 1_000_000
AT_ONCE = 4_000_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, mapped to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class Merges:
    """The merge table: pair keys in sorted order with each pair's rank, and each rank's product."""

    def __init__(self, left: np.ndarray, right: np.ndarray, product: np.ndarray):
        key = left.astype(np.int64) << 32 | right
        order = np.argsort(key, kind="stable")
        self.keys, self.ranks, self.product = key[order], order.astype(np.int64), product
        # A product that an earlier merge already uses may start a better pair at once,
        # so such merges go one at a time, leftmost first; all others merge everywhere in a word.
        used = np.full(int(max(left.max(), right.max(), product.max())) + 1, NO_PAIR)
        rank = np.arange(len(product))
        np.minimum.at(used, left, rank)
        np.minimum.at(used, right, rank)
        self.alone = used[product] < rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words of non-zero ``lengths`` to the end: their final symbols and lengths."""
        words, done = np.arange(len(lengths)), []
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = NO_PAIR
        while len(words):
            best = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            live = best != NO_PAIR
            if live.sum() <= 0.7 * len(words):
                shown = np.repeat(live, lengths)
                done.append((words[~live], lengths[~live], symbols[~shown]))
                words, lengths, best, symbols, ranks = words[live], lengths[live], best[live], symbols[shown], ranks[shown]
                if not len(words):
                    break
            owner = np.repeat(np.arange(len(words)), lengths)
            at = np.flatnonzero((ranks == best[owner]) & (ranks != NO_PAIR))
            # Overlapping hits (a run of one symbol): every second one from the left.
            turn = np.arange(len(at))
            opens = np.diff(at, prepend=-2) != 1
            keep = (turn - np.maximum.accumulate(np.where(opens, turn, 0))) % 2 == 0
            keep &= ~self.alone[ranks[at]] | (np.diff(owner[at], prepend=-1) != 0)
            at = at[keep]
            symbols[at] = self.product[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            last[at] |= last[at + 1]  # a merged symbol ends its word if the one it swallowed did
            lengths = lengths - np.bincount(owner[at], minlength=len(words))
            at -= np.arange(len(at))
            symbols, ranks, last = symbols[stays], ranks[stays], last[stays]
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = changed[at - 1] = True  # -1 is the spare last place
            fresh = np.flatnonzero(changed[:-1] & ~last)
            ranks[fresh] = self.rank(symbols[fresh], symbols[fresh + 1])
            ranks[last] = NO_PAIR
        order = np.concatenate([d[0] for d in done])
        size = np.concatenate([d[1] for d in done])
        flat = np.concatenate([d[2] for d in done])
        back = np.argsort(order)
        return gather(flat, (np.cumsum(size) - size)[back], size[back]), size[back]


class Known:
    """The ids of the pieces that a process has encoded so far."""

    def __init__(self) -> None:
        self.at: dict[str, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.at.update(zip(pieces, range(len(self.at), len(self.at) + len(pieces))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(lengths) - lengths])
        self.length = np.concatenate([self.length, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def join(self, each: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as lists of pieces, in one array, and each text's number of ids."""
        at = np.fromiter(map(self.at.__getitem__, chain.from_iterable(each)), np.int64)
        sizes = np.concatenate([[0], np.cumsum(self.length[at])])
        ends = np.cumsum([len(pieces) for pieces in each])
        return gather(self.ids, self.start[at], self.length[at]), np.diff(sizes[ends], prepend=0)


def read_merges(spec: dict) -> Merges:
    """The merge table of a vocabulary file."""
    vocab = spec["model"]["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    return Merges(*(np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs))))


class ByteBpe:
    """A byte-level BPE vocabulary file, loaded once per process."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.merges = read_merges(spec)
        letters = byte_letters()
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.token_length = np.array([len(t) for t in table])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        self.known = Known()
        for text, token in self.special.items():
            self.known.add([text], np.array([token]), np.array([1]))

    def pieces(self, text: str) -> list[str]:
        if self.cut is None or not any(s in text for s in self.special):
            return PIECE.findall(text)
        parts = self.cut.split(text)  # special tokens are at the odd places
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else PIECE.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's number of ids."""
        each = [self.pieces(t) for t in texts]
        if len(self.known.at) > REMEMBERED:
            self.forget()
        new = list(set().union(*each) - self.known.at.keys())
        if new:
            raw = [p.encode() for p in new]
            symbols = self.first[np.frombuffer(b"".join(raw), np.uint8)]
            self.known.add(new, *self.merges.apply(symbols, np.array([len(r) for r in raw])))
        return self.known.join(each)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return gather(self.token_bytes, self.token_start[ids], self.token_length[ids]).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks(texts: list[str], characters: int = AT_ONCE) -> Iterator[list[str]]:
    """Consecutive texts of about ``characters`` characters; a longer text is alone."""
    part: list[str] = []
    size = 0
    for text in texts:
        if part and size + len(text) > characters:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def encode(text: Column | str, path: str) -> Column:
    """Token ids of a text column as binary: unsigned 32-bit little-endian integers, one after the other.

    ``path`` is a byte-level BPE file that every worker can read. Special tokens in a text
    become their own ids, none are added. A null text counts as empty and gives no ids.
    """

    @arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for batch in batches:
            out = []
            for part in chunks([t or "" for t in batch.to_pylist()]):
                ids, sizes = bpe.encode(part)
                raw, ends = ids.astype("<u4").tobytes(), np.cumsum(sizes) * 4
                out += [raw[a:b] for a, b in zip(ends - sizes * 4, ends)]
            yield pa.array(out, pa.binary())

    return encoded(text)


def decode(ids: Column | str, path: str) -> Column:
    """The text of a binary id column as ``encode`` makes it, special tokens included; null ids give an empty text."""

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for batch in batches:
            yield pa.array([bpe.decode(np.frombuffer(b or b"", "<u4")) for b in batch.to_pylist()], pa.string())

    return decoded(ids)
