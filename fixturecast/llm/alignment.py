"""Aligning the tokens of two tokenizers over a corpus: which ids of one stand for which of the other.

Both tokenizers cut the same bytes. Where both cut, a group ends; a token of one and a token
of the other are linked where their bytes overlap. Copies are common in crawled text, so
documents are shuffled by their whole text, each distinct text is tokenized and aligned
once, and counts of linked id pairs weigh it by its number of copies. The measures then go
back to all documents with that text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.llm import bpe
from fixturecast.session import new_run_dir, store

ALIGNED = """
    text_id binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
    a array<int>, b array<int>, times array<int>
"""
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
# Most linked id pairs, and most texts, that are broadcast: those with the most documents.
BROADCAST_PAIRS = 500_000
BROADCAST_TEXTS = 1_000
# Characters that are tokenized at once; a longer text is alone.
AT_ONCE = 2_000_000


class Side:
    """A tokenizer's tokens as bytes, and their ids as decimals with the sign that follows them in a list of groups."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = np.array([*tokens, None], object)[:-1]
        self.length = np.array([len(t) for t in tokens])
        self.shown = np.array([[b"%d%s" % (i, sign) for sign in (b",", b"|", b";", b"")] for i in range(len(tokens))], object)

    def keeps(self, ids: np.ndarray, sizes: np.ndarray, raw: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text, joined, are its bytes."""
        joined = b"".join(self.tokens[ids].tolist())
        ends = np.cumsum(np.concatenate([[0], self.length[ids]]))[np.concatenate([[0], np.cumsum(sizes)])]
        return np.array([joined[i:j] == text for i, j, text in zip(ends, ends[1:], raw)], bool)


class Aligner:
    """A byte-level BPE vocabulary and a sentencepiece model, loaded once per process."""

    def __init__(self, byte_file: str, piece_file: str):
        self.bytes = bpe.ByteBpe(byte_file)
        self.bytes.cut = None  # special tokens in a text are plain text
        cuts = zip(self.bytes.token_start, self.bytes.token_length)
        self.a = Side([self.bytes.token_bytes[i : i + n].tobytes() for i, n in cuts])
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.b = Side([self.piece_bytes(i) for i in range(self.pieces.get_piece_size())])

    def piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> Iterator[dict]:
        """The measures and distinct linked pairs of each text. Texts whose tokens change them have none."""
        raw = [b" " + t.encode() for t in texts]
        a, a_sizes = self.bytes.encode([" " + t for t in texts])
        each = self.pieces.encode(texts, num_threads=1)
        b, b_sizes = np.fromiter(chain.from_iterable(each), np.int64), np.array([len(ids) for ids in each])
        whole = self.a.keeps(a, a_sizes, raw) & self.b.keeps(b, b_sizes, raw) & np.array([bool(t) for t in texts])
        a, b = a[np.repeat(whole, a_sizes)].astype(np.int64), b[np.repeat(whole, b_sizes)]
        a_sizes, b_sizes = a_sizes * whole, b_sizes * whole
        # Which bytes end a token of either side. The bytes between two cuts belong to one token of each: they are one link.
        a_ends, b_ends = np.zeros((2, self.a.length[a].sum() + 1), bool)
        a_ends[np.cumsum(self.a.length[a])] = True
        b_ends[np.cumsum(self.b.length[b])] = True
        cut = np.flatnonzero(a_ends | b_ends)
        a_cut, b_cut = a_ends[cut], b_ends[cut]
        both = a_cut & b_cut
        a_at, b_at = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        owner = np.repeat(np.arange(len(texts)), a_sizes)[a_at]
        links, groups = (np.bincount(o, minlength=len(texts)) for o in (owner, owner[both]))
        pairs, times = np.unique((owner * len(self.a.length) + a[a_at]) * len(self.b.length) + b[b_at], return_counts=True)
        pairs, pair_b = np.divmod(pairs, len(self.b.length))
        pair_owner, pair_a = np.divmod(pairs, len(self.a.length))
        group = np.cumsum(both) - both
        closes = a_at[both] + 1, b_at[both] + 1
        shown = self.shown(a, b, group[a_cut], group[b_cut], both[a_cut], both[b_cut], closes, np.cumsum(a_sizes + b_sizes))
        ends = np.searchsorted(pair_owner, np.arange(len(texts) + 1))
        for i, (start, end, text) in enumerate(zip(ends, ends[1:], shown)):
            yield {
                "n_a": a_sizes[i], "n_b": b_sizes[i], "n_groups": groups[i], "n_links": links[i],
                "groups_sha256": hashlib.sha256(text).hexdigest() if whole[i] else "",
                "a": pair_a[start:end], "b": pair_b[start:end], "times": times[start:end],
            }

    def shown(self, a, b, a_group, b_group, a_last, b_last, closes, text_end) -> Iterator[bytes]:
        """Each text's groups, such as ``a1,a2|b1;a3|b2,b3``.

        ``closes`` holds, for each group, the number of tokens of either side up to its end.
        """
        out = np.empty(len(a) + len(b), object)
        # A token comes after those of its own side before it and those of the other side in earlier groups.
        b_before = np.concatenate([[0], closes[1]])[a_group]
        out[np.arange(len(a)) + b_before] = self.a.shown[a, a_last.astype(int)]
        b_place = np.arange(len(b)) + closes[0][b_group]
        is_end = np.zeros(len(out) + 1, bool)
        is_end[text_end] = True
        out[b_place] = self.b.shown[b, np.where(is_end[b_place + 1], 3, b_last * 2)]
        for start, end in zip(np.concatenate([[0], text_end]), text_end):
            yield b"".join(out[start:end].tolist())


@lru_cache(maxsize=2)
def load(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def align_texts(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Measures, distinct linked pairs and their numbers of links for each row of ``text_id``, ``text`` and ``copies``."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(byte_file, piece_file)
        ints = pa.list_(pa.int32())
        schema = pa.schema(
            [("text_id", pa.binary()), ("copies", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
             ("groups_sha256", pa.string()), ("a", ints), ("b", ints), ("times", ints)]
        )
        for batch in batches:
            at = 0
            for part in bpe.chunks(batch.column("text").to_pylist(), AT_ONCE):
                rows = batch.slice(at, len(part))
                at += len(part)
                found = list(aligner.align(part))
                columns = [rows.column("text_id"), rows.column("copies")]
                columns += [pa.array([f[field.name] for f in found], field.type) for field in list(schema)[2:]]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return texts.select("text_id", "text", "copies").mapInArrow(aligned, ALIGNED)


def most_frequent(counts: DataFrame, count: str, most: int) -> Column:
    """A condition on ``count`` that holds for at most ``most`` rows, those with the highest counts."""
    level = F.floor(F.log2(F.col(count)) * 8)
    rows = sorted(counts.groupBy(level).count().collect(), reverse=True)  # at most 512 levels
    lowest, held = None, 0
    for found, size in rows:
        held += size
        if held > most:
            break
        lowest = found
    return F.lit(False) if lowest is None else level >= lowest


def join_counts(rows: DataFrame, counts: DataFrame, keys: list[str], frequent: Column) -> DataFrame:
    """Join unique ``counts`` to ``rows``; the frequent ones are broadcast, so the shuffled rest has no hot key."""
    top = F.broadcast(counts.filter(frequent))
    rest = rows.join(F.broadcast(counts.filter(frequent).select(*keys)), keys, "left_anti").join(counts.filter(~frequent), keys)
    return rows.join(top, keys).unionByName(rest)


def align(
    docs: DataFrame, byte_file: str, piece_file: str, broadcast_pairs: int = BROADCAST_PAIRS, broadcast_texts: int = BROADCAST_TEXTS,
) -> DataFrame:
    """doc_id and MEASURES for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``n_a``, ``n_b``: tokens by the byte-level BPE file, of a space and the text, and by the
    sentencepiece model. ``n_groups``, ``n_links``: stretches between common cuts, and linked
    token pairs. The count of an id pair is the number of documents that hold it linked;
    ``count_sum`` adds it up over the links, and ``n_best`` counts the links whose count is the
    highest of their first id. ``groups_sha256`` is the digest of the groups' ids.

    Special tokens in a text are plain text. A text that is null or empty, or that one of the
    tokenizers changes, has zeros and an empty digest. Repeated rows count as documents of
    their own. Workers must be able to read both files.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    ids = store(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("text_id")), new_run_dir(spark, "text-ids"))
    distinct = docs.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies")).withColumn("text_id", F.unhex(F.sha2("text", 256)))
    aligned = store(align_texts(distinct, byte_file, piece_file), new_run_dir(spark, "aligned-texts"))

    links = aligned.select("text_id", "copies", F.inline(F.arrays_zip("a", "b", "times")))
    counts = links.groupBy("a", "b").agg(F.sum("copies").alias("documents"))
    best = F.col("documents") == F.max("documents").over(Window.partitionBy("a"))
    counts = store(counts.withColumn("best", best), new_run_dir(spark, "pair-counts"))
    scored = join_counts(links, counts, ["a", "b"], most_frequent(counts, "documents", broadcast_pairs)).groupBy("text_id").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    measured = aligned.drop("a", "b", "times").join(scored, "text_id", "left").fillna(0, ["n_best", "count_sum"])
    measured = store(measured, new_run_dir(spark, "text-measures"))
    frequent = most_frequent(measured, "copies", broadcast_texts)
    return join_counts(ids, measured, ["text_id"], frequent).select("doc_id", *MEASURES)
