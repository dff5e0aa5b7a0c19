"""The jobs of this package over one folder of tables: each takes a session and the folder, and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.llm import (
    alignment, bpe, chat, html_text, jaccard, merkle, mixing, packing, quality, sharding, tables, topk, toxicity, url_filter,
)
from fixturecast.session import new_run_dir, store

SHARDS = 40
QUERY_SHARE = 50
NEIGHBOURS = 5
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both: a check that a tokenized corpus loses nothing."""
    path = bpe.vocabulary("byte_bpe_50k.json")
    docs = tables.read(spark, folder, "documents").select("doc_id", bpe.encode("text", path).alias("ids"))
    return docs.withColumn("decoded", bpe.decode("ids", path)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences, with a checksum of each piece."""
    docs = tables.read(spark, folder, "documents")
    pieces = packing.token_pieces(docs, bpe.vocabulary("word_bpe_49k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(store(pieces, new_run_dir(spark, "token-pieces")))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str):
    """The toxicity model of the labelled documents that are not held out.

    The labels are drawn first: their number is bounded, so they are broadcast and no other text moves.
    """
    labels = tables.read(spark, folder, "labels").filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    drawn = docs.select("doc_id", "text").join(F.broadcast(toxicity.draw(labels)), "doc_id")
    return toxicity.fit(store(drawn, new_run_dir(spark, "labelled-texts")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether it was held out of training."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by its smallest document."""
    return jaccard.near_copies(tables.read(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """SHARDS shards of near-equal bytes, similar documents together, and each document's place in its shard."""
    docs = tables.read(spark, folder, "documents").select(
        "doc_id", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"),
    )
    docs = store(docs, new_run_dir(spark, "document-sizes"))
    axes = [sharding.category("lang"), sharding.magnitude("size")]
    dealt = sharding.shard(docs, axes, "size", "text_hash", "doc_id", SHARDS)
    return tables.number_within(dealt, "shard", ["doc_id", "text_hash"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url. A page's labels are those of the document whose number ends its path."""
    good = F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    labels = tables.read(spark, folder, "labels").groupBy(F.col("doc_id").alias("_doc")).agg(good)
    pages = tables.read(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract(url_filter.path(F.col("url")), r"([0-9]{1,18})[^0-9/]*/?$", 1).try_cast("long")
    judged = url_filter.judge(pages.withColumn("_doc", number).join(labels, "_doc", "left").drop("_doc"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality signals of every document and whether it is kept."""
    judged = quality.judge(tables.read(spark, folder, "documents"))
    return judged.select("doc_id", *quality.SIGNALS, "base_failed", "kept", "boilerplate_words")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = tables.read(spark, folder, "pages").select("page_id", "url", html_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as chat training data from each participant's seat, with the characters to learn."""
    return chat.rotate(tables.read(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The NEIGHBOURS best partners, by inner product, of every vector whose id is divisible by QUERY_SHARE."""
    vectors = topk.scaled(tables.read(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk.search(vectors, vectors.filter(F.col("id") % QUERY_SHARE == 0), NEIGHBOURS)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, weighed by how common each pair is in the corpus."""
    docs = tables.read(spark, folder, "documents")
    return alignment.align(docs, bpe.vocabulary("byte_bpe_50k.json"), bpe.vocabulary("piece_bpe_32k.model"))


def sealed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the dataset's Merkle tree, and whether an audit accepts it.

    The audit is a drill: a seventh of the documents, by a checksum of their id, is altered in
    ``n_chars`` before the root is worked out again from the row and its path.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = merkle.row_digest(*fields[:3], F.col("n_chars") + 1, fields[4])
    drill = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    docs = tables.read(spark, folder, "documents").select("doc_id", "lang", merkle.row_digest(*fields).alias("sealed"), F.when(drill, altered).alias("found"))
    sealed = merkle.seal(docs, F.col("sealed"), "lang", ["doc_id"])
    folded = merkle.fold(F.coalesce("found", "leaf"), F.col("path"))
    return sealed.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a training mix takes of every document, with sources at their target weights."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = tables.read(spark, folder, "documents").select("doc_id", "source", size.alias("size"))
    return mixing.mix(docs, "source", "size", "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
