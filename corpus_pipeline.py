"""From raw documents to packed training sequences: quality, toxicity, near copies, packing.

Each stage takes (spark, docs, folder) and works on everything the stage before it kept;
``folder`` holds the tables it needs besides, such as labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.llm import bpe, jaccard, jobs, packing, quality, tables, toxicity
from fixturecast.session import new_run_dir, store


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their hosts.

    Null and empty texts are too short and go. Repeated rows stay or go together.
    """
    return quality.clean(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, doesn't reject.

    Null and empty texts, and all texts where no label tells anything, stay. Every column passes unchanged.
    """
    rows = docs.select("text", F.struct("*").alias("row"))
    return toxicity.score(rows, jobs.toxicity_model(spark, docs, folder)).filter("predicted = 0").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near copies; a repeated row stays once.

    Null and empty texts are copies of nothing. Of rows without an id, one stays for each text.
    """
    first = jaccard.near_copies(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").unionByName(docs.filter("doc_id IS NULL"))
    return kept.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: every piece with its tokens, sequence and offset; a null or empty text is its end mark alone."""
    return packing.pack_documents(docs, bpe.vocabulary("word_bpe_49k.json"))


STAGES = [("quality rules", keep_quality), ("toxicity", drop_toxic), ("near copies", keep_one_copy), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; each result is written to the shared folder and read by the next."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), new_run_dir(spark, name.replace(" ", "-")))
    return docs
