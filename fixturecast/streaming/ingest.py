"""Structured Streaming jobs over a folder of raw result files.

Both jobs read the folder as a file stream and process each micro-batch with
``foreachBatch``. Progress lives in the query's checkpoint folder, and every
write of a micro-batch goes to a fresh attempt folder that is committed under
the batch id, so a batch replayed after a restart is either skipped (already
committed) or replaces an attempt that was never committed and never read.

- ``ingest_results`` merges each micro-batch into a ContestStore, so the stored
  contests equal the clean table of everything read so far.
- ``stream_features`` does the same, then recomputes the pre-contest features
  of the leagues the batch touched and emits every contest of those leagues
  dated on or after the batch's earliest contest. A late result therefore
  re-emits its own row and every later row of its league; the feature table
  keeps the latest emission per match_id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fixturecast.operators import profiles, training
from fixturecast.sources import readers
from fixturecast.streaming.store import ContestStore


def raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The folder's raw result files as a stream, in file order, a few files per micro-batch."""
    schema = spark.read.parquet(source_dir).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge(store: ContestStore, batch: DataFrame, batch_id: int, aliases: DataFrame) -> None:
    """Merge one micro-batch. Its files are read once, for the rows, the names and the quarantine."""
    raw = readers.conform(batch, "match_results").persist()
    store.merge(batch_id, raw, aliases)
    raw.unpersist()


def ingest_results(
    spark: SparkSession, source_dir: str, store_path: str, checkpoint: str, aliases: DataFrame, files_per_batch: int = 1
) -> ContestStore:
    """Stream the raw results into a de-duplicated contests store; returns the store."""
    store = ContestStore(spark, store_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge(store, batch, batch_id, aliases)

    _run(raw_stream(spark, source_dir, files_per_batch), handle, checkpoint)
    return store


class FeatureSink:
    """Emitted feature rows per micro-batch; the table is the latest emission per match_id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self, batch_id: int) -> bool:
        try:
            commits = self.spark.read.schema("batch_id long, attempt string").parquet(f"{self.path}/commits")
        except AnalysisException:
            return False
        return commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write one micro-batch's emissions in a fresh attempt folder, then commit that attempt."""
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        rows.write.parquet(f"{self.path}/emitted/batch_id={batch_id}/attempt={attempt}")
        self.spark.createDataFrame([(attempt,)], "attempt string").write.mode("overwrite").parquet(
            f"{self.path}/commits/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        try:
            emitted = self.spark.read.option("basePath", f"{self.path}/emitted").parquet(f"{self.path}/emitted")
            commits = self.spark.read.parquet(f"{self.path}/commits")
        except AnalysisException:
            raise ValueError("nothing emitted yet") from None
        live = emitted.join(commits.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi")
        payload = [c for c in training.TRAINING_COLUMNS if c != "match_id"]
        picked = live.groupBy("match_id").agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("__row"))
        out = picked.select("match_id", *[F.col(f"__row.{c}").alias(c) for c in payload])
        return out.select(*training.TRAINING_COLUMNS)


def stream_features(
    spark: SparkSession,
    source_dir: str,
    work: str,
    checkpoint: str,
    aliases: DataFrame,
    latest_profiles: DataFrame,
    zone_members: DataFrame,
    zone_strengths: DataFrame,
    files_per_batch: int = 1,
) -> FeatureSink:
    """Stream raw results and emit pre-contest features, restating leagues that receive late rows."""
    store = ContestStore(spark, f"{work}/contests")
    sink = FeatureSink(spark, f"{work}/features")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge(store, batch, batch_id, aliases)
        try:
            segment = store.segments().filter(F.col("batch_id") == batch_id)
            if segment.limit(1).count() == 0:
                return
        except AnalysisException:
            return
        # A corrected contest also changes the rows after its old place.
        touched = segment.select("league_id", "date").union(store.changed_since(batch_id - 1))
        first = touched.groupBy("league_id").agg(F.min("date").alias("__from"))
        history = store.read().join(first.select("league_id"), "league_id", "left_semi")
        attrs = profiles.team_attributes(profiles.teams_played(history), latest_profiles, zone_members, zone_strengths)
        feats = training.contest_features(history, attrs)
        emit = feats.join(first, "league_id").filter(F.col("date") >= F.col("__from")).drop("__from")
        sink.write(batch_id, emit.select(*training.TRAINING_COLUMNS))

    _run(raw_stream(spark, source_dir, files_per_batch), handle, checkpoint)
    return sink
