"""Session helpers: a local session for tests and a shared work folder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, partitions: int | None = None, app: str = "fixturecast") -> SparkSession:
    """A local session with the settings the operators are written for (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the context's checkpoint folder, else from ``spark.checkpoint.dir``.
    Only a local session without either gets a fresh temporary folder (as in
    tests); a cluster session must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="fixturecast-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the work folder and return the saved copy.

    Used where a small derived table is read many times (groups, brackets,
    round-by-round plans), so later stages read files instead of re-running, and
    a lost executor costs a re-read, not a recomputation of the whole history.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder name below the work folder for one run of one job (writers create it)."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet to ``path`` (a folder this run created) and return the table read back.

    A stored table is read by every later step instead of re-running its plan,
    and survives the loss of the executors that computed it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    # Partition values come back with inferred types; restore the written ones and the column order.
    typed = {c: back[c].cast(df.schema[c].dataType).alias(c) for c in partition_by or []}
    return back.select(*[typed.get(c, back[c]) for c in df.columns])


def league_writer(df):
    """A writer of one folder per league. A league goes to one task, so its folder holds one file, not one of every task."""
    return df.repartition("league_id").write.mode("overwrite").partitionBy("league_id")
