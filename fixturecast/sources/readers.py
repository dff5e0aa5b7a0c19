"""Readers: Parquet and CSV feeds bound by header name to a declared schema.

A feed's header names are trimmed and lower-cased (team and draw feeds also turn
inner spaces into ``_``), synonyms are mapped to the declared name, absent
optional columns get their defaults, and every column is cast to its declared
type. Several files of one feed are read one schema at a time and unioned by
name, because a single multi-file read binds columns by position.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixturecast.sources import schemas

# What the CSV reader takes for a missing cell: a control character that no text consists of.
NO_CELL = "\x01"
SPACE_TO_UNDERSCORE = {"team_profiles", "draw_slots"}


def normalise_headers(df: DataFrame, table: str) -> DataFrame:
    """Trim and lower-case column names; team and draw feeds also turn spaces into underscores."""
    names = []
    for name in df.columns:
        clean = name.strip().lower()
        if table in SPACE_TO_UNDERSCORE:
            clean = clean.replace(" ", "_")
        names.append(clean)
    return df.toDF(*names)


def _typed(col: Column, dtype: T.DataType) -> Column:
    """``col`` as ``dtype``; text that doesn't state such a value becomes null."""
    return col.try_cast(dtype)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Bind a feed to the declared schema of ``table`` by column name.

    Synonyms: the first accepted name present, in the feed's own column order.
    Absent columns with a default get it; other absent columns become null.
    """
    schema = schemas.BY_TABLE[table]
    df = normalise_headers(df, table)
    present = df.columns
    synonyms = schemas.SYNONYMS.get(table, {})
    defaults = schemas.DEFAULTS.get(table, {})
    out = []
    for field in schema.fields:
        accepted = synonyms.get(field.name, [field.name])
        source = next((c for c in present if c in accepted), None)
        if source is None and field.name == "team" and table == "team_profiles" and present:
            source = present[0]
        if source is not None:
            out.append(_typed(F.col(f"`{source}`"), field.dataType).alias(field.name))
        elif field.name in defaults:
            out.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One Parquet feed, conformed to the schema of ``table``."""
    return conform(spark.read.parquet(path), table)


def _csv(spark: SparkSession) -> DataFrameReader:
    """A reader for delimited text with a header row that leaves every cell as it is.

    Quoted cells may hold line breaks, commas, doubled quotes and backslashes, so a file is
    read by one task; split large feeds over several files. An empty cell is null, a quoted
    empty cell is empty text.
    """
    return spark.read.options(header=True, inferSchema=False, mode="PERMISSIVE", multiLine=True, quote='"', escape='"', nullValue=NO_CELL)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One CSV feed with a header row; every cell is read as text, then cast by name."""
    return conform(_csv(spark).csv(path), table)


def read_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All CSV files below ``folder`` as one feed, whatever their headers' order, case and padding.

    One pass over the first lines groups the files by header; each header is then read once,
    bound by name, and the groups are united. Columns that a file lacks are null or get their
    defaults. Raises FileNotFoundError if no file has a header.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    first = (
        lines.filter("_metadata.file_block_start = 0").groupBy(F.col("_metadata.file_path").alias("path"))
        .agg(F.first("value").alias("header"))  # the block's lines are read in order by one task
    )
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header").collect()
    frames = []
    for header, paths in groups:
        names = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]), [])
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        ending = "\r\n" if header.endswith("\r") else "\n"
        reader = _csv(spark).options(recursiveFileLookup=True, lineSep=ending).schema(schema)
        frames.append(conform(reader.csv(folder).filter(F.col("_metadata.file_path").isin(paths)), table))
    if not frames:
        raise FileNotFoundError(f"no file with a header below {folder}")
    return union_sources(frames)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a feed by its file format (``.csv`` or Parquet)."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, table)
    return read_parquet(spark, path, table)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Union-all by column name; columns missing from a frame are null."""
    frames = [f for f in frames if f is not None]
    if not frames:
        raise ValueError("no source frames")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_sources(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read several files of one feed, each bound by its own header, and union them by name.

    Paths that do not exist are skipped.
    """


    def found(path: str) -> DataFrame | None:
        try:
            return read_table(spark, path, table)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    return union_sources([found(p) for p in paths])


def discover_csv(spark: SparkSession, root: str, hints: tuple[str, ...] = ()) -> str:
    """Find a CSV file below ``root``.

    Hints are tried in order as case-insensitive substrings of the file name; the
    first matching path in sorted order wins. Without a match the largest file wins.
    Only the file listing (path and length) reaches the driver.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .load(root)
        .select("path", "length")
        .withColumn("file_name", F.lower(F.element_at(F.split("path", "/"), -1)))
    )
    for hint in hints:
        hit = listing.filter(F.col("file_name").contains(hint.lower())).orderBy("path").select("path").limit(1).collect()
        if hit:
            return hit[0]["path"]
    largest = listing.orderBy(F.desc("length"), "path").select("path").limit(1).collect()
    if not largest:
        raise FileNotFoundError(f"no CSV file below {root}")
    return largest[0]["path"]
