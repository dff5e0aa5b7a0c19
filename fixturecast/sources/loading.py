"""Loading folders of delimited text files into the clean tables that every other job reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.operators import cleaning, draws, profiles
from fixturecast.session import store
from fixturecast.sources import readers

# Per clean table: the feed it comes from and the function that cleans it with the alias table.
DATASETS = {
    "contests": ("match_results", cleaning.clean_results),
    "profiles": ("team_profiles", profiles.latest_team_profiles),
    "slots": ("draw_slots", draws.clean_draw),
}


def load_source_files(spark: SparkSession, folders: dict[str, str], aliases: DataFrame, out: str) -> DataFrame:
    """Read each dataset's folder of CSV files, clean it and write it to ``<out>/<dataset>``.

    ``folders`` names a folder for each of contests, profiles and slots. The rows as read are kept
    below ``<out>/read``, so the text is parsed once. Returns, per dataset and league, the rows
    read and the rows written. Raises FileNotFoundError if a dataset has no file; nothing is
    written then.
    """
    feeds = {name: readers.read_folder(spark, folders[name], table) for name, (table, _) in DATASETS.items()}
    counts = []
    for name, (_, clean) in DATASETS.items():
        raw = store(feeds[name], f"{out}/read/{name}")
        written = store(clean(raw, aliases), f"{out}/{name}")
        rows = raw.select("league_id", F.lit(1).alias("r"), F.lit(0).alias("w")).unionByName(
            written.select("league_id", F.lit(0).alias("r"), F.lit(1).alias("w"))
        )
        counts.append(
            rows.groupBy(F.lit(name).alias("dataset"), "league_id").agg(F.sum("r").alias("rows_read"), F.sum("w").alias("rows_written"))
        )
    return reduce(DataFrame.unionByName, counts)
