"""Access to the input tables of one data folder.

A folder holds one Parquet file per table (``<name>.parquet``). Each read is
bound to the declared schema of its table; reads are lazy and cheap to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixturecast.sources import readers


class Tables:
    """Lazy readers for the feeds and lookups of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return readers.read_parquet(self.spark, self.path(name), name)

    @property
    def match_results(self) -> DataFrame:
        return self.read("match_results")

    @property
    def team_profiles(self) -> DataFrame:
        return self.read("team_profiles")

    @property
    def draw_slots(self) -> DataFrame:
        return self.read("draw_slots")

    @property
    def playoff_outcomes(self) -> DataFrame:
        return self.read("playoff_outcomes")

    @property
    def pair_forecasts(self) -> DataFrame:
        return self.read("pair_forecasts")

    @property
    def tournament_runs(self) -> DataFrame:
        return self.read("tournament_runs")

    @property
    def team_aliases(self) -> DataFrame:
        return self.read("team_aliases")

    @property
    def zone_members(self) -> DataFrame:
        return self.read("zone_members")

    @property
    def zone_strengths(self) -> DataFrame:
        return self.read("zone_strengths")
