"""Merging arriving result batches: idempotent store merges and incremental state with late rows.

The result rows below are made up for the tests, including a junk score, a
re-delivery and a result that arrives after later-dated ones.
"""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from pyspark.sql import functions as F
from fixturecast.operators import features, training
from fixturecast.operators.cleaning import contest_appearances
from fixturecast.operators.ratings import elo_ratings
from fixturecast.plans.pipeline import Pipeline
from fixturecast.session import league_writer, new_run_dir
from fixturecast.sources.schemas import MATCH_RESULTS


def _raw(spark, rows):
    full = []
    for match_id, league, date, home, away, hs, as_, tournament, hour in rows:
        full.append((match_id, league, date, home, away, hs, as_, tournament, None, None, False,
                     dt.datetime(2024, 1, 1, hour)))
    return spark.createDataFrame(full, MATCH_RESULTS)


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("ATL", "Atlantis")], "alias string, canonical string")


BATCH0 = [
    (1, 1, "2020-01-01", "Atlantis", "Borduria", "2", "1", "Friendly", 0),
    (2, 1, "2020-02-01", "Borduria", "Carpania", "0", "0", "World Finals", 0),
    (3, 2, "2020-01-05", "Dorland", "Elbonia", "1", "3", "Cup", 0),
]
BATCH1 = [
    (4, 1, "2020-03-01", "atl", "Carpania", "3", "0", "World Finals", 1),
    (2, 1, "2020-02-01", "Borduria", "Carpania", "0", "0", "World Finals", 1),
    (5, 2, "2020-02-05", "Dorland", "Elbonia", "NA", "1", "Cup", 1),
]
LATE = [
    (6, 1, "2020-01-15", "Carpania", "Atlantis", "1", "1", "World Finals qualification", 2),
    (7, 2, "2020-03-05", "Elbonia", "Dorland", "2", "2", "Cup", 2),
]


def feed(spark, ids, date="2020-01-05"):
    """Result rows made up for the test, one match per id between teams of one league."""
    rows = [(i, 1, date, f"t{i % 5}", f"t{(i + 1) % 5}", "1", "0", "Friendly", None, None, True, f"2021-01-01 00:00:{i:02d}") for i in ids]
    names = "match_id long, league_id long, date string, home_team string, away_team string, home_score string, away_score string"
    raw = spark.createDataFrame(rows, f"{names}, tournament string, city string, country string, neutral boolean, at string")
    return raw.withColumn("ingested_at", F.to_timestamp("at")).drop("at")


def _files(path: str, pattern: str) -> list[str]:
    return glob.glob(f"{path.removeprefix('file:')}/{pattern}", recursive=True)


def test_contests_kept_for_a_run_have_no_folder_per_league(spark, small):
    p = Pipeline(spark, small)
    assert p.contests.count() > 0
    assert _files(p.run_dir, "contests/*.parquet") and not _files(p.run_dir, "contests/league_id=*")


def test_a_league_folder_holds_one_file(spark):
    path = new_run_dir(spark, "league-files-test")
    league_writer(spark.range(1000).selectExpr("id", "id % 5 as league_id").repartition(6)).parquet(path)
    assert len(_files(path, "league_id=*/*.parquet")) == 5
