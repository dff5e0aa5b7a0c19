"""Forecasts of past finals: state frozen on their eve. The contests are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fixturecast.operators import cleaning, features, training

TEAMS = [f"Team {i}" for i in range(8)]


def _contests(spark, later_score):
    """Four years of friendlies and two finals; from the second finals on, every result has ``later_score``."""
    rng, rows = random.Random(4), []
    for i in range(900):
        day = dt.date(2014, 7, 1) + dt.timedelta(days=i * 3)
        home, away = rng.sample(TEAMS, 2)
        finals = day.year in (2018, 2022) and day.month == 6
        home, away = (TEAMS[3], TEAMS[3]) if i == 7 else (home, away)
        score = later_score if day >= dt.date(2018, 6, 1) else (max(0, 4 - int(home[-1]) + rng.randrange(3)), rng.randrange(4))
        rows.append((i, 1, day, home, away, *score, "World Finals" if finals else "Friendly"))
    rows.append((2000, 1, dt.date(2018, 6, 29), TEAMS[0], TEAMS[1], *later_score, "World Finals"))
    rows.append((2001, 1, dt.date(2018, 6, 30), TEAMS[1], TEAMS[0], *later_score, "World Finals"))
    return spark.createDataFrame(rows, "match_id long, league_id long, date date, home_team string, away_team string, home_score int, away_score int, tournament string")


def test_a_contest_of_a_team_with_itself_is_one_meeting(spark):
    sides = cleaning.contest_appearances(_contests(spark, (1, 1)).filter("home_team = away_team"))
    assert [r["meetings"] for r in features.pair_snapshot(sides).collect()] == [1]
