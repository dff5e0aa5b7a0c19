"""Cleaning of the raw results feed into contests, and the per-contest views built on them.

A contest row has typed date and scores and canonical team names. Rows that fail
cleaning are kept aside with a reason (the quarantine); repeated deliveries of a
match collapse to one row, the latest delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.functions import importance as imp
from fixturecast.functions.outcomes import outcome_label, parse_date, parse_score, points
from fixturecast.operators.names import resolve_columns

MIN_DATE = "1990-01-01"

CONTEST_COLUMNS = [
    "match_id",
    "league_id",
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
]


def parse_results(raw: DataFrame, min_date: str = MIN_DATE) -> DataFrame:
    """Typed date and scores of each raw row, plus ``reason``: the first check it fails, or null.

    Reasons in order: bad_date, missing_team, bad_score, before_1990.
    """
    date = parse_date(F.col("date"))
    hs = parse_score(F.col("home_score"))
    as_ = parse_score(F.col("away_score"))
    typed = raw.select(
        "match_id",
        "league_id",
        date.alias("date"),
        "home_team",
        "away_team",
        hs.alias("home_score"),
        as_.alias("away_score"),
        "tournament",
        "city",
        "country",
        "neutral",
        "ingested_at",
    )
    reason = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.col("home_team").isNull() | F.col("away_team").isNull(), "missing_team")
        .when(F.col("home_score").isNull() | F.col("away_score").isNull(), "bad_score")
        .when(F.col("date") < F.lit(min_date).cast("date"), "before_1990")
    )
    return typed.withColumn("reason", reason)


def latest_delivery(rows: DataFrame, key: str = "match_id", order: str = "ingested_at") -> DataFrame:
    """One row per key: the one delivered last (for feeds whose deliveries of a key may differ)."""
    payload = [c for c in rows.columns if c not in (key,)]
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(order)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in payload])


def clean_results(raw: DataFrame, aliases: DataFrame, min_date: str = MIN_DATE) -> DataFrame:
    """Clean contests: one row per surviving match_id, canonical names, modern era only."""
    kept = parse_results(raw, min_date).filter(F.col("reason").isNull()).drop("reason")
    # Repeated deliveries of a match collapse to the one delivered last: an
    # aggregate on the single match_id key, partially combined before the shuffle.
    once = latest_delivery(kept).drop("ingested_at")
    # Spellings come straight from the two raw name columns (a pruned scan), a
    # superset of those that survive cleaning.
    vocabulary = raw.select("home_team", "away_team")
    resolved = resolve_columns(once, ["home_team", "away_team"], aliases, vocabulary)
    return resolved.select(*CONTEST_COLUMNS)


def quarantine(raw: DataFrame, min_date: str = MIN_DATE) -> DataFrame:
    """Raw rows that fail cleaning, with their match_id, league, arrival time and reason."""
    return (
        parse_results(raw, min_date)
        .filter(F.col("reason").isNotNull())
        .select("match_id", "league_id", "ingested_at", "reason")
    )


def results_quality_report(raw: DataFrame, min_date: str = MIN_DATE) -> DataFrame:
    """Raw rows per league and cleaning outcome: repeat, a drop reason, or kept.

    Deliveries of one match_id are copies, so the first delivery's outcome is
    the match's outcome and every later delivery is a repeat. One aggregate per
    match_id (combined map-side) gives both counts without sorting the feed.
    """
    parsed = parse_results(raw, min_date).select(
        "match_id", "league_id", "ingested_at", F.coalesce(F.col("reason"), F.lit("kept")).alias("outcome")
    )
    first = F.struct("league_id", "outcome")
    per_match = parsed.groupBy("match_id").agg(
        F.count("*").alias("__n"), F.min_by(first, F.col("ingested_at")).alias("__first")
    )
    firsts = per_match.select(F.col("__first.league_id").alias("league_id"), F.col("__first.outcome").alias("outcome"), F.lit(1).cast("long").alias("__c"))
    repeats = per_match.filter(F.col("__n") > 1).select(
        F.col("__first.league_id").alias("league_id"), F.lit("repeat").alias("outcome"), (F.col("__n") - 1).alias("__c")
    )
    return firsts.unionByName(repeats).groupBy("league_id", "outcome").agg(F.sum("__c").alias("rows"))


def match_outcomes(contests: DataFrame) -> DataFrame:
    """Outcome label, points of each side and goal difference of every contest."""
    hs, as_ = F.col("home_score"), F.col("away_score")
    return contests.select(
        "match_id",
        outcome_label(hs, as_).alias("label"),
        points(hs, as_).alias("home_points"),
        points(as_, hs).alias("away_points"),
        (hs - as_).cast("int").alias("goal_diff"),
    )


def contest_appearances(contests: DataFrame) -> DataFrame:
    """Two team-side rows per contest, in one pass over the contests.

    ``side_ord`` (0 home, 1 away) orders the two sides of one contest, so in a
    contest of a team against itself the home side comes first.
    """
    home = F.struct(
        F.lit("home").alias("side"),
        F.lit(0).alias("side_ord"),
        F.col("home_team").alias("team"),
        F.col("away_team").alias("opponent"),
        F.col("home_score").alias("goals_for"),
        F.col("away_score").alias("goals_against"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.lit(1).alias("side_ord"),
        F.col("away_team").alias("team"),
        F.col("home_team").alias("opponent"),
        F.col("away_score").alias("goals_for"),
        F.col("home_score").alias("goals_against"),
    )
    sides = contests.select("match_id", "league_id", "date", "tournament", F.inline(F.array(home, away)))
    return sides.select(
        "match_id",
        "side",
        "side_ord",
        "league_id",
        "date",
        "team",
        "opponent",
        "goals_for",
        "goals_against",
        points(F.col("goals_for"), F.col("goals_against")).alias("points"),
        (F.col("goals_for") > F.col("goals_against")).alias("won"),
        "tournament",
    )


def tournament_importance(results: DataFrame) -> DataFrame:
    """Each distinct tournament text (null as one row) with its importance and tier."""
    names = results.select("tournament").distinct()
    return names.select(
        "tournament",
        imp.importance(F.col("tournament")).alias("importance"),
        imp.importance_tier(F.col("tournament")).alias("tier"),
    )
