"""Team profiles: the latest version per team and the per-team attributes the model uses.

Rank, squad value and zone come from the latest profile and apply to all past
contests of a team, as in the model's training recipe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.operators.names import resolve_columns

DEFAULT_RANK = 50.0
DEFAULT_ZONE_STRENGTH = 0.62
UNRANKED = 999.0


def latest_team_profiles(profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per (league_id, team): the whole row with the highest version, with one coalesced rank.

    Null versions lose to any number; ties go to source 'test', then the smaller
    rank, then the smaller squad value (nulls last). Values are never mixed across rows.
    """
    resolved = resolve_columns(profiles, ["team"], aliases).filter(F.col("team").isNotNull())
    rows = resolved.select(
        "league_id",
        "team",
        "version",
        F.coalesce(F.col("rank"), F.col("pre_tournament_rank")).cast("double").alias("rank"),
        "squad_total_market_value_eur",
        "source",
    )
    w = Window.partitionBy("league_id", "team").orderBy(
        F.col("version").desc_nulls_last(),
        F.when(F.col("source") == "test", 0).otherwise(1),
        F.col("rank").asc_nulls_last(),
        F.col("squad_total_market_value_eur").asc_nulls_last(),
    )
    return rows.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 1).drop("__n")


def teams_played(contests: DataFrame) -> DataFrame:
    """Distinct (league_id, team) on either side of the contests."""
    return (
        contests.select("league_id", F.col("home_team").alias("team"))
        .unionAll(contests.select("league_id", F.col("away_team").alias("team")))
        .distinct()
    )


def attach_rank(teams: DataFrame, latest: DataFrame, default: float = DEFAULT_RANK) -> DataFrame:
    """Each (league_id, team) with its profile rank, else the default; ``has_rank`` says which."""
    ranks = latest.select("league_id", "team", F.col("rank").alias("__rank"))
    joined = teams.join(ranks, ["league_id", "team"], "left")
    return joined.select(
        "league_id",
        "team",
        F.coalesce(F.col("__rank"), F.lit(default)).alias("rank"),
        F.col("__rank").isNotNull().alias("has_rank"),
    )


def value_fallback(latest: DataFrame) -> DataFrame:
    """Per league: the exact median of non-null, non-zero squad values (negatives count)."""
    v = F.col("squad_total_market_value_eur")
    return (
        latest.filter(v.isNotNull() & (v != 0))
        .groupBy("league_id")
        .agg(F.median(v).alias("fallback"))
    )


def attach_squad_value(teams: DataFrame, latest: DataFrame) -> DataFrame:
    """Each (league_id, team) with ``ln(1 + v)`` of its squad value; missing, zero or negative values take the league median (1.0 if none)."""
    values = latest.select("league_id", "team", F.col("squad_total_market_value_eur").alias("__v"))
    joined = teams.join(values, ["league_id", "team"], "left").join(value_fallback(latest), "league_id", "left")
    fallback = F.coalesce(F.col("fallback"), F.lit(1.0))
    v = F.when(F.col("__v").isNull() | (F.col("__v") <= 0), fallback).otherwise(F.col("__v"))
    return joined.select("league_id", "team", F.log1p(v).alias("value_log"))


def zone_strengths(zone_members: DataFrame, strengths: DataFrame, default: float = DEFAULT_ZONE_STRENGTH) -> DataFrame:
    """Team to zone to strength for every listed team (exact names)."""
    return zone_members.join(strengths, "zone", "left").select(
        "team", "zone", F.coalesce(F.col("strength"), F.lit(default)).alias("strength")
    )


def attach_zone_strength(teams: DataFrame, zone_members: DataFrame, strengths: DataFrame, default: float = DEFAULT_ZONE_STRENGTH) -> DataFrame:
    """Each (league_id, team) with its zone (null if unknown) and the zone's strength, else the default."""
    lookup = zone_strengths(zone_members, strengths, default)
    joined = teams.join(lookup, "team", "left")
    return joined.select("league_id", "team", "zone", F.coalesce(F.col("strength"), F.lit(default)).alias("strength"))


def team_attributes(teams: DataFrame, latest: DataFrame, zone_members: DataFrame, strengths: DataFrame) -> DataFrame:
    """Rank, log squad value and zone strength of each (league_id, team), defaults applied."""
    rank = attach_rank(teams, latest).select("league_id", "team", "rank")
    value = attach_squad_value(teams, latest)
    zone = attach_zone_strength(teams, zone_members, strengths).select("league_id", "team", "strength")
    return rank.join(value, ["league_id", "team"]).join(zone, ["league_id", "team"])


def rank_candidates(latest: DataFrame, version: int = 2026, unranked: float = UNRANKED) -> DataFrame:
    """Per league, candidate entrants of an edition by rank (unranked last as 999), ties by name.

    If any profile of the league has that version only those count, else all.
    """
    per_league = Window.partitionBy("league_id")
    has_version = F.max((F.col("version") == version).cast("int")).over(per_league) == 1
    pool = latest.withColumn("__has", F.coalesce(has_version, F.lit(False)))
    pool = pool.filter(~F.col("__has") | (F.col("version") == version)).filter(F.col("team").isNotNull())
    teams = pool.groupBy("league_id", "team").agg(F.min(F.coalesce(F.col("rank"), F.lit(unranked))).alias("sort_rank"))
    w = Window.partitionBy("league_id").orderBy("sort_rank", "team")
    return teams.withColumn("cand_no", F.row_number().over(w))
