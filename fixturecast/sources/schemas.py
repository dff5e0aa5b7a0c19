"""Declared schemas of the input feeds and lookups.

Readers never infer types: every feed is read with one of these schemas, after
its header names are trimmed and lower-cased, so columns bind by name.
"""

from pyspark.sql import types as T

MATCH_RESULTS = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_score", T.StringType()),
        T.StructField("away_score", T.StringType()),
        T.StructField("tournament", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("neutral", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TEAM_PROFILES = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("rank", T.DoubleType()),
        T.StructField("pre_tournament_rank", T.DoubleType()),
        T.StructField("squad_total_market_value_eur", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]
)

DRAW_SLOTS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("slot_no", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("group_letter", T.StringType()),
        T.StructField("is_placeholder", T.BooleanType()),
    ]
)

PLAYOFF_OUTCOMES = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("placeholder", T.StringType()),
        T.StructField("team", T.StringType()),
    ]
)

PAIR_FORECASTS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("home", T.StringType()),
        T.StructField("away", T.StringType()),
        T.StructField("p_home", T.DoubleType()),
        T.StructField("p_draw", T.DoubleType()),
        T.StructField("p_away", T.DoubleType()),
    ]
)

TOURNAMENT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("finish", T.IntegerType()),
        T.StructField("stage", T.IntegerType()),
    ]
)

TEAM_ALIASES = T.StructType([T.StructField("alias", T.StringType()), T.StructField("canonical", T.StringType())])

ZONE_MEMBERS = T.StructType([T.StructField("team", T.StringType()), T.StructField("zone", T.StringType())])

ZONE_STRENGTHS = T.StructType([T.StructField("zone", T.StringType()), T.StructField("strength", T.DoubleType())])

BY_TABLE = {
    "match_results": MATCH_RESULTS,
    "team_profiles": TEAM_PROFILES,
    "draw_slots": DRAW_SLOTS,
    "playoff_outcomes": PLAYOFF_OUTCOMES,
    "pair_forecasts": PAIR_FORECASTS,
    "tournament_runs": TOURNAMENT_RUNS,
    "team_aliases": TEAM_ALIASES,
    "zone_members": ZONE_MEMBERS,
    "zone_strengths": ZONE_STRENGTHS,
}

# Columns a feed may lack; they are filled with these values (None means null).
DEFAULTS = {
    "match_results": {"tournament": "Unknown", "neutral": False, "city": None, "country": None},
    "team_profiles": {"version": 0},
    "draw_slots": {"is_placeholder": False},
}

# Alternative header names accepted for a column.
SYNONYMS = {
    "team_profiles": {"team": ["team", "country", "nation", "team_name"], "pre_tournament_rank": ["pre_tournament_rank", "fifa_rank_pre_tournament"]},
    "draw_slots": {"team": ["team", "country", "nation", "team_name"], "group_letter": ["group_letter", "group", "grp"]},
}
