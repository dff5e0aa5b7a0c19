"""Group draws: cleaning, placeholder resolution, validation, the ranked fallback
draw, and the pair and fixture lists of the final groups.

A league's draw is small and bounded (48 slots), so per-league windows are cheap;
the work still runs in parallel across leagues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.text import strip_ws
from fixturecast.operators.names import resolve_columns

GROUP_LETTERS = "ABCDEFGHIJKL"
GROUP_SIZE = 4
FIELD_SIZE = 48


def clean_draw(draw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical team names, trimmed upper-case group labels and a boolean placeholder flag per slot."""
    resolved = resolve_columns(draw, ["team"], aliases)
    return resolved.select(
        "league_id",
        "slot_no",
        "team",
        F.upper(strip_ws(F.col("group_letter"))).alias("grp"),
        F.coalesce(F.col("is_placeholder"), F.lit(False)).alias("is_placeholder"),
    )


def resolve_draw_slots(clean: DataFrame, outcomes: DataFrame, candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Groups from the draw: bad labels dropped, known placeholders replaced in place, the rest
    filled in slot order from the best unplaced candidates and moved to the end of their group;
    each group keeps its first four entries (pos 1 to 4)."""
    valid = clean.filter(F.col("grp").isin(list(GROUP_LETTERS)))
    filled = resolve_columns(outcomes, ["team"], aliases).select(
        "league_id", F.col("placeholder").alias("team"), F.col("team").alias("__filled")
    ).distinct()
    slots = valid.join(filled, ["league_id", "team"], "left").withColumn(
        "__filled", F.when(F.col("is_placeholder"), F.col("__filled"))
    )
    placed = slots.filter(~F.col("is_placeholder") | F.col("__filled").isNotNull()).select(
        "league_id",
        "grp",
        F.coalesce(F.col("__filled"), F.col("team")).alias("team"),
        F.lit(0).alias("__phase"),
        F.col("slot_no").alias("__order"),
    )
    unresolved = slots.filter(F.col("is_placeholder") & F.col("__filled").isNull())
    unresolved = unresolved.withColumn("__k", F.row_number().over(Window.partitionBy("league_id").orderBy("slot_no")))
    taken = placed.filter(F.col("team").isNotNull()).select("league_id", "team").distinct()
    pool = candidates.join(taken, ["league_id", "team"], "left_anti")
    pool = pool.withColumn("__k", F.row_number().over(Window.partitionBy("league_id").orderBy("cand_no")))
    fills = unresolved.select("league_id", "grp", "__k").join(pool.select("league_id", "team", "__k"), ["league_id", "__k"]).select(
        "league_id", "grp", "team", F.lit(1).alias("__phase"), F.col("__k").alias("__order")
    )
    entries = placed.unionByName(fills)
    w = Window.partitionBy("league_id", "grp").orderBy("__phase", "__order")
    ranked = entries.withColumn("pos", F.row_number().over(w))
    return ranked.filter(F.col("pos") <= GROUP_SIZE).select("league_id", "grp", F.col("pos").cast("int"), "team")


def validate_groups(resolved: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per league: distinct labels, entries, and whether there are exactly groups A to L of four."""
    per_group = resolved.groupBy("league_id", "grp").agg(F.count("*").alias("__n"))
    per_league = per_group.groupBy("league_id").agg(
        F.count("*").alias("labels"),
        F.sum("__n").alias("entries"),
        F.bool_and(F.col("__n") == GROUP_SIZE).alias("__all4"),
    )
    out = leagues.select("league_id").distinct().join(per_league, "league_id", "left")
    labels = F.coalesce(F.col("labels"), F.lit(0)).cast("long")
    entries = F.coalesce(F.col("entries"), F.lit(0)).cast("long")
    valid = (labels == len(GROUP_LETTERS)) & F.coalesce(F.col("__all4"), F.lit(False))
    return out.select("league_id", labels.alias("labels"), entries.alias("entries"), valid.alias("valid"))


def top_up_roster(clean: DataFrame, candidates: DataFrame, size: int = FIELD_SIZE) -> DataFrame:
    """Fallback roster: named draw teams in slot order, then unlisted ranked candidates, padded with 'Team<i>'."""
    named = clean.filter(~F.col("is_placeholder") & F.col("team").isNotNull())
    named = named.withColumn("__i", F.row_number().over(Window.partitionBy("league_id").orderBy("slot_no")) - 1)
    counts = named.groupBy("league_id").agg(F.count("*").alias("__named"))
    extra = candidates.join(named.select("league_id", "team").distinct(), ["league_id", "team"], "left_anti")
    extra = extra.withColumn("__j", F.row_number().over(Window.partitionBy("league_id").orderBy("cand_no")) - 1)
    extra = extra.join(counts, "league_id", "left").select(
        "league_id", "team", (F.coalesce(F.col("__named"), F.lit(0)) + F.col("__j")).alias("__i")
    )
    listed = named.select("league_id", "team", "__i").unionByName(extra).filter(F.col("__i") < size)
    slots = clean.select("league_id").distinct().select("league_id", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("__i"))
    roster = slots.join(listed, ["league_id", "__i"], "left")
    team = F.coalesce(F.col("team"), F.concat(F.lit("Team"), F.col("__i").cast("string")))
    return roster.select("league_id", F.col("__i").cast("int").alias("roster_no"), team.alias("team"))


def snake_groups(roster: DataFrame, groups: int = len(GROUP_LETTERS)) -> DataFrame:
    """Deal the roster into groups by pots of twelve, even pots A to L and odd pots L to A."""
    i = F.col("roster_no")
    pot = F.floor(i / groups).cast("int")
    j = (i % groups).cast("int")
    idx = F.when(pot % 2 == 0, j).otherwise(F.lit(groups - 1) - j)
    letter = F.substring(F.lit(GROUP_LETTERS), idx + 1, 1)
    return roster.select("league_id", letter.alias("grp"), (pot + 1).cast("int").alias("pos"), "team")


def build_groups(resolved: DataFrame, validity: DataFrame, snake: DataFrame) -> DataFrame:
    """Per league the validated draw (path 'draw') or the snake fallback (path 'fallback')."""
    good = validity.filter(F.col("valid")).select("league_id")
    bad = validity.filter(~F.col("valid")).select("league_id")
    from_draw = resolved.join(good, "league_id", "left_semi").withColumn("path", F.lit("draw"))
    fallback = snake.join(bad, "league_id", "left_semi").withColumn("path", F.lit("fallback"))
    return from_draw.select("league_id", "grp", "pos", "team", "path").unionByName(
        fallback.select("league_id", "grp", "pos", "team", "path")
    )


def all_pairs(groups: DataFrame) -> DataFrame:
    """Every ordered pair of different entrants of a league.

    The entrant list is bounded by the draw (at most 48 per league), so the
    equi-join on league_id yields at most 48 x 47 rows per league.
    """
    teams = groups.filter(F.col("team").isNotNull()).select("league_id", "team").distinct()
    a = teams.select("league_id", F.col("team").alias("home"))
    b = teams.select("league_id", F.col("team").alias("away"))
    return a.join(b, "league_id").filter(F.col("home") != F.col("away"))


def round_robin(groups: DataFrame) -> DataFrame:
    """Every pair of a group's positions once, the earlier position at home, with both teams (which may be null)."""
    a = groups.select("league_id", "grp", F.col("pos").alias("home_pos"), F.col("team").alias("home"))
    b = groups.select("league_id", "grp", F.col("pos").alias("away_pos"), F.col("team").alias("away"))
    return a.join(b, ["league_id", "grp"]).filter(F.col("home_pos") < F.col("away_pos"))


def group_fixtures(groups: DataFrame) -> DataFrame:
    """Each group's round robin with its fixtures numbered."""
    w = Window.partitionBy("league_id", "grp").orderBy("home_pos", "away_pos")
    numbered = round_robin(groups).withColumn("fixture_no", F.row_number().over(w).cast("int"))
    return numbered.select("league_id", "grp", "fixture_no", "home", "away")
