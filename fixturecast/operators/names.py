"""Team-name keys and alias resolution.

Raw names are resolved once per distinct spelling: the distinct vocabulary is
keyed (NFKD only for non-ASCII spellings), matched against the alias lookup and
joined back to the fact rows as a size-checked broadcast dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.text import strip_ws, with_name_key


def distinct_names(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null texts of the given columns, as ``raw_name``."""
    parts = [df.select(F.col(c).alias("raw_name")) for c in cols]
    return reduce(DataFrame.unionAll, parts).filter(F.col("raw_name").isNotNull()).distinct()


def team_name_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct raw spelling in ``cols`` with its match key (raw_name, name_key)."""
    return with_name_key(distinct_names(df, cols), "raw_name")


def alias_keys(aliases: DataFrame) -> DataFrame:
    """Alias lookup by match key; a key shared by several canonical names maps to the smallest."""
    keyed = with_name_key(aliases.select("alias", "canonical").filter(F.col("alias").isNotNull()), "alias")
    return keyed.groupBy("name_key").agg(F.min("canonical").alias("canonical"))


def resolve_names(raw_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each ``raw_name`` to its canonical team: alias by match key, else the trimmed spelling."""
    keyed = with_name_key(raw_names.select("raw_name"), "raw_name")
    lookup = alias_keys(aliases)
    return keyed.join(lookup, "name_key", "left").select(
        "raw_name", F.coalesce(F.col("canonical"), strip_ws(F.col("raw_name"))).alias("team")
    )


def resolve_team_aliases(df: DataFrame, cols: list[str], aliases: DataFrame) -> DataFrame:
    """One row per distinct raw spelling of ``cols`` with its resolved team (raw_name, team)."""
    return resolve_names(distinct_names(df, cols), aliases)


def resolve_columns(df: DataFrame, cols: list[str], aliases: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Replace each name column of ``df`` by its resolved team; nulls stay null.

    The name map is built from the distinct spellings of ``vocabulary`` (default
    ``df``; pass the raw table to key names without re-running ``df``'s plan).
    It is small, so adaptive execution broadcasts it after measuring it.
    """
    name_map = resolve_team_aliases(vocabulary if vocabulary is not None else df, cols, aliases)
    out = df
    for c in cols:
        m = name_map.select(F.col("raw_name").alias(f"__raw_{c}"), F.col("team").alias(f"__team_{c}"))
        out = out.join(m, out[c] == m[f"__raw_{c}"], "left").withColumn(c, F.col(f"__team_{c}")).drop(
            f"__raw_{c}", f"__team_{c}"
        )
    return out


def team_name_variants(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per league and canonical team, each raw spelling that resolves to it and its number of uses."""
    cells = results.select("league_id", F.col("home_team").alias("raw_name")).unionAll(
        results.select("league_id", F.col("away_team").alias("raw_name"))
    )
    uses = cells.filter(F.col("raw_name").isNotNull()).groupBy("league_id", "raw_name").agg(F.count("*").alias("uses"))
    name_map = resolve_team_aliases(results, ["home_team", "away_team"], aliases)
    return uses.join(name_map, "raw_name").select("league_id", "team", "raw_name", "uses")


def team_name_gaps(contests: DataFrame, latest: DataFrame, draw: DataFrame, forecasts: DataFrame, zones: DataFrame) -> DataFrame:
    """Every team of a league with the tables that know it, and the spelling that its records should join.

    Names are compared exactly, so a team with contests but without a profile or forecast shows up
    as a gap. ``same_as`` names the team of the same league and match key with the most contests
    (then the smallest name), null for that team itself and for names without a letter or digit.
    The sources are stacked and folded in one aggregate, whose partial sums keep hot teams small.
    """
    sources = {
        "contests": contests.select("league_id", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team")),
        "in_profiles": latest.select("league_id", "team"),
        "in_draw": draw.filter(~F.col("is_placeholder")).select("league_id", "team"),
        "in_forecasts": forecasts.select("league_id", F.explode(F.array("home", "away")).alias("team")),
    }
    seen = reduce(DataFrame.unionAll, [df.withColumn("source", F.lit(name)) for name, df in sources.items()])
    found = seen.filter("team IS NOT NULL").groupBy("league_id", "team").agg(
        F.count_if(F.col("source") == "contests").alias("contests"),
        *[F.bool_or(F.col("source") == name).alias(name) for name in list(sources)[1:]],
    )
    keys = with_name_key(found.select("team").distinct(), "team")
    listed = zones.select("team", F.lit(True).alias("has_zone")).distinct()
    known = found.join(keys, "team").join(listed, "team", "left")
    main = F.first("team").over(Window.partitionBy("league_id", "name_key").orderBy(F.desc("contests"), "team"))
    return known.withColumn("main", main).select(
        "league_id", "team", "contests", "in_profiles", "in_draw", "in_forecasts",
        F.coalesce("has_zone", F.lit(False)).alias("has_zone"),
        F.when((F.col("name_key") != "") & (F.col("main") != F.col("team")), F.col("main")).alias("same_as"),
    )
