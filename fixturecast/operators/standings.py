"""Standings: played competition tables, expected group tables from fixture
probabilities, and the selection and seeding of knockout qualifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.operators.draws import round_robin
from fixturecast.functions.probability import DEFAULT_STRENGTH, scoring_rate

THIRD = 1.0 / 3.0
# Summation order can flip a tie in the last bits; sort keys are compared at this precision.
SORT_DIGITS = 9


def _key(col: str):
    return F.round(F.col(col), SORT_DIGITS)


def group_standings(appearances: DataFrame) -> DataFrame:
    """Per league, tournament and calendar year (an edition): each team's played table and finish."""
    apps = appearances.withColumn("year", F.year("date"))
    table = apps.groupBy("league_id", "tournament", "year", "team").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).alias("w"),
        F.count_if(F.col("goals_for") == F.col("goals_against")).alias("d"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("l"),
        F.sum(F.col("goals_for").cast("long")).alias("gf"),
        F.sum(F.col("goals_against").cast("long")).alias("ga"),
    )
    table = table.withColumn("gd", F.col("gf") - F.col("ga")).withColumn("pts", F.lit(3) * F.col("w") + F.col("d"))
    w = Window.partitionBy("league_id", "tournament", "year").orderBy(
        F.desc("pts"), F.desc("gd"), F.desc("gf"), F.asc("team")
    )
    return table.withColumn("finish", F.row_number().over(w).cast("int")).select(
        "league_id", "tournament", F.col("year").cast("int"), "team", "played", "w", "d", "l", "gf", "ga", "gd", "pts", "finish"
    )


def pair_probabilities(pairs: DataFrame, forecasts: DataFrame, a: str = "home", b: str = "away") -> DataFrame:
    """Symmetric (p_a, p_draw, p_b) of arbitrary (a, b) pairs; a missing forecast row counts as 1/3 each."""
    f = forecasts.select(
        "league_id", F.col("home").alias(a), F.col("away").alias(b),
        F.col("p_home").alias("__h"), F.col("p_draw").alias("__d"), F.col("p_away").alias("__a"),
    )
    m = forecasts.select(
        "league_id", F.col("away").alias(a), F.col("home").alias(b),
        F.col("p_home").alias("__mh"), F.col("p_draw").alias("__md"), F.col("p_away").alias("__ma"),
    )
    j = pairs.join(f, ["league_id", a, b], "left").join(m, ["league_id", a, b], "left")

    def c(name):
        return F.coalesce(F.col(name), F.lit(THIRD))

    pa = F.lit(0.5) * (c("__h") + c("__ma"))
    pd_ = F.lit(0.5) * (c("__d") + c("__md"))
    pb = F.lit(0.5) * (c("__a") + c("__mh"))
    j = j.withColumn("__pa", pa).withColumn("__pd", pd_).withColumn("__pb", pb)
    s = F.col("__pa") + F.col("__pd") + F.col("__pb")
    zero = s == 0
    out = (
        j.withColumn("p_a", F.when(zero, F.lit(THIRD)).otherwise(F.col("__pa") / s))
        .withColumn("p_draw", F.when(zero, F.lit(THIRD)).otherwise(F.col("__pd") / s))
        .withColumn("p_b", F.when(zero, F.lit(THIRD)).otherwise(F.col("__pb") / s))
        .withColumn("has_forecast", F.col("__h").isNotNull())
    )
    return out.drop(*[x for x in out.columns if x.startswith("__")])


def fixture_rates(pairs: DataFrame, strengths: DataFrame, has_forecast: str = "has_forecast") -> DataFrame:
    """Scoring rates of (home, away) pairs from team strengths; 1.0 strengths for a pair without a forecast."""
    sh = strengths.select("league_id", F.col("team").alias("home"), F.col("attack").alias("__ah"), F.col("defense").alias("__dh"))
    sa = strengths.select("league_id", F.col("team").alias("away"), F.col("attack").alias("__aa"), F.col("defense").alias("__da"))
    j = pairs.join(sh, ["league_id", "home"], "left").join(sa, ["league_id", "away"], "left")

    def s(name):
        return F.when(F.col(has_forecast), F.coalesce(F.col(name), F.lit(DEFAULT_STRENGTH))).otherwise(F.lit(DEFAULT_STRENGTH))

    out = j.withColumn("rate_home", scoring_rate(s("__ah"), s("__da"))).withColumn("rate_away", scoring_rate(s("__aa"), s("__dh")))
    return out.drop(*[x for x in out.columns if x.startswith("__")])


def expected_standings(groups: DataFrame, forecasts: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected group tables: wins, draws, losses, goals and points summed over each group's fixtures.

    Sums go by position, so an entry whose team is still unknown (null) gets its line too.
    """
    probs = pair_probabilities(round_robin(groups), forecasts)
    rated = fixture_rates(probs, strengths)
    home = rated.select(
        "league_id", "grp", F.col("home_pos").alias("pos"),
        F.col("p_a").alias("w"), F.col("p_draw").alias("d"), F.col("p_b").alias("l"),
        F.col("rate_home").alias("gf"), F.col("rate_away").alias("ga"),
        (F.lit(3.0) * F.col("p_a") + F.col("p_draw")).alias("pts"),
    )
    away = rated.select(
        "league_id", "grp", F.col("away_pos").alias("pos"),
        F.col("p_b").alias("w"), F.col("p_draw").alias("d"), F.col("p_a").alias("l"),
        F.col("rate_away").alias("gf"), F.col("rate_home").alias("ga"),
        (F.lit(3.0) * F.col("p_b") + F.col("p_draw")).alias("pts"),
    )
    sums = home.unionByName(away).groupBy("league_id", "grp", "pos").agg(
        *[F.sum(c).alias(c) for c in ["w", "d", "l", "gf", "ga", "pts"]]
    )
    table = groups.select("league_id", "grp", "team", "pos").join(sums, ["league_id", "grp", "pos"], "left")
    zero = F.lit(0.0)
    table = table.select(
        "league_id", "grp", "team", "pos",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["w", "d", "l", "gf", "ga", "pts"]],
    ).withColumn("gd", F.col("gf") - F.col("ga"))
    w = Window.partitionBy("league_id", "grp").orderBy(_key("pts").desc(), _key("gd").desc(), _key("gf").desc(), F.asc("pos"))
    return table.withColumn("finish", F.row_number().over(w).cast("int")).select(
        "league_id", "grp", "team", "pos", "w", "d", "l", "gf", "ga", "gd", "pts", "finish"
    )


def select_qualifiers(table: DataFrame, top: int = 2, wildcards: int = 8) -> DataFrame:
    """Top two of each group plus the best third-placed teams by points, goal difference and goals."""
    thirds = table.filter(F.col("finish") == top + 1)
    w = Window.partitionBy("league_id").orderBy(_key("pts").desc(), _key("gd").desc(), _key("gf").desc(), F.asc("grp"))
    best_thirds = thirds.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= wildcards).drop("__r")
    leaders = table.filter(F.col("finish") <= top)
    label = F.when(F.col("finish") == 1, "winner").when(F.col("finish") == 2, "runner_up").otherwise("third")
    return leaders.unionByName(best_thirds).select(
        "league_id", "team", "grp", "finish", "pts", "gd", "gf", label.alias("qualified_as")
    )


def seed_qualifiers(qualifiers: DataFrame) -> DataFrame:
    """Seeds: winners, then runners-up, then thirds, each by points, goal difference and goals."""
    w = Window.partitionBy("league_id").orderBy(
        F.asc("finish"), _key("pts").desc(), _key("gd").desc(), _key("gf").desc(), F.asc("grp")
    )
    return qualifiers.withColumn("seed", F.row_number().over(w).cast("int")).select("league_id", "team", "seed")


def fixture_predictions(fixtures: DataFrame, forecasts: DataFrame, strengths: DataFrame) -> DataFrame:
    """Every group fixture with symmetric probabilities (4 places), the most likely outcome and its modal score.

    The score is the most probable scoreline given that outcome, so it never
    contradicts it; ties between outcomes go home, draw, away.
    """
    from fixturecast.functions.probability import modal_scores, with_modal_scores

    probs = pair_probabilities(fixtures, forecasts)
    rated = with_modal_scores(fixture_rates(probs, strengths), "rate_home", "rate_away")
    pa, pd_, pb = F.col("p_a"), F.col("p_draw"), F.col("p_b")
    likely = F.when((pa >= pd_) & (pa >= pb), "Home Win").when(pd_ >= pb, "Draw").otherwise("Away Win")
    scores = modal_scores()
    score = (
        F.when(F.col("most_likely") == "Home Win", scores["score_home"])
        .when(F.col("most_likely") == "Draw", scores["score_draw"])
        .otherwise(scores["score_away"])
    )
    return rated.withColumn("most_likely", likely).select(
        "league_id", "grp", "home", "away",
        F.bround(pa, 4).alias("p_home"), F.bround(pd_, 4).alias("p_draw"), F.bround(pb, 4).alias("p_away"),
        "most_likely", score.alias("score"),
    )
