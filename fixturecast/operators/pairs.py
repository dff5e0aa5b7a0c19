"""Pair-level operators over outcome forecasts: symmetric and knockout probabilities,
scoring rates, modal scorelines, display bands and forecast checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.probability import (
    DEFAULT_STRENGTH,
    band,
    decisive_prob,
    modal_scores,
    percent_label,
    scoring_rate,
    with_modal_scores,
)

THIRD = 1.0 / 3.0
LOSS_EPS = 1e-15


def symmetric_probabilities(forecasts: DataFrame) -> DataFrame:
    """Average each (a, b) forecast with the mirror of (b, a) and renormalise; removes home advantage.

    A missing mirror row counts as 1/3 each; a zero sum gives 1/3 each.
    """
    a = forecasts.select("league_id", F.col("home").alias("team_a"), F.col("away").alias("team_b"), "p_home", "p_draw", "p_away")
    b = forecasts.select(
        "league_id",
        F.col("away").alias("team_a"),
        F.col("home").alias("team_b"),
        F.col("p_home").alias("m_home"),
        F.col("p_draw").alias("m_draw"),
        F.col("p_away").alias("m_away"),
    )
    j = a.join(b, ["league_id", "team_a", "team_b"], "left")
    m_home = F.coalesce(F.col("m_home"), F.lit(THIRD))
    m_draw = F.coalesce(F.col("m_draw"), F.lit(THIRD))
    m_away = F.coalesce(F.col("m_away"), F.lit(THIRD))
    j = j.select(
        "league_id",
        "team_a",
        "team_b",
        (F.lit(0.5) * (F.col("p_home") + m_away)).alias("__a"),
        (F.lit(0.5) * (F.col("p_draw") + m_draw)).alias("__d"),
        (F.lit(0.5) * (F.col("p_away") + m_home)).alias("__b"),
    )
    s = F.col("__a") + F.col("__d") + F.col("__b")
    zero = s == 0
    return j.select(
        "league_id",
        "team_a",
        "team_b",
        F.when(zero, F.lit(THIRD)).otherwise(F.col("__a") / s).alias("p_a"),
        F.when(zero, F.lit(THIRD)).otherwise(F.col("__d") / s).alias("p_draw"),
        F.when(zero, F.lit(THIRD)).otherwise(F.col("__b") / s).alias("p_b"),
    )


def decisive_probabilities(symmetric: DataFrame) -> DataFrame:
    """Knockout win chance of each side of every ordered pair, draws shared in proportion."""
    p = decisive_prob(F.col("p_a"), F.col("p_draw"), F.col("p_b"))
    return symmetric.select("league_id", "team_a", "team_b", p.alias("p_a_wins"), (F.lit(1.0) - p).alias("p_b_wins"))


def probability_bands(forecasts: DataFrame) -> DataFrame:
    """Display band and one-decimal percentage of each pair's home-win probability."""
    return forecasts.select(
        "league_id", "home", "away", band(F.col("p_home")).alias("band"), percent_label(F.col("p_home")).alias("percent")
    )


def team_strengths(appearances: DataFrame, n: int = 20) -> DataFrame:
    """Per (league_id, team): mean goals scored and conceded over its last ``n`` appearances."""
    w = Window.partitionBy("league_id", "team").orderBy(F.desc("date"), F.desc("match_id"), F.desc("side_ord"))
    recent = appearances.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") <= n)
    return recent.groupBy("league_id", "team").agg(
        F.avg("goals_for").alias("attack"), F.avg("goals_against").alias("defense")
    )


def scoring_rates(pairs: DataFrame, strengths: DataFrame, home: str = "home", away: str = "away") -> DataFrame:
    """Expected goals of both sides of each pair; a team without contests has strengths 1.0."""
    sh = strengths.select("league_id", F.col("team").alias(home), F.col("attack").alias("__ah"), F.col("defense").alias("__dh"))
    sa = strengths.select("league_id", F.col("team").alias(away), F.col("attack").alias("__aa"), F.col("defense").alias("__da"))
    j = pairs.join(sh, ["league_id", home], "left").join(sa, ["league_id", away], "left")
    ah = F.coalesce(F.col("__ah"), F.lit(DEFAULT_STRENGTH))
    dh = F.coalesce(F.col("__dh"), F.lit(DEFAULT_STRENGTH))
    aa = F.coalesce(F.col("__aa"), F.lit(DEFAULT_STRENGTH))
    da = F.coalesce(F.col("__da"), F.lit(DEFAULT_STRENGTH))
    keep = [c for c in pairs.columns]
    return j.select(*keep, scoring_rate(ah, da).alias("rate_home"), scoring_rate(aa, dh).alias("rate_away"))


def modal_scorelines(rates: DataFrame) -> DataFrame:
    """Most probable score of each pair overall and per outcome, from its scoring rates."""
    scores = modal_scores()
    return with_modal_scores(rates, "rate_home", "rate_away").select("league_id", "home", "away", *[c.alias(name) for name, c in scores.items()])


def forecast_log_loss(contests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Mean log loss per league of the forecasts of contests whose ordered pair has one."""
    f = forecasts.select("league_id", F.col("home").alias("home_team"), F.col("away").alias("away_team"), "p_home", "p_draw", "p_away")
    j = contests.select("league_id", "home_team", "away_team", "home_score", "away_score").join(
        f, ["league_id", "home_team", "away_team"]
    )
    hs, as_ = F.col("home_score"), F.col("away_score")
    p_true = F.when(hs > as_, F.col("p_home")).when(hs == as_, F.col("p_draw")).otherwise(F.col("p_away"))
    loss = -F.log(F.greatest(p_true, F.lit(LOSS_EPS)))
    return j.groupBy("league_id").agg(F.count("*").alias("scored"), F.avg(loss).alias("log_loss"))


def forecast_sanity(forecasts: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Per league: rows, bad sums, all-zero rows, out-of-range values and missing mirror pairs."""
    mirror = forecasts.select("league_id", F.col("away").alias("home"), F.col("home").alias("away"), F.lit(True).alias("__m")).distinct()
    j = forecasts.join(mirror, ["league_id", "home", "away"], "left")
    ph, pd_, pa = F.col("p_home"), F.col("p_draw"), F.col("p_away")
    bad_sum = F.abs(ph + pd_ + pa - F.lit(1.0)) > tol
    zero = (ph == 0) & (pd_ == 0) & (pa == 0)
    out_of_range = (ph < 0) | (ph > 1) | (pd_ < 0) | (pd_ > 1) | (pa < 0) | (pa > 1)
    agg = j.groupBy("league_id").agg(
        F.count("*").alias("pairs"),
        F.count_if(bad_sum).alias("bad_sum"),
        F.count_if(zero).alias("zero_rows"),
        F.count_if(out_of_range).alias("out_of_range"),
        F.count_if(F.col("__m").isNull()).alias("missing_mirror"),
        F.count_if(bad_sum & ~zero).alias("__bad_nonzero"),
    )
    ok = (F.col("__bad_nonzero") == 0) & (F.col("out_of_range") == 0) & (F.col("missing_mirror") == 0)
    return agg.select("league_id", "pairs", "bad_sum", "zero_rows", "out_of_range", "missing_mirror", ok.alias("ok"))
