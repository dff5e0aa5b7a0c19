"""Probability expressions: knockout win chance, display bands and modal scorelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 9  # scores 0..8 per side
RATE_MIN, RATE_MAX = 0.2, 4.5
DEFAULT_STRENGTH = 1.0


def decisive_prob(p_a: Column, p_draw: Column, p_b: Column) -> Column:
    """Chance that side a wins a tie that must be decided, the draw shared in proportion; 0.5 when p_a + p_b = 0."""
    decided = p_a + p_b
    return F.when(decided == 0, F.lit(0.5)).otherwise(p_a + p_draw * p_a / decided)


def band(p: Column) -> Column:
    """Display band: high above 0.60, middle from 0.40 to 0.60 inclusive, else low."""
    return F.when(p > 0.6, "high").when(p >= 0.4, "middle").otherwise("low")


def percent_label(p: Column) -> Column:
    """``100 p`` rounded half up to one decimal, with a percent sign ('47.3%')."""
    return F.format_string("%.1f%%", F.round(p * 100.0, 1))


def clip_rate(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(RATE_MIN)), F.lit(RATE_MAX))


def scoring_rate(attack: Column, opponent_defense: Column) -> Column:
    """Expected goals: mean of own attack and the opponent's defence, clipped to [0.2, 4.5]."""
    return clip_rate((attack + opponent_defense) / 2.0)


SCORE_FIELDS = ("score_any", "score_home", "score_draw", "score_away")


def _peak(steps: Column, most: int) -> Column:
    """``steps`` rounded up, within 0 and ``most``; a hair above a whole number is that number, so exact ties stay ties."""
    return F.least(F.greatest(F.ceil(F.round(steps, 10)), F.lit(0)), F.lit(most)).cast("int")


def with_modal_scores(df: DataFrame, rate_home: str, rate_away: str) -> DataFrame:
    """Add ``__scores``: the modal 'h-a' score overall and per outcome of two Poisson rate columns.

    Goals of rate r grow likelier up to ceil(r) - 1, so the likeliest score of all joins two such
    peaks. It also is the likeliest win of its side, if it is a win; else that is a win by one
    goal. With x the product of the rates, the score g+1 to g+1 is likelier than g to g while
    (g + 1)^2 < x, and a win by one goal grows likelier while (g + 1)(g + 2) < x. Equal
    chances go to fewer goals. Null rates give null scores.
    """
    home, away = F.col(rate_home), F.col(rate_away)
    found = df.withColumns({
        "__h": _peak(home - 1, GRID - 1),
        "__a": _peak(away - 1, GRID - 1),
        "__draw": _peak(F.sqrt(home * away) - 1, GRID - 1),
        "__lost": _peak((F.sqrt(home * away * 4 + 1) - 3) / 2, GRID - 2),
    })
    h, a, draw, lost = (F.col(c) for c in ("__h", "__a", "__draw", "__lost"))

    def label(x: Column, y: Column) -> Column:
        return F.concat(x.cast("string"), F.lit("-"), y.cast("string"))

    scores = F.struct(
        label(h, a).alias("score_any"),
        F.when(h > a, label(h, a)).otherwise(label(lost + 1, lost)).alias("score_home"),
        label(draw, draw).alias("score_draw"),
        F.when(h < a, label(h, a)).otherwise(label(lost, lost + 1)).alias("score_away"),
    )
    return found.withColumn("__scores", scores).drop("__h", "__a", "__draw", "__lost")


def modal_scores() -> dict[str, Column]:
    """The four modal scores, read from the ``__scores`` column."""
    return {name: F.col("__scores").getField(name) for name in SCORE_FIELDS}


def finish_status(finish: Column) -> Column:
    """Display status of a group finish: 1 and 2 qualified, 3 play-off, 4 out."""
    return F.when(finish <= 2, "qualified").when(finish == 3, "play-off").when(finish == 4, "out")
