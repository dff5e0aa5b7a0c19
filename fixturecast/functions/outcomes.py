"""Parsing of raw result cells and outcome arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fixturecast.functions.text import strip_ws

HOME_WIN, DRAW, AWAY_WIN = 2, 1, 0


def parse_date(col: Column) -> Column:
    """ISO calendar date (``yyyy-MM-dd``) of a text cell, else null (impossible days and months included)."""
    # A date has ten characters, so a cell of that length has none to trim. A cast is much faster than a pattern.
    text = F.when(F.length(col) == 10, col).otherwise(strip_ws(col))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def parse_score(col: Column) -> Column:
    """A score cell read as a number and truncated toward zero; null when absent, not numeric or not finite."""
    # A double-to-int cast truncates toward zero; as a try_cast it is null for
    # NaN, the infinities and values beyond the int range.
    # A cast also takes type suffixes and hexadecimals (``2d``, ``0x1p3``), which no score is.
    # Most cells are numbers as they stand; only the others are trimmed.
    number = F.coalesce(col.try_cast("double"), strip_ws(col).try_cast("double"))
    return F.when(~col.rlike("[dDfFxX]"), number.try_cast("int"))


def score_is_bad(col: Column) -> Column:
    """True when a score cell would not survive ``parse_score``."""
    return parse_score(col).isNull()


def outcome_label(home_score: Column, away_score: Column) -> Column:
    """2 home win, 1 draw, 0 away win."""
    return (
        F.when(home_score > away_score, F.lit(HOME_WIN))
        .when(home_score == away_score, F.lit(DRAW))
        .otherwise(F.lit(AWAY_WIN))
        .cast("int")
    )


def points(goals_for: Column, goals_against: Column) -> Column:
    """3 for a win, 1 for a draw, 0 for a loss."""
    return F.when(goals_for > goals_against, 3).when(goals_for == goals_against, 1).otherwise(0).cast("int")


def result_score(home_score: Column, away_score: Column) -> Column:
    """Elo result from the home side: 1, 0.5 or 0."""
    return F.when(home_score > away_score, 1.0).when(home_score == away_score, 0.5).otherwise(0.0)


def margin_factor(home_score: Column, away_score: Column) -> Column:
    """Elo margin multiplier: 1 up to one goal, 1.5 for two, else (11 + gd) / 8."""
    gd = F.abs(home_score - away_score)
    return F.when(gd <= 1, 1.0).when(gd == 2, 1.5).otherwise((F.lit(11.0) + gd) / F.lit(8.0))
