"""Match importance of a tournament name and recency-weighted sample weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Importance rules, tried in order on the lower-cased tournament name; the first
# rule with a matching substring wins. Values: tier, importance, substrings.
IMPORTANCE_RULES = (
    ("friendly", 0.2, ("friendly",)),
    ("qualifier", 0.85, ("qualifi", "nations league")),
    ("major", 1.0, ("world finals", "continental championship", "gold cup", "confederations cup", "nations cup")),
)
# Tier and importance of every other name, null included.
OTHER_TIER = ("other", 0.65)

HALFLIFE_YEARS = 4.0
DAYS_PER_YEAR = 365.25


def _matches(col: Column, patterns: tuple[str, ...]) -> Column:
    lowered = F.lower(col)
    cond = F.lit(False)
    for pattern in patterns:
        cond = cond | F.coalesce(lowered.contains(pattern), F.lit(False))
    return cond


def importance(col: Column, rules=IMPORTANCE_RULES, other=OTHER_TIER) -> Column:
    """Importance weight of a tournament name (first matching rule; null counts as other)."""
    expr = None
    for _tier, weight, patterns in rules:
        cond = _matches(col, patterns)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(other[1])).cast("double")


def importance_tier(col: Column, rules=IMPORTANCE_RULES, other=OTHER_TIER) -> Column:
    """Tier name of a tournament: friendly, qualifier, major or other."""
    expr = None
    for tier, _weight, patterns in rules:
        cond = _matches(col, patterns)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(other[0]))


def recency_weight(date: Column, ref_date: Column, halflife: float = HALFLIFE_YEARS) -> Column:
    """``0.5 ^ (age / halflife)`` with age in years floored at 0 (rows after the reference date weigh 1)."""
    age = F.greatest(F.datediff(ref_date, date) / F.lit(DAYS_PER_YEAR), F.lit(0.0))
    return F.pow(F.lit(0.5), age / F.lit(halflife))


def sample_weight(date: Column, tournament: Column, ref_date: Column, halflife: float = HALFLIFE_YEARS) -> Column:
    """Training weight: recency weight times tournament importance."""
    return recency_weight(date, ref_date, halflife) * importance(tournament)
