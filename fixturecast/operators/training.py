"""The model's training set and its profiles.

One row per contest with its twelve pre-contest features and outcome label.
Team features are computed per appearance on one ``(league_id, team)`` window
pass (attributes joined on the same key, so they ride the same partitioning),
folded back to one row per contest by ``match_id``, then joined to the Elo
replay. The year filter comes last: earlier years still warm up the features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions import importance as imp
from fixturecast.functions.outcomes import outcome_label
from fixturecast.operators import features as feat
from fixturecast.operators.cleaning import contest_appearances
from fixturecast.operators.ratings import elo_ratings

MIN_YEAR = 2014

FEATURES = [
    "home_form",
    "away_form",
    "home_attack",
    "away_attack",
    "home_defense",
    "away_defense",
    "h2h_winrate",
    "rank_delta",
    "wc_exp_delta",
    "value_log_delta",
    "elo_delta",
    "confed_delta",
]

TRAINING_COLUMNS = [
    "match_id",
    "league_id",
    "date",
    "year",
    "tournament",
    "home_team",
    "away_team",
    *FEATURES,
    "label",
]


def _home(col: str) -> Column:
    return F.max(F.when(F.col("side_ord") == 0, F.col(col)))


def _away(col: str) -> Column:
    return F.max(F.when(F.col("side_ord") == 1, F.col(col)))


def contest_features(contests: DataFrame, attributes: DataFrame, event: str = feat.EVENT) -> DataFrame:
    """Every contest with its twelve pre-contest features and label (no year filter)."""
    apps = contest_appearances(contests)
    apps = apps.join(attributes, ["league_id", "team"], "left")
    team = feat.team_features(apps, event=event)
    both = feat.head_to_head(team)
    both = both.withColumn("home_team", F.when(F.col("side_ord") == 0, F.col("team")).otherwise(F.col("opponent")))
    both = both.withColumn("away_team", F.when(F.col("side_ord") == 0, F.col("opponent")).otherwise(F.col("team")))
    # Both sides of a contest meet in one partition; the carried columns are grouping keys.
    folded = (
        both.repartition("match_id")
        .groupBy("match_id", "league_id", "date", "tournament", "home_team", "away_team")
        .agg(
            _home("form").alias("home_form"),
            _away("form").alias("away_form"),
            _home("attack").alias("home_attack"),
            _away("attack").alias("away_attack"),
            _home("defense").alias("home_defense"),
            _away("defense").alias("away_defense"),
            _home("h2h_winrate").alias("h2h_winrate"),
            (_away("rank") - _home("rank")).alias("rank_delta"),
            (_home("wc_experience") - _away("wc_experience")).cast("int").alias("wc_exp_delta"),
            (_home("value_log") - _away("value_log")).alias("value_log_delta"),
            (_home("strength") - _away("strength")).alias("confed_delta"),
            _home("goals_for").alias("__hs"),
            _home("goals_against").alias("__as"),
        )
    )
    elo = elo_ratings(contests).select(
        "match_id", (F.col("home_elo_before") - F.col("away_elo_before")).alias("elo_delta")
    )
    out = folded.join(elo, "match_id", "left")
    out = out.withColumn("year", F.year("date")).withColumn("label", outcome_label(F.col("__hs"), F.col("__as")))
    return out.select(*TRAINING_COLUMNS)


def training_set(contests: DataFrame, attributes: DataFrame, min_year: int = MIN_YEAR, event: str = feat.EVENT) -> DataFrame:
    """Contests from ``min_year`` with their pre-contest features; the filter runs after the features."""
    return contest_features(contests, attributes, event).filter(F.col("year") >= min_year)


def with_sample_weight(train: DataFrame, ref_date: Column | None = None, halflife: float = imp.HALFLIFE_YEARS) -> DataFrame:
    """Add ``weight``: recency half-life times tournament importance, relative to ``ref_date``.

    The default reference date is the latest date of ``train``, taken as a scalar
    subquery so no row reaches the driver.
    """
    if ref_date is None:
        ref_date = train.agg(F.max("date")).scalar()
    return train.withColumn("weight", imp.sample_weight(F.col("date"), F.col("tournament"), ref_date, halflife))


def sample_weights(train: DataFrame, ref_date: Column | None = None, halflife: float = imp.HALFLIFE_YEARS) -> DataFrame:
    return with_sample_weight(train, ref_date, halflife).select("match_id", "weight")


def training_summary(weighted: DataFrame) -> DataFrame:
    """One-row overview: size, year span, class balance, weight range and rows per importance tier."""
    tier = imp.importance_tier(F.col("tournament"))
    return weighted.agg(
        F.count("*").alias("rows"),
        F.min("year").cast("int").alias("min_year"),
        F.max("year").cast("int").alias("max_year"),
        F.count_if(F.col("label") == 0).alias("n_away"),
        F.count_if(F.col("label") == 1).alias("n_draw"),
        F.count_if(F.col("label") == 2).alias("n_home"),
        F.min("weight").alias("weight_min"),
        F.max("weight").alias("weight_max"),
        F.avg("weight").alias("weight_mean"),
        F.count_if(tier == "friendly").alias("n_friendly"),
        F.count_if(tier == "qualifier").alias("n_qualifier"),
        F.count_if(tier == "major").alias("n_major"),
        F.count_if(tier == "other").alias("n_other"),
    )


def _long_form(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )


def exact_quantiles(values: DataFrame, qs: list[float], accuracy: int = 100_000) -> DataFrame:
    """Exact quantiles by linear interpolation at position q x (n - 1), per ``column_name``.

    Two passes: ``percentile_approx`` first brackets each target rank (its rank error
    is at most n / accuracy), then one pass counts the rows of each distinct value inside
    the bracket, and those below it as one. Running totals over these counts give the
    exact order statistics. Ties, however many, are one entry, so a task ranks at most
    about 8 / accuracy of n entries. Input: (column_name, value), no nulls.
    """
    eps = 3.0 / accuracy
    lows = [max(q - eps, 0.0) for q in qs]
    highs = [min(q + eps, 1.0) for q in qs]
    stats = values.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [*lows, *highs], accuracy).alias("__bounds"),  # one sketch for both ends
        F.min("value").alias("__min"),
        F.max("value").alias("__max"),
    )
    brackets = stats.select(
        "column_name",
        "n",
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("q"),
                F.slice("__bounds", 1, len(qs)).alias("lo"),
                F.slice("__bounds", len(qs) + 1, len(qs)).alias("hi"),
            )
        ),
    )
    # lo/hi at the extremes are the true min/max, so every target rank is inside its bracket.
    brackets = brackets.join(stats.select("column_name", "__min", "__max"), "column_name")
    brackets = brackets.select(
        "column_name", "n", "q",
        F.when(F.col("q") - eps <= 0, F.col("__min")).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("q") + eps >= 1, F.col("__max")).otherwise(F.col("hi")).alias("hi"),
    )
    # One row per (column, quantile): a few dozen rows, broadcast to the value scan.
    upto = values.join(F.broadcast(brackets), "column_name").filter(F.col("value") <= F.col("hi"))
    key = ["column_name", "q", "n"]
    # Everything below the bracket is one entry, without a value.
    entries = upto.groupBy(*key, F.when(F.col("value") >= F.col("lo"), F.col("value")).alias("entry")).agg(F.count("*").alias("rows"))
    upwards = Window.partitionBy(*key).orderBy(F.asc_nulls_first("entry")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = entries.withColumn("ranks", F.sum("rows").over(upwards))
    pos = F.col("q") * (F.col("n") - 1)
    picked = ranked.groupBy(*key).agg(
        F.min(F.when(F.col("ranks") > F.floor(pos), F.col("entry"))).alias("low"),
        F.min(F.when(F.col("ranks") > F.ceil(pos), F.col("entry"))).alias("high"),
    )
    return picked.select("column_name", "q", (F.col("low") + (F.col("high") - F.col("low")) * (pos - F.floor(pos))).alias("value"))


def training_profile(weighted: DataFrame) -> DataFrame:
    """Per feature and the weight: n, mean, sample std, min, exact quartiles, max."""
    cols = FEATURES + ["weight"]
    longf = _long_form(weighted, cols).filter(F.col("value").isNotNull())
    v = F.col("value")
    moments = longf.groupBy("column_name").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quarts = exact_quantiles(longf, [0.25, 0.5, 0.75])
    wide = quarts.groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("column_name", "p25", "p50", "p75")
    return moments.join(wide, "column_name").select("column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def feature_quantiles(train: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of every feature (rank error well under 1% of n), nulls ignored."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    longf = _long_form(train, FEATURES).filter(F.col("value").isNotNull())
    agg = longf.groupBy("column_name").agg(F.percentile_approx("value", qs, accuracy).alias("__v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__v").alias("value"))
    return agg.select("column_name", F.inline(pairs)).select("column_name", F.col("q").cast("double"), "value")


def restated_contests(stored: DataFrame, current: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Contests whose stored pre-contest features differ from the current ones.

    ``stored`` holds the features as first emitted, ``current`` the features
    after late results were applied in date order; both have the training
    columns. One row per changed contest: its keys, the names of the changed
    features and the largest absolute change.
    """
    old = stored.select("match_id", *[F.col(c).alias(f"old_{c}") for c in FEATURES])
    joined = current.select("match_id", "league_id", "date", "home_team", "away_team", *FEATURES).join(old, "match_id")
    diffs = [F.abs(F.col(c) - F.col(f"old_{c}")).cast("double") for c in FEATURES]
    changed = F.filter(
        F.array(*[F.when(d > F.lit(tol), F.lit(c)) for c, d in zip(FEATURES, diffs)]), lambda x: x.isNotNull()
    )
    out = joined.select(
        "match_id", "league_id", "date", "home_team", "away_team",
        changed.alias("changed_features"), F.greatest(*diffs).alias("max_change"),
    )
    return out.filter(F.size("changed_features") > 0)
