"""Elo ratings: an ordered fold over each league's contests.

Each update reads both sides' current ratings, so neither a window nor a per-team
partition can compute it. The contests are hash-partitioned by league, sorted by
(league, date, match_id) within each partition, and streamed through a small
Python fold in Arrow batches: memory per task is the rating table of the leagues
in that partition, never the contest rows, and the sort spills to disk. Leagues
run in parallel; one league's replay is sequential by nature.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.importance import importance
from fixturecast.functions.outcomes import margin_factor, result_score

ELO_START = 1500.0
ELO_K = 32.0

ELO_SCHEMA = (
    "match_id long, league_id long, date date, home_team string, away_team string, "
    "home_elo_before double, away_elo_before double, home_elo_after double, away_elo_after double"
)


def _elo_fold(start: float):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratings: dict = {}
        for batch in batches:
            kind, lg, s, k = (batch.column(c).to_pandas().tolist() for c in ("kind", "league_id", "s", "k"))
            home, away = (batch.column(c).to_pylist() for c in ("home_team", "away_team"))
            n = len(kind)
            hb = [0.0] * n
            ab = [0.0] * n
            ha = [0.0] * n
            aa = [0.0] * n
            keep = [False] * n
            for i in range(n):
                if kind[i] == 0:
                    # a saved rating: seeds the team before the league's contests
                    ratings[(lg[i], home[i])] = s[i]
                    continue
                kh = (lg[i], home[i])
                ka = (lg[i], away[i])
                rh = ratings.get(kh, start)
                ra = ratings.get(ka, start)
                exp_h = 1.0 / (1.0 + 10 ** ((ra - rh) / 400.0))
                # A team that meets itself wins what it loses.
                delta = k[i] * (s[i] - exp_h) if kh != ka else 0.0
                ratings[kh] = rh + delta
                ratings[ka] = ra - delta
                hb[i], ab[i], ha[i], aa[i] = rh, ra, rh + delta, ra - delta
                keep[i] = True
            # Keys and names pass through as they came; a rating that isn't a number is null.
            columns = {c: batch.column(c) for c in ("match_id", "league_id", "date", "home_team", "away_team")}
            for name, values in (("home_elo_before", hb), ("away_elo_before", ab), ("home_elo_after", ha), ("away_elo_after", aa)):
                columns[name] = pa.array(values, pa.float64(), from_pandas=True)
            out = pa.RecordBatch.from_pydict(columns)
            yield out if all(keep) else out.filter(pa.array(keep))

    return fold


def elo_ratings(
    contests: DataFrame,
    start: float = ELO_START,
    k: float = ELO_K,
    seed_ratings: DataFrame | None = None,
) -> DataFrame:
    """Both sides' rating before and after every contest, replayed per league in (date, match_id) order.

    ``seed_ratings`` (league_id, team, elo) optionally gives teams their rating
    before the first of these contests (an incremental replay from saved state).
    """
    hs, as_ = F.col("home_score"), F.col("away_score")
    rows = contests.select(
        F.lit(1).alias("kind"),
        F.col("match_id").cast("long").alias("match_id"),
        F.col("league_id").cast("long").alias("league_id"),
        "date",
        "home_team",
        "away_team",
        result_score(hs, as_).alias("s"),
        (F.lit(k) * margin_factor(hs, as_) * importance(F.col("tournament"))).alias("k"),
    )
    if seed_ratings is not None:
        seeds = seed_ratings.select(
            F.lit(0).alias("kind"),
            F.lit(None).cast("long").alias("match_id"),
            F.col("league_id").cast("long").alias("league_id"),
            F.lit(None).cast("date").alias("date"),
            F.col("team").alias("home_team"),
            F.lit(None).cast("string").alias("away_team"),
            F.col("elo").cast("double").alias("s"),
            F.lit(0.0).alias("k"),
        )
        rows = seeds.unionByName(rows)
    ordered = rows.repartition("league_id").sortWithinPartitions("league_id", "kind", "date", "match_id")
    return ordered.mapInArrow(_elo_fold(start), ELO_SCHEMA)


def expectancy() -> Column:
    """The home side's expected result, from the ratings before the contest."""
    return 1 / (1 + F.pow(F.lit(10.0), (F.col("away_elo_before") - F.col("home_elo_before")) / 400.0))


def elo_appearances(elo: DataFrame) -> DataFrame:
    """One row per team side of every rated contest, with its ratings before and after."""
    home = F.struct(
        F.col("home_team").alias("team"),
        F.lit(0).alias("side_ord"),
        F.col("home_elo_before").alias("elo_before"),
        F.col("home_elo_after").alias("elo_after"),
        (F.col("home_team") != F.col("away_team")).alias("counts"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.lit(1).alias("side_ord"),
        F.col("away_elo_before").alias("elo_before"),
        F.col("away_elo_after").alias("elo_after"),
        F.lit(True).alias("counts"),
    )
    return elo.select("match_id", "league_id", "date", F.inline(F.array(home, away)))


def replay_place() -> Column:
    """A side's place in the order (date, match_id, side_ord), nulls first, as one number.

    An aggregate that compares numbers keeps one row per group in a hash table; comparing structs
    would first sort all sides of a league in the task that replayed it.
    """
    day = F.coalesce(F.unix_date("date").cast("decimal(8,0)"), F.lit(Decimal(-99_999_999)))
    match = F.coalesce(F.col("match_id").cast("decimal(20,0)"), F.lit(Decimal(-(2**63) - 1)))
    return day * F.lit(Decimal(2**66)) + match * F.lit(Decimal(2)) + F.col("side_ord").cast("decimal(1,0)")


def final_ratings(elo: DataFrame) -> DataFrame:
    """Per league and team: rating after its last contest (league_id, team, elo)."""
    sides = elo_appearances(elo)
    return sides.groupBy("league_id", "team").agg(F.max_by("elo_after", replay_place()).alias("elo"))


def year_end_ratings(elo: DataFrame) -> DataFrame:
    """Each team's rating after its last contest of every calendar year it played, and its contests that year."""
    sides = elo_appearances(elo).withColumn("year", F.year("date"))
    return sides.groupBy("league_id", "team", "year").agg(
        F.max_by("elo_after", replay_place()).alias("elo"),
        F.count_if(F.col("counts")).alias("matches"),
    )


def elo_forecast_log_loss(elo: DataFrame, contests: DataFrame) -> DataFrame:
    """Log loss per league of the outcome chances that pre-contest ratings imply: a baseline for trained models.

    A draw has the chance (1 + draws) / (3 + contests) over the league's earlier contests; the
    home side's expectancy shares out the rest. Earlier contests are counted by day first and
    then inside the day, so no task sorts a whole league.
    """
    drawn = F.col("home_score") == F.col("away_score")
    days = contests.groupBy("league_id", "date").agg(F.count("*").alias("n"), F.count_if(drawn).alias("draws"))
    before = Window.partitionBy("league_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("league_id", "date", F.sum("n").over(before).alias("day_n"), F.sum("draws").over(before).alias("day_draws"))
    same_day = Window.partitionBy("league_id", "date").orderBy("match_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce("day_n", F.lit(0)) + F.count("*").over(same_day)
    earlier_draws = F.coalesce("day_draws", F.lit(0)) + F.count_if(drawn).over(same_day)
    chances = contests.join(days, ["league_id", "date"]).select(
        "match_id", "league_id", ((1 + earlier_draws) / (3 + earlier)).alias("draw"),
        result_score(F.col("home_score"), F.col("away_score")).alias("result"),
    )
    scored = chances.join(elo.select("match_id", expectancy().alias("home")), "match_id")
    decided = F.when(F.col("result") == 1, F.col("home")).otherwise(1 - F.col("home")) * (1 - F.col("draw"))
    chance = F.when(F.col("result") == 0.5, F.col("draw")).otherwise(decided)
    return scored.groupBy("league_id").agg(
        F.count("*").alias("scored"), F.avg(-F.log(F.greatest(chance, F.lit(1e-15)))).alias("log_loss")
    )


def rating_trajectories(elo: DataFrame, from_date: str | None = "2014-01-01", to_date: str | None = None) -> DataFrame:
    """Each team's rating before and after every contest dated in the range, both ends included.

    ``contest_no`` counts all the team's contests in the league from 1 on, those before the
    range too. A contest of a team with itself is one row.
    """

    def side(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
            F.col(f"{own}_elo_before").alias("elo_before"), F.col(f"{own}_elo_after").alias("elo"),
        )

    home, away = side("home", "away"), side("away", "home")
    sides = F.when(F.col("home_team") == F.col("away_team"), F.array(home)).otherwise(F.array(home, away))
    rows = elo.select("match_id", "league_id", "date", F.inline(sides))
    history = Window.partitionBy("league_id", "team").orderBy("date", "match_id")
    rows = rows.withColumn("contest_no", F.row_number().over(history).cast("long"))
    if from_date is not None:
        rows = rows.filter(F.col("date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        rows = rows.filter(F.col("date") <= F.lit(to_date).cast("date"))
    return rows.select("match_id", "league_id", "team", "date", "contest_no", "opponent", "elo_before", "elo")


def top_per_league(df: DataFrame, k: int, order: list, cols: list[str]) -> DataFrame:
    """The first ``k`` rows of each league in ``order``, numbered by ``place``."""
    w = Window.partitionBy("league_id").orderBy(*order)
    ranked = df.withColumn("place", F.row_number().over(w))
    return ranked.filter(F.col("place") <= k).select("league_id", "place", *cols)


def elo_leaderboard(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-rated teams of each league, ties by team name."""
    return top_per_league(
        snapshot, k, [F.desc("elo"), F.asc("team")], ["team", "elo", "matches", "last_date"]
    )


def elo_calibration(elo: DataFrame, contests: DataFrame, bins: int = 10) -> DataFrame:
    """Per league and bin of the home side's pre-contest Elo expectancy: contests, mean expectancy and mean result.

    The expectancy is ``1 / (1 + 10^((Ra - Rh) / 400))`` from the ratings before
    the contest; the result is 1, 0.5 or 0 for a home win, draw or loss. A
    well-scaled rating has mean result close to mean expectancy in every bin.
    """
    hs, as_ = F.col("home_score"), F.col("away_score")
    scored = elo.select("match_id", "home_elo_before", "away_elo_before").join(
        contests.select("match_id", "league_id", result_score(hs, as_).alias("result")), "match_id"
    )
    binned = scored.withColumn("expectancy", expectancy()).withColumn(
        "bin", F.least(F.floor(F.col("expectancy") * bins), F.lit(bins - 1)).cast("int")
    )
    return binned.groupBy("league_id", "bin").agg(
        F.count("*").alias("contests"),
        F.avg("expectancy").alias("mean_expectancy"),
        F.avg("result").alias("mean_result"),
    )
