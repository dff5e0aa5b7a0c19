"""Rates over tables of tournament runs (past seasons or supplied scenarios)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.operators.ratings import top_per_league

# Stage codes: 0 out in groups, 1 round of 32 (qualified), 2 round of 16,
# 3 quarter-final, 4 semi-final, 5 final, 6 winner.
FUNNEL = [
    ("p_qualify", 1),
    ("p_r32", 1),
    ("p_r16", 2),
    ("p_qf", 3),
    ("p_sf", 4),
    ("p_final", 5),
    ("p_win", 6),
]


def stage_funnel(runs: DataFrame) -> DataFrame:
    """Per league and roster team: the share of the league's runs in which it reached at least each stage.

    A run without the team counts as out; repeated (run, team) rows count their highest stage.
    """
    best = runs.groupBy("league_id", "run_id", "team").agg(F.max("stage").alias("stage"))
    n_runs = runs.groupBy("league_id").agg(F.countDistinct("run_id").alias("runs"))
    reached = best.groupBy("league_id", "team").agg(
        *[F.count_if(F.col("stage") >= k).alias(f"__{name}") for name, k in FUNNEL]
    )
    j = reached.join(n_runs, "league_id")
    return j.select(
        "league_id", "team", "runs",
        *[(F.col(f"__{name}") / F.col("runs")).alias(name) for name, _ in FUNNEL],
    )


def finish_distribution(runs: DataFrame) -> DataFrame:
    """Per league and team: group finishes 1 to 4 counted, the modal finish (ties to the better) and its share."""
    counts = runs.groupBy("league_id", "team").agg(*[F.count_if(F.col("finish") == k).alias(f"n{k}") for k in range(1, 5)])
    best = F.greatest(*[F.struct(F.col(f"n{k}").alias("n"), F.lit(-k).alias("neg")) for k in range(1, 5)])
    total = sum((F.col(f"n{k}") for k in range(1, 5)), F.lit(0))
    with_best = counts.withColumn("__b", best).withColumn("__t", total)
    none = F.col("__t") == 0
    return with_best.select(
        "league_id", "team", "n1", "n2", "n3", "n4",
        F.when(none, F.lit(None)).otherwise(-F.col("__b.neg")).cast("int").alias("modal_finish"),
        F.when(none, F.lit(None)).otherwise(F.col("__b.n") / F.col("__t")).cast("double").alias("modal_share"),
    )


def win_leaderboard(funnel: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` teams per league by title share, with the share of the leader's value (divisor 1 if 0)."""
    leader = funnel.groupBy("league_id").agg(F.max("p_win").alias("__lead"))
    j = funnel.join(leader, "league_id")
    j = j.withColumn("vs_leader", F.col("p_win") / F.when(F.col("__lead") == 0, F.lit(1.0)).otherwise(F.col("__lead")))
    return top_per_league(j, k, [F.desc("p_win"), F.asc("team")], ["team", "p_win", "vs_leader"])
