"""Knockout brackets: seeding layout, the favourites' path, and exact reach probabilities.

A bracket holds a fixed number of positions per league (32 by default), so the
per-league arrays built here are bounded by the bracket size, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturecast.functions.probability import DEFAULT_STRENGTH, decisive_prob, modal_scores, scoring_rate, with_modal_scores

BRACKET_SIZE = 32
ROUND_NAMES = ["R32", "R16", "QF", "SF", "Final"]
REACH_COLUMNS = ["reach_r16", "reach_qf", "reach_sf", "reach_final", "reach_win"]


def seed_at(position: Column, size: int) -> Column:
    """The seed at a 0-based bracket position, so that seeds s and size + 1 - s meet first and the best two last.

    Bit j of seed - 1 is the parity of the position's last log2(size) - j bits.
    """
    bits = size.bit_length() - 1
    parity = [F.bit_count(position.bitwiseAND((1 << (bits - j)) - 1)) % 2 for j in range(bits)]
    return sum((p * (1 << j) for j, p in enumerate(parity)), F.lit(1)).cast("int")


def seeded_bracket(seeds: DataFrame, size: int = BRACKET_SIZE) -> DataFrame:
    """One row per bracket position (0-based) that a seed of the league fills."""
    positions = F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("position")
    slots = seeds.select("league_id").distinct().select("league_id", positions).withColumn("seed", seed_at(F.col("position"), size))
    return slots.join(seeds, ["league_id", "seed"]).select(
        "league_id", F.col("position").cast("int"), F.col("seed").cast("int"), "team"
    )


def win_chances(bracket: DataFrame, forecasts: DataFrame, size: int) -> DataFrame:
    """One row per league: ``teams`` by bracket position (null where none) and ``chances``.

    ``chances`` has the knockout win chance of position i against position j at i * size + j.
    Both arrays are bounded by the bracket, so whole brackets are worked out in column expressions.
    """
    positions = F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    slots = bracket.select("league_id").distinct().select("league_id", positions.alias("position"))
    slots = slots.join(bracket.select("league_id", "position", "team"), ["league_id", "position"], "left")
    theirs = slots.select("league_id", F.col("position").alias("other"), F.col("team").alias("away"))
    met = slots.withColumnRenamed("team", "home").join(theirs, "league_id")
    cells = F.sort_array(F.collect_list(F.struct((F.col("position") * size + F.col("other")).alias("at"), "home", "p_win")))
    by_league = pair_win_probabilities(met, forecasts).groupBy("league_id").agg(cells.alias("cells"))
    return by_league.select(
        "league_id",
        F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.col("cells")[i * size]["home"]).alias("teams"),
        F.col("cells.p_win").alias("chances"),
    )


def favourite_bracket(bracket: DataFrame, forecasts: DataFrame, strengths: DataFrame, size: int = BRACKET_SIZE) -> DataFrame:
    """Advance the favourite (knockout win chance >= 0.5, home on a tie) through every round.

    All rounds of a league are played on its array of win chances; the matches are scored once, at the end.
    """
    played = win_chances(bracket, forecasts, size).withColumn("left", F.sequence(F.lit(0), F.lit(size - 1)))
    rounds = []
    for r in range(size.bit_length() - 1):
        name = ROUND_NAMES[r] if size == BRACKET_SIZE else f"round_{r + 1}"

        def match(k: Column) -> Column:
            home, away = F.col("left")[k * 2], F.col("left")[k * 2 + 1]
            return F.struct(
                F.lit(name).alias("round"), (k + 1).cast("int").alias("match_no"), home.alias("i"), away.alias("j"),
                F.col("chances")[home * size + away].alias("p"),
            )

        rounds.append(f"round_{r}")
        played = played.withColumn(rounds[-1], F.transform(F.sequence(F.lit(0), F.lit((size >> r + 1) - 1)), match))
        played = played.withColumn("left", F.transform(rounds[-1], lambda m: F.when(m["p"] >= 0.5, m["i"]).otherwise(m["j"])))
    matches = played.select("league_id", "teams", F.explode(F.concat(*rounds)).alias("m")).select(
        "league_id", "m.round", "m.match_no", F.col("teams")[F.col("m.i")].alias("home"), F.col("teams")[F.col("m.j")].alias("away"), "m.p"
    )
    home_wins = F.col("p") >= 0.5
    matches = matches.filter("home IS NOT NULL OR away IS NOT NULL").withColumns({
        "winner": F.when(home_wins, F.col("home")).otherwise(F.col("away")),
        "loser": F.when(home_wins, F.col("away")).otherwise(F.col("home")),
    })
    for side in ("winner", "loser"):
        known = strengths.select("league_id", F.col("team").alias(side), F.col("attack").alias(f"{side}_attack"), F.col("defense").alias(f"{side}_defense"))
        matches = matches.join(known, ["league_id", side], "left")

    def rate(attack: str, defense: str) -> Column:
        return scoring_rate(F.coalesce(attack, F.lit(DEFAULT_STRENGTH)), F.coalesce(defense, F.lit(DEFAULT_STRENGTH)))

    rated = matches.withColumns({"rate_w": rate("winner_attack", "loser_defense"), "rate_l": rate("loser_attack", "winner_defense")})
    score = modal_scores()["score_home"]
    goals = F.split(score, "-")
    return with_modal_scores(rated, "rate_w", "rate_l").select(
        "league_id", "round", "match_no", "home", "away",
        F.bround("p", 4).alias("p_home_win"),
        F.bround(F.lit(1.0) - F.col("p"), 4).alias("p_away_win"),
        F.col("winner").alias("predicted_winner"),
        F.when(home_wins, score).otherwise(F.concat(goals[1], F.lit("-"), goals[0])).alias("score"),
    )


def pair_win_probabilities(pairs: DataFrame, forecasts: DataFrame, a: str = "home", b: str = "away") -> DataFrame:
    """Knockout win chance of side ``a`` for arbitrary (a, b) pairs, from the symmetric forecasts.

    Pairs without a forecast in either order count as 1/3 each, so the chance of
    (a, b) and of (b, a) always add up to 1.
    """
    from fixturecast.operators.standings import pair_probabilities

    probs = pair_probabilities(pairs, forecasts, a, b)
    return probs.withColumn("p_win", decisive_prob(F.col("p_a"), F.col("p_draw"), F.col("p_b"))).drop(
        "p_a", "p_draw", "p_b", "has_forecast"
    )


def bracket_reach(bracket: DataFrame, forecasts: DataFrame, size: int = BRACKET_SIZE) -> DataFrame:
    """Exact probability that each team reaches each later round of a fixed bracket.

    reach(next) of position p = reach(p) x sum over positions q in the opposite
    half of p's current block of reach(q) x P(p beats q), worked out on the league's
    array of win chances. An unfilled position is never reached and beats nobody.
    """
    names = REACH_COLUMNS if size == BRACKET_SIZE else [f"reach_{r}" for r in range(1, size.bit_length())]
    reached = win_chances(bracket, forecasts, size).withColumn("reach", F.transform("teams", lambda t: t.isNotNull().cast("double")))
    for r, name in enumerate(names):

        def goes_on(reach: Column, p: Column) -> Column:
            first = F.shiftleft(F.shiftright(p, r).bitwiseXOR(F.lit(1)), r)
            rivals = F.sequence(first, first + (1 << r) - 1)
            return reach * F.aggregate(rivals, F.lit(0.0), lambda total, q: total + F.col("reach")[q] * F.col("chances")[p * size + q])

        reached = reached.withColumn(name, F.transform("reach", goes_on)).withColumn("reach", F.col(name))
    by_position = reached.select("league_id", F.posexplode(F.arrays_zip(*names)).alias("position", "reach"))
    return bracket.join(by_position, ["league_id", "position"]).select("league_id", "team", "seed", *[f"reach.{n}" for n in names])
