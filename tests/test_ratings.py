"""Jobs on ratings, quantiles and folds against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fixturecast.operators import ratings, training

CONTESTS = "match_id long, league_id long, date date, home_team string, away_team string, home_score int, away_score int, tournament string"
# Two contests on one day, a draw, and a team that meets itself.
ROWS = [
    (1, 7, dt.date(2013, 5, 1), "A", "B", 2, 0, "Friendly"),
    (3, 7, dt.date(2014, 1, 1), "B", "C", 1, 1, "Friendly"),
    (2, 7, dt.date(2014, 1, 1), "A", "C", 0, 1, "Friendly"),
    (4, 7, dt.date(2015, 6, 1), "A", "A", 3, 0, "Friendly"),
    (5, 7, dt.date(2015, 6, 2), "C", "A", 1, 2, "Friendly"),
    (6, 8, dt.date(2015, 6, 2), "A", "B", 0, 0, "Friendly"),
]


@pytest.fixture(scope="module")
def contests(spark):
    return spark.createDataFrame(ROWS, CONTESTS)


@pytest.fixture(scope="module")
def replay(contests):
    return {r["match_id"]: r for r in ratings.elo_ratings(contests).collect()}


def test_log_loss_uses_earlier_contests_only(contests, replay):
    got = {r["league_id"]: r for r in ratings.elo_forecast_log_loss(ratings.elo_ratings(contests), contests).collect()}
    losses: dict[int, list[float]] = {}
    draws: dict[int, int] = {}
    for match_id, league, _, _, _, hs, as_, _ in sorted(ROWS, key=lambda r: (r[1], r[2], r[0])):
        own, r = losses.setdefault(league, []), replay[match_id]
        draw = (1 + draws.get(league, 0)) / (3 + len(own))
        home = 1 / (1 + 10 ** ((r["away_elo_before"] - r["home_elo_before"]) / 400))
        own.append(-math.log(draw if hs == as_ else (1 - draw) * (home if hs > as_ else 1 - home)))
        draws[league] = draws.get(league, 0) + (hs == as_)
    assert losses[7][0] == pytest.approx(math.log(3)) and got[8]["log_loss"] == pytest.approx(math.log(3))
    assert {k: r["scored"] for k, r in got.items()} == {7: 5, 8: 1}
    assert got[7]["log_loss"] == pytest.approx(sum(losses[7]) / 5)


def test_trajectories_continue_from_contest_to_contest(contests):
    elo = ratings.elo_ratings(contests)
    rows = ratings.rating_trajectories(elo, None).collect()
    assert len(rows) == 11  # the contest of A with itself is one row
    last: dict[tuple, tuple] = {}
    for r in sorted(rows, key=lambda r: (r["league_id"], r["team"], r["contest_no"])):
        number, before = last.get((r["league_id"], r["team"]), (0, 1500.0))
        assert (r["contest_no"], r["elo_before"]) == (number + 1, before)
        last[r["league_id"], r["team"]] = (r["contest_no"], r["elo"])
    assert sum(elo for (league, _), (_, elo) in last.items() if league == 7) == pytest.approx(3 * 1500)
    itself = next(r for r in rows if r["match_id"] == 4)
    assert itself["elo"] == itself["elo_before"]
    ranged = ratings.rating_trajectories(elo, "2014-01-01", "2015-06-01").collect()
    assert {tuple(r) for r in ranged} == {tuple(r) for r in rows if r["match_id"] in (2, 3, 4)}


def test_quantiles_of_a_column_that_is_half_one_value(spark):
    values = [5.0] * 501 + [float(i) / 7 for i in range(500)]
    df = spark.createDataFrame([("x", v) for v in values] + [("one", 3.0)], "column_name string, value double")
    got = {(r["column_name"], r["q"]): r["value"] for r in training.exact_quantiles(df, [0.0, 0.03, 0.25, 0.5, 0.75, 1.0], accuracy=100).collect()}
    values.sort()
    for q in (0.0, 0.03, 0.25, 0.5, 0.75, 1.0):
        at = q * (len(values) - 1)
        low, high = values[math.floor(at)], values[math.ceil(at)]
        assert got["x", q] == pytest.approx(low + (high - low) * (at - math.floor(at)))
        assert got["one", q] == 3.0


def test_quantile_brackets_share_one_sketch(spark):
    values = spark.range(101).selectExpr("'x' AS column_name", "double(id) AS value")
    found = training.exact_quantiles(values, [0.0, 0.25, 0.5])
    assert sorted((r["q"], r["value"]) for r in found.collect()) == [(0.0, 0.0), (0.25, 25.0), (0.5, 50.0)]
    plan = training.exact_quantiles(values, [0.5])._jdf.queryExecution().analyzed().toString()
    sketches = {part.split(" AS ")[1].split("#")[0] for part in plan.split("percentile_approx(")[1:]}
    assert len(sketches) == 1


def test_last_ratings_are_found_without_sorting_sides(spark, contests, replay):
    elo = ratings.elo_ratings(contests)
    found = ratings.year_end_ratings(elo)
    got = {(r["league_id"], r["team"], r["year"]): (r["elo"], r["matches"]) for r in found.collect()}
    want: dict[tuple, tuple] = {}
    for match_id, league, date, home, away, *_ in sorted(ROWS, key=lambda r: (r[2], r[0])):
        for side, team in (("home", home), ("away", away)):
            key = (league, team, date.year)
            counted = want.get(key, (0, 0))[1] + (side == "away" or home != away)
            want[key] = (replay[match_id][f"{side}_elo_after"], counted)
    assert got == want
    for table in (found, ratings.final_ratings(elo)):
        assert "SortAggregate" not in table._jdf.queryExecution().executedPlan().toString()


def test_places_follow_dates_then_numbers_with_nulls_first(spark):
    far = 2**63 - 1
    sides = [(d, m, s) for d in (None, dt.date(1, 1, 1), dt.date(1969, 12, 31), dt.date(9999, 12, 31)) for m in (None, -far - 1, 0, far) for s in (0, 1)]
    rows = spark.createDataFrame([(i, *side) for i, side in enumerate(sides)], "n int, date date, match_id long, side_ord int")
    places = [r["place"] for r in rows.select("n", ratings.replay_place().alias("place")).orderBy("n").collect()]
    assert None not in places and all(a < b for a, b in zip(places, places[1:]))
