"""Point-in-time features and ratings checked against a plain sequential replay of the history.

The replay walks each league's contests in (date, match_id) order, reads both
sides' state before updating it, and is written for clarity, not speed.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from fixturecast.functions.importance import IMPORTANCE_RULES, OTHER_TIER
from fixturecast.operators import features
from fixturecast.plans import jobs
from fixturecast.plans.pipeline import Pipeline


def _importance(name):
    text = (name or "").lower() if name is not None else None
    if text is not None:
        for _tier, weight, patterns in IMPORTANCE_RULES:
            if any(p in text for p in patterns):
                return weight
    return OTHER_TIER[1]


def _replay(contests):
    rating = defaultdict(lambda: 1500.0)
    points = defaultdict(list)
    goals = defaultdict(list)
    meetings = defaultdict(list)
    years = defaultdict(set)
    out = {}
    for c in sorted(contests, key=lambda r: (r["league_id"], r["date"], r["match_id"])):
        lg, h, a = c["league_id"], c["home_team"], c["away_team"]
        hs, as_ = c["home_score"], c["away_score"]
        kh, ka = (lg, h), (lg, a)

        def form(k):
            last = points[k][-10:]
            if not last:
                return 0.5
            return sum(p * (i + 1) for i, p in enumerate(last)) / (len(last) * (len(last) + 1) / 2) / 3

        def att(k, i):
            last = goals[k][-20:]
            return sum(g[i] for g in last) / len(last) if last else 1.0

        hist = meetings[(lg, h, a)]
        out[c["match_id"]] = {
            "home_form": form(kh),
            "away_form": form(ka),
            "home_attack": att(kh, 0),
            "away_defense": att(ka, 1),
            "h2h_winrate": sum(hist) / len(hist) if hist else 0.5,
            "wc_exp_delta": len(years[kh]) - len(years[ka]),
            "home_elo_before": rating[kh],
            "away_elo_before": rating[ka],
        }
        rh, ra = rating[kh], rating[ka]
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        gd = abs(hs - as_)
        m = 1.0 if gd <= 1 else 1.5 if gd == 2 else (11 + gd) / 8
        delta = 32 * m * _importance(c["tournament"]) * (s - e)
        rating[kh], rating[ka] = rh + delta, ra - delta
        ph = 3 if hs > as_ else 1 if hs == as_ else 0
        pa = 3 if as_ > hs else 1 if hs == as_ else 0
        points[kh].append(ph)
        goals[kh].append((hs, as_))
        points[ka].append(pa)
        goals[ka].append((as_, hs))
        meetings[(lg, h, a)].append(hs > as_)
        meetings[(lg, a, h)].append(as_ > hs)
        if c["tournament"] == "World Finals":
            years[kh].add(c["date"].year)
            years[ka].add(c["date"].year)
    return out, rating


@pytest.fixture(scope="module")
def replayed(spark, small):
    contests = [r.asDict() for r in jobs.clean_results(spark, small).collect()]
    return contests, *_replay(contests)


def test_training_features_equal_sequential_replay(spark, small, replayed):
    _contests, expected, _ = replayed
    rows = Pipeline(spark, small, min_year=1990).training.collect()
    assert len(rows) == len(expected)
    for r in rows:
        want = expected[r["match_id"]]
        for col in ["home_form", "away_form", "home_attack", "away_defense", "h2h_winrate", "wc_exp_delta"]:
            assert r[col] == pytest.approx(want[col], abs=1e-9), (r["match_id"], col)
        assert r["elo_delta"] == pytest.approx(want["home_elo_before"] - want["away_elo_before"], abs=1e-6)


def test_elo_ratings_and_sum_law(spark, small, replayed):
    contests, expected, final = replayed
    rows = jobs.elo_ratings(spark, small).collect()
    assert len(rows) == len(contests)
    for r in rows:
        assert r["home_elo_before"] == pytest.approx(expected[r["match_id"]]["home_elo_before"], abs=1e-6)
    snap = jobs.team_snapshot(spark, small).collect()
    by_league = defaultdict(list)
    for r in snap:
        by_league[r["league_id"]].append(r["elo"])
        assert r["elo"] == pytest.approx(final[(r["league_id"], r["team"])], abs=1e-6)
    for ratings in by_league.values():
        assert sum(ratings) == pytest.approx(1500.0 * len(ratings), abs=1e-6)


def test_training_set_year_filter_comes_last(spark, small):
    full = {r["match_id"]: r for r in Pipeline(spark, small, min_year=1990).training.collect()}
    recent = Pipeline(spark, small).training.collect()
    assert recent and all(r["year"] >= 2014 for r in recent)
    for r in recent:
        assert r["home_form"] == full[r["match_id"]]["home_form"]
        assert r["elo_delta"] == full[r["match_id"]]["elo_delta"]


def test_reach_sums_by_round(spark, medium):
    rows = jobs.bracket_reach(spark, medium).collect()
    by_league = defaultdict(lambda: [0.0] * 5)
    for r in rows:
        for i, c in enumerate(["reach_r16", "reach_qf", "reach_sf", "reach_final", "reach_win"]):
            by_league[r["league_id"]][i] += r[c]
    for sums in by_league.values():
        assert sums == pytest.approx([16, 8, 4, 2, 1], abs=1e-9)


def test_favourite_bracket_and_groups_shape(spark, medium):
    groups = jobs.build_groups(spark, medium).collect()
    per_league = defaultdict(list)
    for r in groups:
        per_league[r["league_id"]].append(r)
    for rows in per_league.values():
        assert len(rows) == 48
        assert len({r["path"] for r in rows}) == 1
    bracket = jobs.favourite_bracket(spark, medium).collect()
    counts = defaultdict(int)
    for r in bracket:
        counts[r["league_id"]] += 1
        assert r["predicted_winner"] in (r["home"], r["away"])
        assert math.isclose(r["p_home_win"] + r["p_away_win"], 1.0, abs_tol=2e-4)
    assert set(counts.values()) == {31}


def test_training_summary_reads_the_training_set_itself(spark, small):
    assert {f.split("/")[-2] for f in jobs.training_summary(spark, small).inputFiles()} == {"training"}


def test_training_profile_matches_numpy(spark, small):
    import numpy as np

    from fixturecast.operators.training import FEATURES, training_profile

    weighted = Pipeline(spark, small).weighted
    table = weighted.select(*FEATURES, "weight").toPandas()
    for r in training_profile(weighted).collect():
        vals = table[r["column_name"]].dropna().to_numpy(dtype=float)
        assert r["n"] == len(vals)
        assert r["mean"] == pytest.approx(vals.mean(), abs=1e-9)
        assert r["std"] == pytest.approx(vals.std(ddof=1), abs=1e-9)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert r[col] == pytest.approx(np.quantile(vals, q), abs=1e-12), (r["column_name"], col)


def test_elo_calibration_matches_replay(spark, small, replayed):
    contests, expected, _ = replayed
    bins = defaultdict(lambda: [0, 0.0, 0.0])
    for c in contests:
        e = expected[c["match_id"]]
        x = 1 / (1 + 10 ** ((e["away_elo_before"] - e["home_elo_before"]) / 400))
        s = 1.0 if c["home_score"] > c["away_score"] else 0.5 if c["home_score"] == c["away_score"] else 0.0
        b = bins[(c["league_id"], min(int(math.floor(x * 10)), 9))]
        b[0] += 1
        b[1] += x
        b[2] += s
    rows = jobs.elo_calibration(spark, small).collect()
    assert len(rows) == len(bins)
    for r in rows:
        n, sx, ss = bins[(r["league_id"], r["bin"])]
        assert r["contests"] == n
        assert r["mean_expectancy"] == pytest.approx(sx / n, abs=1e-9)
        assert r["mean_result"] == pytest.approx(ss / n, abs=1e-12)


def test_team_and_pair_features_share_their_passes_over_the_history(spark):
    columns = "match_id long, league_id long, date date, team string, opponent string, side_ord int, tournament string, goals_for int, goals_against int, points int, won boolean"
    both = features.head_to_head(features.team_features(spark.createDataFrame([], columns)))
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.lstrip(" :+-").startswith("Window ") for line in plan.splitlines()) <= 6
