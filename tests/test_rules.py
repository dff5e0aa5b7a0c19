"""Hand-worked cases of the scalar rules and small operators, on tiny tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fixturecast.functions import importance as imp
from fixturecast.functions.outcomes import parse_date, parse_score
from fixturecast.functions.probability import band, decisive_prob, modal_scores, percent_label, with_modal_scores
from fixturecast.functions.text import with_name_key
from fixturecast.operators import brackets, draws, names, pairs, profiles, runs, standings
from fixturecast.operators.cleaning import contest_appearances
from fixturecast.operators.features import head_to_head, team_features


def test_parse_date_rejects_impossible_and_blank(spark):
    df = spark.createDataFrame(
        [("2019-02-28",), ("2019-02-30",), ("2019-13-01",), ("unknown",), ("",), (None,), (" 2020-01-05\t",)], "d string"
    )
    got = [r[0] for r in df.select(parse_date(F.col("d"))).collect()]
    assert got == [dt.date(2019, 2, 28), None, None, None, None, None, dt.date(2020, 1, 5)]


def test_result_cells_are_read_by_casts(spark):
    # Cells made up for the test: white space around and inside, impossible days, numbers of several forms.
    cells = ["2020-01-02", " 2020-01-02\t", "2020-02-30", "2020-01-0 ", "2020-1-02", "\u30002 ", "2.7", "1e3", " inf", "2 3", "", None]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    read = rows.select("i", parse_date(F.col("c")).cast("string").alias("day"), parse_score(F.col("c")).alias("score"))
    got = [(r["day"], r["score"]) for r in read.orderBy("i").collect()]
    assert got == [("2020-01-02", None)] * 2 + [(None, None)] * 3 + [(None, 2), (None, 2), (None, 1000)] + [(None, None)] * 4
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan and "try_to_date" not in plan


def test_scores_have_no_type_suffix(spark):
    df = spark.createDataFrame([("2d",), ("3f",), ("0x1p3",), (" 2.7 ",), ("4",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_score(F.col("s"))).collect()] == [None, None, None, 2, 4, None]


def test_parse_score_truncates_and_rejects_junk(spark):
    cells = ["2", " 3 ", "2.7", "2.0", "NA", "NaN", "-", "", None, "inf", "-1.5"]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = [r[0] for r in df.select(parse_score(F.col("s"))).collect()]
    assert got == [2, 3, 2, 2, None, None, None, None, None, None, -1]


@pytest.mark.parametrize(
    "name,weight,tier",
    [
        ("Friendly", 0.2, "friendly"),
        ("World Finals qualification", 0.85, "qualifier"),
        ("UEFA Nations League", 0.85, "qualifier"),
        ("World Finals", 1.0, "major"),
        ("GOLD CUP", 1.0, "major"),
        ("Regional Cup", 0.65, "other"),
        (None, 0.65, "other"),
    ],
)
def test_importance_rules_in_order(spark, name, weight, tier):
    df = spark.createDataFrame([(name,)], "t string")
    row = df.select(imp.importance(F.col("t")).alias("w"), imp.importance_tier(F.col("t")).alias("tier")).first()
    assert row["w"] == pytest.approx(weight)
    assert row["tier"] == tier


def test_sample_weight_examples(spark):
    ref = dt.date(2024, 1, 1)
    df = spark.createDataFrame(
        [(ref - dt.timedelta(days=1461), "Friendly"), (dt.date(2025, 1, 1), "World Finals")], "d date, t string"
    )
    got = [r[0] for r in df.select(imp.sample_weight(F.col("d"), F.col("t"), F.lit(ref))).collect()]
    assert got[0] == pytest.approx(0.1)
    assert got[1] == pytest.approx(1.0)


def test_name_key_ignores_case_accents_space_and_punctuation(spark):
    names = ["Côte d'Orvania", "Tüvania ", "Tüvania", " v.r.n. ", "---", "ﬁnland"]
    df = spark.createDataFrame([(n,) for n in names], "raw_name string")
    got = {r["raw_name"]: r["name_key"] for r in with_name_key(df, "raw_name").collect()}
    assert got["Côte d'Orvania"] == "cotedorvania"
    assert got["Tüvania "] == "tuvania"
    assert got["Tüvania"] == "tuvania"
    assert got[" v.r.n. "] == "vrn"
    assert got["---"] == ""
    assert got["ﬁnland"] == "finland"


def test_decisive_probability_examples(spark):
    df = spark.createDataFrame([(0.5, 0.25, 0.25), (0.0, 1.0, 0.0)], "a double, d double, b double")
    got = [r[0] for r in df.select(decisive_prob(F.col("a"), F.col("d"), F.col("b"))).collect()]
    assert got[0] == pytest.approx(2 / 3)
    assert got[1] == pytest.approx(0.5)


def test_symmetric_probabilities_example(spark):
    f = spark.createDataFrame(
        [(1, "a", "b", 0.6, 0.25, 0.15), (1, "b", "a", 0.35, 0.25, 0.4), (1, "a", "c", 0.0, 0.0, 0.0)],
        "league_id long, home string, away string, p_home double, p_draw double, p_away double",
    )
    got = {(r["team_a"], r["team_b"]): r for r in pairs.symmetric_probabilities(f).collect()}
    ab = got[("a", "b")]
    assert (ab["p_a"], ab["p_draw"], ab["p_b"]) == pytest.approx((0.5, 0.25, 0.25))
    ba = got[("b", "a")]
    assert (ba["p_a"], ba["p_draw"], ba["p_b"]) == pytest.approx((0.25, 0.25, 0.5))
    # the mirror (c, a) is missing, so it counts as a third each
    ac = got[("a", "c")]
    assert ac["p_a"] + ac["p_draw"] + ac["p_b"] == pytest.approx(1.0)


def test_modal_scoreline_examples(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.5, 0.8)], "h double, a double")
    cols = modal_scores()
    rows = with_modal_scores(df, "h", "a").select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [rows[0][k] for k in ["score_any", "score_home", "score_draw", "score_away"]] == ["0-0", "1-0", "0-0", "0-1"]
    assert [rows[1][k] for k in ["score_any", "score_home", "score_draw", "score_away"]] == ["2-0", "2-0", "1-1", "0-1"]


def test_modal_scorelines_equal_the_whole_grid(spark):
    """Rates that tie (whole numbers, products of whole numbers) and many others."""
    rates = sorted({0.2 + 0.086 * i for i in range(51)} | {1.0, 1.25, 1.5, 1.6, 2.0, 2.4, 2.5, 3.0, 4.0, 4.5})
    df = spark.createDataFrame([(h, a) for h in rates for a in rates], "h double, a double")
    rows = with_modal_scores(df, "h", "a").select("h", "a", "__scores.*").collect()
    assert len(rows) == len(rates) ** 2
    for r in rows:
        chance = {
            (i, j): round(math.exp(-r["h"] - r["a"]) * r["h"] ** i * r["a"] ** j / math.factorial(i) / math.factorial(j), 12)
            for i in range(9) for j in range(9)
        }
        for name, fits in (
            ("any", lambda i, j: True), ("home", lambda i, j: i > j), ("draw", lambda i, j: i == j), ("away", lambda i, j: i < j),
        ):
            i, j = min((c for c in chance if fits(*c)), key=lambda c: (-chance[c], c))
            assert r[f"score_{name}"] == f"{i}-{j}", (r, name)


def test_favourites_of_four_teams(spark):
    bracket = spark.createDataFrame(
        [(1, 0, 1, "s1"), (1, 1, 4, "s4"), (1, 2, 2, "s2"), (1, 3, 3, "s3")], "league_id long, position int, seed int, team string"
    )
    # s4 beats s1; s2 and s3 have no forecast, so the first of them goes on; s2 then beats s4 from the second place.
    forecasts = spark.createDataFrame(
        [(1, "s1", "s4", 0.2, 0.0, 0.8), (1, "s4", "s1", 0.8, 0.0, 0.2), (1, "s4", "s2", 0.1, 0.0, 0.9), (1, "s2", "s4", 0.9, 0.0, 0.1)],
        "league_id long, home string, away string, p_home double, p_draw double, p_away double",
    )
    strengths = spark.createDataFrame([(1, "s2", 2.5, 0.6), (1, "s4", 1.0, 2.5)], "league_id long, team string, attack double, defense double")
    rows = brackets.favourite_bracket(bracket, forecasts, strengths, size=4).collect()
    got = {(r["round"], r["match_no"]): tuple(r)[3:] for r in rows}
    assert got == {
        ("round_1", 1): ("s1", "s4", 0.2, 0.8, "s4", "0-1"),
        ("round_1", 2): ("s2", "s3", 0.5, 0.5, "s2", "1-0"),
        ("round_2", 1): ("s4", "s2", 0.1, 0.9, "s2", "0-2"),
    }


def test_team_name_gaps(spark):
    pairs_played = [("Kesia", "Oran")] * 3 + [("KESIA", "Oran"), ("Oran", "Oran"), ("--", "?")]
    contests = spark.createDataFrame([(1, h, a) for h, a in pairs_played] + [(2, "KESIA", "Oran")], "league_id long, home_team string, away_team string")
    latest = spark.createDataFrame([(1, "Kesia"), (1, "K\u00e9sia")], "league_id long, team string")
    draw = spark.createDataFrame([(1, "Oran", False), (1, "Winner A", True), (1, None, False)], "league_id long, team string, is_placeholder boolean")
    forecasts = spark.createDataFrame([(1, "Oran", "Lumo"), (1, None, "Oran")], "league_id long, home string, away string")
    zones = spark.createDataFrame([("Oran",), ("Oran",), (None,)], "team string")
    rows = {(r[0], r[1]): tuple(r)[2:] for r in names.team_name_gaps(contests, latest, draw, forecasts, zones).collect()}
    assert rows == {
        (1, "Kesia"): (3, True, False, False, False, None),
        (1, "KESIA"): (1, False, False, False, False, "Kesia"),
        (1, "K\u00e9sia"): (0, True, False, False, False, "Kesia"),
        (1, "Oran"): (5, False, True, True, True, None),
        (1, "Lumo"): (0, False, False, True, False, None),
        (1, "--"): (1, False, False, False, False, None),
        (1, "?"): (1, False, False, False, False, None),
        (2, "KESIA"): (1, False, False, False, False, None),
        (2, "Oran"): (1, False, False, False, True, None),
    }


def test_bands_and_percent(spark):
    df = spark.createDataFrame([(0.39,), (0.40,), (0.60,), (0.61,), (0.4725,)], "p double")
    rows = df.select(band(F.col("p")).alias("b"), percent_label(F.col("p")).alias("s")).collect()
    assert [r["b"] for r in rows] == ["low", "middle", "middle", "high", "middle"]
    assert rows[4]["s"] == "47.3%"


def test_seeds_by_position(spark):
    def seeds(size):
        return [r[0] for r in spark.range(size).orderBy("id").select(brackets.seed_at(F.col("id"), size)).collect()]

    assert seeds(8) == [1, 8, 4, 5, 2, 7, 3, 6]
    assert sorted(seeds(32)) == list(range(1, 33))


def test_expected_table_has_a_line_for_unknown_teams(spark):
    groups = spark.createDataFrame([(1, "A", i, t) for i, t in enumerate(["x", None, "y", None])], "league_id long, grp string, pos int, team string")
    forecasts = spark.createDataFrame([], "league_id long, home string, away string, p_home double, p_draw double, p_away double")
    strengths = spark.createDataFrame([], "league_id long, team string, attack double, defense double")
    rows = standings.expected_standings(groups, forecasts, strengths).collect()
    assert len(rows) == 4
    for r in rows:
        assert [r[c] for c in ("w", "d", "l", "gf", "ga", "pts")] == pytest.approx([1, 1, 1, 3, 3, 4])


def test_snake_groups_example(spark):
    roster = spark.createDataFrame([(1, i, f"T{i + 1}") for i in range(48)], "league_id long, roster_no int, team string")
    got = {}
    for r in draws.snake_groups(roster).collect():
        got.setdefault(r["grp"], []).append((r["pos"], r["team"]))
    assert [t for _, t in sorted(got["A"])] == ["T1", "T24", "T25", "T48"]
    assert [t for _, t in sorted(got["L"])] == ["T12", "T13", "T36", "T37"]


def test_bracket_reach_four_teams(spark):
    bracket = spark.createDataFrame(
        [(1, 0, 1, "s1"), (1, 1, 4, "s4"), (1, 2, 2, "s2"), (1, 3, 3, "s3")],
        "league_id long, position int, seed int, team string",
    )
    strength = {"s1": 4, "s2": 3, "s3": 2, "s4": 1}
    rows = []
    for a in strength:
        for b in strength:
            if a != b:
                p = 0.75 if strength[a] > strength[b] else 0.25
                rows.append((1, a, b, p, 0.0, 1 - p))
    forecasts = spark.createDataFrame(rows, "league_id long, home string, away string, p_home double, p_draw double, p_away double")
    got = {r["team"]: r for r in brackets.bracket_reach(bracket, forecasts, size=4).collect()}
    titles = [got[t]["reach_2"] for t in ["s1", "s2", "s3", "s4"]]
    assert titles == pytest.approx([0.5625, 0.28125, 0.09375, 0.0625])
    assert sum(r["reach_1"] for r in got.values()) == pytest.approx(2.0)


def test_stage_funnel_and_finish_distribution(spark):
    runs_df = spark.createDataFrame(
        [(1, 1, "a", 1, 6), (2, 1, "a", 2, 2), (1, 1, "b", 2, 0), (2, 1, "b", 1, 6), (2, 1, "b", 1, 6)],
        "run_id long, league_id long, team string, finish int, stage int",
    )
    f = {r["team"]: r for r in runs.stage_funnel(runs_df.dropDuplicates()).collect()}
    assert f["a"]["runs"] == 2
    assert f["a"]["p_win"] == pytest.approx(0.5)
    assert f["a"]["p_r16"] == pytest.approx(1.0)
    assert f["b"]["p_qualify"] == pytest.approx(0.5)
    d = {r["team"]: r for r in runs.finish_distribution(runs_df.dropDuplicates()).collect()}
    assert (d["a"]["n1"], d["a"]["n2"], d["a"]["modal_finish"]) == (1, 1, 1)
    assert d["a"]["modal_share"] == pytest.approx(0.5)


def test_squad_value_fallback_example(spark):
    latest = spark.createDataFrame(
        [(1, "a", 100.0), (1, "b", 300.0), (1, "c", 0.0), (1, "d", None)],
        "league_id long, team string, squad_total_market_value_eur double",
    )
    teams = latest.select("league_id", "team").union(spark.createDataFrame([(1, "e")], "league_id long, team string"))
    got = {r["team"]: r["value_log"] for r in profiles.attach_squad_value(teams, latest).collect()}
    assert got["a"] == pytest.approx(math.log(101))
    assert got["c"] == pytest.approx(math.log(201))
    assert got["d"] == pytest.approx(math.log(201))
    assert got["e"] == pytest.approx(math.log(201))


def _contests(spark, rows):
    return spark.createDataFrame(
        rows,
        "match_id long, league_id long, date date, home_team string, away_team string, "
        "home_score int, away_score int, tournament string",
    )


def test_form_attack_h2h_and_self_contest(spark):
    d = dt.date
    contests = _contests(
        spark,
        [
            (1, 1, d(2020, 1, 1), "x", "y", 2, 0, "Friendly"),
            (2, 1, d(2020, 1, 2), "y", "x", 1, 1, "Friendly"),
            (3, 1, d(2020, 1, 3), "x", "y", 0, 1, "World Finals"),
            (4, 1, d(2020, 1, 3), "x", "x", 3, 3, "World Finals"),
        ],
    )
    apps = contest_appearances(contests)
    feats = {(r["match_id"], r["side"]): r for r in head_to_head(team_features(apps)).collect()}
    # a win then a draw: (3 x 1 + 1 x 2) / 3 / 3
    assert feats[(3, "home")]["form"] == pytest.approx(5 / 9)
    assert feats[(1, "home")]["form"] == pytest.approx(0.5)
    assert feats[(3, "home")]["attack"] == pytest.approx(1.5)
    assert feats[(3, "home")]["h2h_winrate"] == pytest.approx(0.5)
    assert feats[(3, "away")]["h2h_winrate"] == pytest.approx(0.0)
    # both sides of a self-contest see the state before it
    assert feats[(4, "home")]["form"] == feats[(4, "away")]["form"]
    # match 3 was x's first World Finals match of 2020, so match 4 counts that edition
    assert feats[(3, "home")]["wc_experience"] == 0
    assert feats[(4, "home")]["wc_experience"] == feats[(4, "away")]["wc_experience"] == 1
