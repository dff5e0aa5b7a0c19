"""Point-in-time team features over contest appearances.

All team features share one window spec, ``(league_id, team)`` ordered by
``(date, match_id, side_ord)``, so they cost one shuffle and one sort. Values
"before" a contest use frames that end at the previous row; the "after" values
of a snapshot use frames that end at the current row. The head-to-head window
is partitioned by ``(league_id, team, opponent)``, which the ``(league_id,
team)`` hash partitioning already satisfies, so it only re-sorts.

In a contest of a team against itself both sides must see the state before the
contest; the away side, which follows the home side in the ordering, takes the
home side's value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FORM_WINDOW = 10
STRENGTH_WINDOW = 20
EVENT = "World Finals"

TEAM_ORDER = ["date", "match_id", "side_ord"]


def team_window():
    return Window.partitionBy("league_id", "team").orderBy(*TEAM_ORDER)


def pair_window():
    return Window.partitionBy("league_id", "team", "opponent").orderBy(*TEAM_ORDER)


def _self_away(df: DataFrame, values: dict[str, Column], w) -> DataFrame:
    """Add ``values``; the away side of a self-contest gets those of the home side (the row just before it)."""
    is_self_away = (F.col("team") == F.col("opponent")) & (F.col("side_ord") == 1)
    own = df.withColumn("__own", F.struct(*(value.alias(name) for name, value in values.items())))
    own = own.withColumn("__own", F.when(is_self_away, F.lag("__own", 1).over(w)).otherwise(F.col("__own")))
    return own.withColumns({name: F.col("__own")[name] for name in values}).drop("__own")


def _weighted_form(rn: Column, k: Column, sum_p: Column, sum_pi: Column, last_offset: int) -> Column:
    """Weighted mean of the last k points (weights 1..k, newest heaviest) over 3; 0.5 with none.

    With row numbers i in the frame, the weight of row i is ``i - b`` where b is
    the row number just before the frame, so ``sum(p w) = sum(p i) - b sum(p)``.
    """
    b = rn - k - F.lit(last_offset)
    weighted = sum_pi - b * sum_p
    return F.when(k == 0, F.lit(0.5)).otherwise(weighted.cast("double") / (k * (k + 1) / 2).cast("double") / 3.0)


def team_features(appearances: DataFrame, event: str = EVENT, form_n: int = FORM_WINDOW, strength_n: int = STRENGTH_WINDOW, with_after: bool = False) -> DataFrame:
    """Per appearance: form, attack, defense and finals experience before the contest.

    With ``with_after`` the same values as they stand after the contest are added
    (``form_after`` ...), for snapshots.
    """
    w = team_window()
    is_event = F.coalesce(F.col("tournament") == F.lit(event), F.lit(False))
    base = (
        appearances.withColumn("__rn", F.row_number().over(w))
        .withColumn("__year", F.year("date"))
        .withColumn("__pi", F.col("points").cast("long") * F.col("__rn"))
        .withColumn("__ev", is_event)
    )
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # The sums of the last n rows are differences of running totals: each row costs the same, however long the frames.
    counted = {"k": F.count("points"), "sp": F.sum("points"), "spi": F.sum("__pi")}
    for own, goals in (("att", "goals_for"), ("def", "goals_against")):
        counted |= {own: F.sum(goals), f"n_{own}": F.count(goals)}
    totals = F.struct(*(F.coalesce(total.over(upto), F.lit(0)).alias(name) for name, total in counted.items()))

    def last(name: str, n: int, skipped: int) -> Column:
        """The total of ``name`` over the ``n`` rows that end ``skipped`` rows before the current one."""
        end, start = (F.lag("__totals", i).over(w) if i else F.col("__totals") for i in (skipped, skipped + n))
        return F.coalesce(end[name], F.lit(0)) - F.coalesce(start[name], F.lit(0))

    def mean(name: str, skipped: int) -> Column:
        rows = last(f"n_{name}", strength_n, skipped)
        return F.when(rows > 0, last(name, strength_n, skipped) / rows)

    # Columns that don't need each other are added together: they share one pass over the window.
    step = base.withColumns({"__totals": totals, "__prev_ev_year": F.max(F.when(F.col("__ev"), F.col("__year"))).over(earlier)})
    step = step.withColumn(
        "__first_of_edition",
        (F.col("__ev") & (F.col("__prev_ev_year").isNull() | (F.col("__prev_ev_year") < F.col("__year")))).cast("int"),
    )
    after = {}
    if with_after:
        after = {f"__{name}a": last(name, form_n, 0) for name in ("k", "sp", "spi")} | {
            "attack_after": mean("att", 0), "defense_after": mean("def", 0), "wc_after": F.sum("__first_of_edition").over(upto).cast("int"),
        }
    step = step.withColumns({f"__{name}": last(name, form_n, 1) for name in ("k", "sp", "spi")} | {
        "__att": mean("att", 1), "__def": mean("def", 1), "__wc": F.coalesce(F.sum("__first_of_edition").over(earlier), F.lit(0)).cast("int"),
    } | after)
    form = _weighted_form(F.col("__rn"), F.col("__k"), F.col("__sp"), F.col("__spi"), 1)
    own = {"form": form, "attack": F.coalesce("__att", F.lit(1.0)), "defense": F.coalesce("__def", F.lit(1.0)), "wc_experience": F.col("__wc")}
    out = _self_away(step, own, w)
    if with_after:
        out = out.withColumn("form_after", _weighted_form(F.col("__rn"), F.col("__ka"), F.col("__spa"), F.col("__spia"), 0))
        out = out.select(*[c for c in out.columns if not c.endswith("_after")], "form_after", "attack_after", "defense_after", "wc_after")
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def counts_once() -> Column:
    """1 for a side that stands for its contest among a pair's meetings: a contest of a team with itself has two sides but is one meeting."""
    return F.when((F.col("team") == F.col("opponent")) & (F.col("side_ord") == 1), 0).otherwise(1)


def head_to_head(appearances: DataFrame) -> DataFrame:
    """Per appearance: earlier meetings with this opponent (either venue) and the share this side won."""
    w = pair_window()
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    meetings = F.coalesce(F.sum(counts_once()).over(earlier), F.lit(0))
    wins = F.sum(F.col("won").cast("long")).over(earlier)
    rate = F.when(meetings == 0, F.lit(0.5)).otherwise(wins / meetings)
    return _self_away(appearances, {"meetings": meetings, "h2h_winrate": rate}, w)


def team_form(appearances: DataFrame) -> DataFrame:
    out = team_features(appearances)
    return out.select("match_id", "side", "league_id", "team", "form")


def attack_defense(appearances: DataFrame) -> DataFrame:
    out = team_features(appearances)
    return out.select("match_id", "side", "league_id", "team", "attack", "defense")


def finals_experience(appearances: DataFrame, event: str = EVENT) -> DataFrame:
    out = team_features(appearances, event=event)
    return out.select("match_id", "side", "league_id", "team", "wc_experience")


def head_to_head_table(appearances: DataFrame) -> DataFrame:
    out = head_to_head(appearances)
    return out.select("match_id", "side", "league_id", "team", "opponent", "meetings", "h2h_winrate")


def team_snapshot(appearances: DataFrame, elo: DataFrame, event: str = EVENT) -> DataFrame:
    """Per league and team, the state after its last contest.

    The window output is already partitioned by (league_id, team), so picking
    the last row needs no further shuffle; ratings come from the Elo replay.
    """
    from fixturecast.operators.ratings import final_ratings

    feats = team_features(appearances, event=event, with_after=True)
    last = F.struct(*TEAM_ORDER)
    state = F.struct(
        F.col("form_after").alias("form"),
        F.col("attack_after").alias("attack"),
        F.col("defense_after").alias("defense"),
        F.col("wc_after").alias("wc_experience"),
    )
    per_team = feats.groupBy("league_id", "team").agg(
        F.count("*").alias("matches"),
        F.max("date").alias("last_date"),
        F.max_by(state, last).alias("__s"),
    )
    ratings = final_ratings(elo)
    return per_team.join(ratings, ["league_id", "team"], "left").select(
        "league_id",
        "team",
        "matches",
        "elo",
        F.col("__s.form").alias("form"),
        F.col("__s.attack").alias("attack"),
        F.col("__s.defense").alias("defense"),
        F.col("__s.wc_experience").alias("wc_experience"),
        "last_date",
    )


def pair_snapshot(appearances: DataFrame) -> DataFrame:
    """Per league and ordered pair that met: meetings, wins of the first team and its win share."""
    agg = appearances.groupBy("league_id", "team", "opponent").agg(
        F.sum(counts_once()).alias("meetings"), F.sum(F.col("won").cast("long")).alias("wins")
    )
    return agg.withColumn("h2h_winrate", F.col("wins") / F.col("meetings"))


def form_leaderboard(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` teams of each league in the best form, ties by attack, then defence, then name."""
    from fixturecast.operators.ratings import top_per_league

    return top_per_league(
        snapshot,
        k,
        [F.desc("form"), F.desc("attack"), F.asc("defense"), F.asc("team")],
        ["team", "form", "attack", "defense"],
    )


# Defaults of a team without contests, and of a pair that never met.
NEW_TEAM = {"form": 0.5, "attack": 1.0, "defense": 1.0, "wc_experience": 0, "elo": 1500.0}
NEW_PAIR_WINRATE = 0.5


def fixture_features(pairs: DataFrame, snapshot: DataFrame, pair_state: DataFrame, attributes: DataFrame) -> DataFrame:
    """The twelve model features of unplayed (home, away) pairs from the current state.

    ``snapshot`` is team_snapshot, ``pair_state`` pair_snapshot and
    ``attributes`` holds rank, value_log and strength of every team of the pairs.
    Every input is keyed by (league_id, team), so each is one equi-join.
    """

    def side(prefix: str, name: str) -> DataFrame:
        s = snapshot.select(
            "league_id",
            F.col("team").alias(name),
            *[F.col(c).alias(f"{prefix}_{c}") for c in ["form", "attack", "defense", "wc_experience", "elo"]],
        )
        a = attributes.select(
            "league_id",
            F.col("team").alias(name),
            *[F.col(c).alias(f"{prefix}_{c}") for c in ["rank", "value_log", "strength"]],
        )
        return s, a

    hs, ha = side("h", "home")
    as_, aa = side("a", "away")
    h2h = pair_state.select(
        "league_id", F.col("team").alias("home"), F.col("opponent").alias("away"), F.col("h2h_winrate").alias("__h2h")
    )
    j = (
        pairs.select("league_id", "home", "away")
        .join(hs, ["league_id", "home"], "left")
        .join(ha, ["league_id", "home"], "left")
        .join(as_, ["league_id", "away"], "left")
        .join(aa, ["league_id", "away"], "left")
        .join(h2h, ["league_id", "home", "away"], "left")
    )

    def v(prefix: str, c: str) -> Column:
        return F.coalesce(F.col(f"{prefix}_{c}"), F.lit(NEW_TEAM[c]))

    return j.select(
        "league_id",
        "home",
        "away",
        v("h", "form").cast("double").alias("home_form"),
        v("a", "form").cast("double").alias("away_form"),
        v("h", "attack").cast("double").alias("home_attack"),
        v("a", "attack").cast("double").alias("away_attack"),
        v("h", "defense").cast("double").alias("home_defense"),
        v("a", "defense").cast("double").alias("away_defense"),
        F.coalesce(F.col("__h2h"), F.lit(NEW_PAIR_WINRATE)).cast("double").alias("h2h_winrate"),
        (F.col("a_rank") - F.col("h_rank")).cast("double").alias("rank_delta"),
        (v("h", "wc_experience") - v("a", "wc_experience")).cast("int").alias("wc_exp_delta"),
        (F.col("h_value_log") - F.col("a_value_log")).cast("double").alias("value_log_delta"),
        (v("h", "elo") - v("a", "elo")).cast("double").alias("elo_delta"),
        (F.col("h_strength") - F.col("a_strength")).cast("double").alias("confed_delta"),
    )
