"""Named jobs: each takes a session and a data folder and returns one result table.

A job reads the folder's input tables, builds the whole plan from the library's
operators and returns it unexecuted; the caller decides how to run or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.operators import brackets, cleaning, features, hindcast, models, names, pairs, profiles, ratings, runs, standings, training
from fixturecast.functions.probability import finish_status
from fixturecast.plans.pipeline import Pipeline
from fixturecast.session import league_writer, new_run_dir, store


# --- cleaning and names ---------------------------------------------------- #
def clean_results(spark: SparkSession, root: str) -> DataFrame:
    """The contests table, written partitioned by league, with the rows that failed cleaning written beside it."""
    p = Pipeline(spark, root)
    cleaning.quarantine(p.tables.match_results).write.mode("overwrite").parquet(f"{p.run_dir}/quarantine")
    return store(p.clustered, f"{p.run_dir}/contests", ["league_id"]).select(*cleaning.CONTEST_COLUMNS)


def team_name_key(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return names.team_name_key(p.tables.match_results, ["home_team", "away_team"])


def resolve_team_aliases(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return names.resolve_team_aliases(p.tables.match_results, ["home_team", "away_team"], p.tables.team_aliases)


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return names.team_name_variants(p.tables.match_results, p.tables.team_aliases)


def team_name_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Teams whose records don't join across results, profiles, draw, forecasts and zones."""
    p = Pipeline(spark, root, store_contests=False)
    return names.team_name_gaps(p.contests, p.latest_profiles, p.clean_draw, p.forecasts, p.tables.zone_members)


def results_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.results_quality_report(Pipeline(spark, root).tables.match_results)


def contest_appearances(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).appearances.drop("side_ord")


def match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.match_outcomes(Pipeline(spark, root, store_contests=False).contests)


def tournament_importance(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.tournament_importance(Pipeline(spark, root).tables.match_results)


# --- profiles ------------------------------------------------------------ #
def latest_team_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profiles table, written to this run's folder."""
    p = Pipeline(spark, root)
    return store(p.latest_profiles, f"{p.run_dir}/profiles")


def attach_rank(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, store_contests=False)
    return profiles.attach_rank(p.teams_played, p.latest_profiles)


def attach_squad_value(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, store_contests=False)
    return profiles.attach_squad_value(p.teams_played, p.latest_profiles)


def attach_zone_strength(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, store_contests=False)
    return profiles.attach_zone_strength(p.teams_played, p.tables.zone_members, p.tables.zone_strengths)


def rank_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).candidates


# --- point-in-time features -------------------------------------------------- #
def team_form(spark: SparkSession, root: str) -> DataFrame:
    return features.team_form(Pipeline(spark, root, store_contests=False).appearances)


def attack_defense(spark: SparkSession, root: str) -> DataFrame:
    return features.attack_defense(Pipeline(spark, root, store_contests=False).appearances)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return features.head_to_head_table(Pipeline(spark, root, store_contests=False).appearances)


def finals_experience(spark: SparkSession, root: str) -> DataFrame:
    return features.finals_experience(Pipeline(spark, root, store_contests=False).appearances)


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).elo.drop("date")


def team_snapshot(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each team's state after its last contest, or after its last one up to the ISO date ``as_of``."""
    return Pipeline(spark, root, as_of=as_of).snapshot


def pair_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return features.pair_snapshot(Pipeline(spark, root, store_contests=False).appearances)


def elo_calibration(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return ratings.elo_calibration(p.elo, p.contests)


def elo_forecast_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """How well ratings alone forecast results, per league: what a trained model has to beat."""
    p = Pipeline(spark, root)
    return ratings.elo_forecast_log_loss(p.elo, p.contests)


def rating_trajectories(
    spark: SparkSession, root: str, from_date: str | None = "2014-01-01", to_date: str | None = None
) -> DataFrame:
    """Each team's rating after every contest of a date range, for charts of form over time."""
    return ratings.rating_trajectories(Pipeline(spark, root, store_contests=False).elo, from_date, to_date)


def year_end_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.year_end_ratings(Pipeline(spark, root, store_contests=False).elo)


def form_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return features.form_leaderboard(Pipeline(spark, root).snapshot)


def elo_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ratings.elo_leaderboard(Pipeline(spark, root).snapshot)


def group_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.group_standings(Pipeline(spark, root, store_contests=False).appearances)


# --- training set ---------------------------------------------------------- #
def training_set(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).training


def sample_weights(spark: SparkSession, root: str) -> DataFrame:
    return training.sample_weights(Pipeline(spark, root).training)


def training_summary(spark: SparkSession, root: str) -> DataFrame:
    # The weights are read once, so they aren't stored beside the training set.
    return training.training_summary(training.with_sample_weight(Pipeline(spark, root).training))


def training_profile(spark: SparkSession, root: str) -> DataFrame:
    return training.training_profile(Pipeline(spark, root).weighted)


def feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return training.feature_quantiles(Pipeline(spark, root).training)


# --- pair forecasts ---------------------------------------------------------- #
def symmetric_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).symmetric


def decisive_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).decisive


def probability_bands(spark: SparkSession, root: str) -> DataFrame:
    return pairs.probability_bands(Pipeline(spark, root).tables.pair_forecasts)


def scoring_rates(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, store_contests=False)
    f = p.tables.pair_forecasts.select("league_id", "home", "away")
    return pairs.scoring_rates(f, p.strengths)


def modal_scorelines(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, store_contests=False)
    f = p.tables.pair_forecasts.select("league_id", "home", "away")
    return pairs.modal_scorelines(pairs.scoring_rates(f, p.strengths))


def forecast_log_loss(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root, store_contests=False)
    return pairs.forecast_log_loss(p.contests, p.tables.pair_forecasts)


def forecast_sanity(spark: SparkSession, root: str) -> DataFrame:
    return pairs.forecast_sanity(Pipeline(spark, root).tables.pair_forecasts)


# --- draw and groups ----------------------------------------------------------- #
def clean_draw(spark: SparkSession, root: str) -> DataFrame:
    """The draw table, written to this run's folder."""
    p = Pipeline(spark, root)
    return store(p.clean_draw, f"{p.run_dir}/slots")


def resolve_draw_slots(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).resolved_slots


def validate_groups(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).validity


def top_up_roster(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).roster


def snake_groups(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).snake


def build_groups(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).groups


def all_pairs(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).pairs


def group_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).fixtures


# --- tournament forecast ------------------------------------------------------- #
def fixture_predictions(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).fixture_table


def expected_standings(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).expected


def select_qualifiers(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).qualifiers


def seed_qualifiers(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).seeds


def seeded_bracket(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).bracket


def favourite_bracket(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).favourites


def bracket_reach(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root, store_contests=False).reach


# --- tournament runs ------------------------------------------------------------ #
def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    return runs.stage_funnel(Pipeline(spark, root).tables.tournament_runs)


def finish_distribution(spark: SparkSession, root: str) -> DataFrame:
    return runs.finish_distribution(Pipeline(spark, root).tables.tournament_runs)


def win_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return runs.win_leaderboard(runs.stage_funnel(Pipeline(spark, root).tables.tournament_runs))


# --- outcome model ---------------------------------------------------------------- #
def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).fixture_features


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    return models.walk_forward_folds(Pipeline(spark, root).training)


def fit_outcome_classifier(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    """In-sample probabilities of one weighted boosted fit on all training rows."""
    train = Pipeline(spark, root).weighted
    model = models.fit_boosted(train, spec)
    return model.predict(train).select("match_id", "p_home", "p_draw", "p_away")


def calibrated_classifier(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    """In-sample probabilities of the calibrated, fold-averaged model on all training rows."""
    train = Pipeline(spark, root).weighted
    model = models.fit_calibrated(train, spec)
    return model.predict(train).select("match_id", "p_home", "p_draw", "p_away")


def feature_importance(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    train = Pipeline(spark, root).weighted
    return models.feature_importance(models.fit_boosted(train, spec), spark)


def _final_model(p: Pipeline, spec: models.BoostingSpec) -> models.OutcomeModel:
    return models.fit_calibrated(p.weighted, spec)


def predict_outcomes(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    """Every unplayed pair of the groups scored by the final model fitted on all training rows."""
    p = Pipeline(spark, root)
    model = _final_model(p, spec)
    return model.predict(p.fixture_features).select("league_id", "home", "away", "p_home", "p_draw", "p_away")


def save_and_load_model(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    """Predictions of the final model after a save to the work folder and a load in a new session."""
    p = Pipeline(spark, root)
    path = new_run_dir(spark, "outcome-model")
    _final_model(p, spec).save(path)
    loaded = models.OutcomeModel.load(spark.newSession(), path)
    return loaded.predict(p.fixture_features).select("league_id", "home", "away", "p_home", "p_draw", "p_away")


def walk_forward_backtest(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    report = models.walk_forward_backtest(Pipeline(spark, root).training, spec)
    return report.select("year", "test_rows", "log_loss")


def train_and_backtest(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    """The backtest report, written to a new run folder beside the final model and its feature importances.

    The models of all backtest folds, the final model and the one behind the importances grow
    in the same passes over the training rows.
    """
    p = Pipeline(spark, root)
    train, out = p.weighted, new_run_dir(spark, "train-and-backtest")
    folds = models.walk_forward_folds(train).orderBy("year").collect()  # one row per backtest year
    weight = F.col("weight")
    fits = [models.Fit(weight), models.Fit(weight, models.fold_count(train)), *models.backtest_fits(train, folds)]
    plain, final, *tested = models.fit_all(train, fits, spec)
    final.save(f"{out}/model")
    store(models.feature_importance(plain, spark), f"{out}/importance")
    return store(models.backtest_report(train, folds, tested), f"{out}/backtest")


def finals_hindcast(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    """Every contest of the past finals with the forecast it would have had on their eve."""
    p = Pipeline(spark, root)
    return hindcast.finals_hindcast(p.training, p.appearances, p.elo, p.attributes, spec)


# --- whole forecast and exports ------------------------------------------------------ #
def forecast_tournament(spark: SparkSession, root: str, spec: models.BoostingSpec = models.BoostingSpec()) -> DataFrame:
    """Raw results, profiles and draw to a per-team forecast, with the model's own pair forecasts.

    The calibrated model is fitted on the training set and scores every pair of
    entrants; those forecasts then drive fixture predictions, expected tables,
    the favourite bracket and reach probabilities, each written to the run
    folder. The returned table has one row per group entry: its expected table
    line, its seed (null when it does not qualify) and its reach of each round.
    """
    p = Pipeline(spark, root)
    model = models.fit_calibrated(p.weighted, spec)
    scored = model.predict(p.fixture_features).select("league_id", "home", "away", "p_home", "p_draw", "p_away")
    p.pair_forecasts = store(scored, f"{p.run_dir}/pair_forecasts")
    out = f"{p.run_dir}/forecast"
    league_writer(p.fixture_table).parquet(f"{out}/fixture_predictions")
    league_writer(p.favourites).parquet(f"{out}/favourite_bracket")
    expected = store(p.expected.repartition("league_id"), f"{out}/expected_standings", ["league_id"])
    reach = store(p.reach.repartition("league_id"), f"{out}/bracket_reach", ["league_id"])
    reach_cols = [c for c in reach.columns if c.startswith("reach_")]
    table = expected.join(reach, ["league_id", "team"], "left")
    return table.select(
        "league_id", "grp", "team", "pos", "w", "d", "l", "gf", "ga", "gd", "pts", "finish",
        finish_status(F.col("finish")).alias("status"), "seed",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in reach_cols],
    )


def export_forecast_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write fixture predictions, favourite bracket and stage funnel as headed CSV partitioned by league.

    Returns what was written: per table and league, the rows in the files and the table's folder.
    """
    p = Pipeline(spark, root)
    out = f"{p.run_dir}/export"
    tables = {
        "fixture_predictions": p.fixture_table,
        "favourite_bracket": p.favourites,
        "stage_funnel": runs.stage_funnel(p.tables.tournament_runs),
    }
    written = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        league_writer(df).option("header", True).csv(path)
        back = spark.read.option("header", True).csv(path)
        written.append(
            back.groupBy(F.col("league_id").cast("long").alias("league_id"))
            .agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("table"), "league_id", "rows", F.lit(path).alias("path"))
        )
    result = written[0]
    for extra in written[1:]:
        result = result.unionByName(extra)
    return result
