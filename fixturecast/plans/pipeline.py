"""The forecast pipeline as lazily built, named DataFrames over one data folder.

Each attribute is a logical plan built on first use; nothing runs until an
action. Jobs pick the plans they need, so Catalyst sees one whole query per job
and prunes, pushes down and shares exchanges across the operators.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.operators import brackets, cleaning, draws, features, pairs, profiles, ratings, standings, training
from fixturecast.operators.sizing import join_settings
from fixturecast.session import cut_lineage, new_run_dir, store
from fixturecast.tables import Tables


class Pipeline:
    """Derived tables of one folder of input tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_year: int = training.MIN_YEAR,
        edition: int = 2026,
        store_contests: bool = True,
        as_of: str | None = None,
    ):
        """``store_contests=False`` suits jobs that read the contests once: the plan is used as is.

        With ``as_of``, an ISO date, only contests up to that day exist.
        """
        self.as_of = as_of
        self.spark = spark
        self.store_contests = store_contests
        self.pair_forecasts: DataFrame | None = None
        join_settings(spark)
        self.tables = Tables(spark, root)
        self.min_year = min_year
        self.edition = edition

    # --- results --------------------------------------------------------- #
    @cached_property
    def run_dir(self) -> str:
        """This run's own folder below the shared work folder."""
        return new_run_dir(self.spark, "pipeline")

    @cached_property
    def cleaned(self) -> DataFrame:
        """The plan of the clean contests."""
        plan = cleaning.clean_results(self.tables.match_results, self.tables.team_aliases)
        return plan if self.as_of is None else plan.filter(plan.date <= F.lit(self.as_of).cast("date"))

    @cached_property
    def clustered(self) -> DataFrame:
        """The clean contests in ranges of (league, date): the hot league is split by date instead of landing in one task."""
        return self.cleaned.repartitionByRange("league_id", "date").sortWithinPartitions("league_id", "date", "match_id")

    @cached_property
    def contests(self) -> DataFrame:
        """The clean contests, written once per run and read back.

        Appearances, ratings and attributes all read them; the stored copy keeps
        the de-duplication shuffle and the name resolution from running again
        for each reader. Those deal the contests out again by league or team, so they lie
        in one folder as they come: folders per league would cost more than they help.
        """
        return store(self.cleaned, f"{self.run_dir}/contests") if self.store_contests else self.cleaned

    @cached_property
    def appearances(self) -> DataFrame:
        return cleaning.contest_appearances(self.contests)

    @cached_property
    def elo(self) -> DataFrame:
        return ratings.elo_ratings(self.contests)

    @cached_property
    def snapshot(self) -> DataFrame:
        return features.team_snapshot(self.appearances, self.elo)

    @cached_property
    def strengths(self) -> DataFrame:
        """Attack and defence per team (one row per team), saved: tables, brackets and scores all read it."""
        return cut_lineage(pairs.team_strengths(self.appearances))

    # --- profiles -------------------------------------------------------- #
    @cached_property
    def latest_profiles(self) -> DataFrame:
        return profiles.latest_team_profiles(self.tables.team_profiles, self.tables.team_aliases)

    @cached_property
    def teams_played(self) -> DataFrame:
        return profiles.teams_played(self.contests)

    @cached_property
    def attributes(self) -> DataFrame:
        return cut_lineage(
            profiles.team_attributes(
                self.teams_played, self.latest_profiles, self.tables.zone_members, self.tables.zone_strengths
            )
        )

    @cached_property
    def candidates(self) -> DataFrame:
        return profiles.rank_candidates(self.latest_profiles, self.edition)

    # --- training -------------------------------------------------------- #
    @cached_property
    def training(self) -> DataFrame:
        """The training set, stored once: model fits read it many times."""
        plan = training.training_set(self.contests, self.attributes, self.min_year)
        return store(plan, f"{self.run_dir}/training")

    @cached_property
    def weighted(self) -> DataFrame:
        """Training rows weighted at their latest date, stored so every fit reads plain files."""
        return store(training.with_sample_weight(self.training), f"{self.run_dir}/weighted")

    # --- draw and groups ------------------------------------------------- #
    @cached_property
    def clean_draw(self) -> DataFrame:
        return draws.clean_draw(self.tables.draw_slots, self.tables.team_aliases)

    @cached_property
    def resolved_slots(self) -> DataFrame:
        return draws.resolve_draw_slots(self.clean_draw, self.tables.playoff_outcomes, self.candidates, self.tables.team_aliases)

    @cached_property
    def validity(self) -> DataFrame:
        return draws.validate_groups(self.resolved_slots, self.tables.draw_slots)

    @cached_property
    def roster(self) -> DataFrame:
        return draws.top_up_roster(self.clean_draw, self.candidates)

    @cached_property
    def snake(self) -> DataFrame:
        return draws.snake_groups(self.roster)

    @cached_property
    def groups(self) -> DataFrame:
        # Small (48 rows per league) and read by every later step: saved once.
        return cut_lineage(draws.build_groups(self.resolved_slots, self.validity, self.snake))

    @cached_property
    def fixtures(self) -> DataFrame:
        return draws.group_fixtures(self.groups)

    @cached_property
    def pairs(self) -> DataFrame:
        return draws.all_pairs(self.groups)

    @cached_property
    def pair_state(self) -> DataFrame:
        return features.pair_snapshot(self.appearances)

    @cached_property
    def fixture_features(self) -> DataFrame:
        entrants = self.groups.filter(self.groups.team.isNotNull()).select("league_id", "team").distinct()
        attrs = profiles.team_attributes(
            entrants, self.latest_profiles, self.tables.zone_members, self.tables.zone_strengths
        )
        return features.fixture_features(self.pairs, self.snapshot, self.pair_state, attrs)

    # --- forecasts ------------------------------------------------------- #
    @property
    def forecasts(self) -> DataFrame:
        """Pair forecasts: the model's when set on the pipeline, else the supplied table."""
        return self.pair_forecasts if self.pair_forecasts is not None else self.tables.pair_forecasts

    @cached_property
    def symmetric(self) -> DataFrame:
        return pairs.symmetric_probabilities(self.forecasts)

    @cached_property
    def decisive(self) -> DataFrame:
        return pairs.decisive_probabilities(self.symmetric)

    @cached_property
    def expected(self) -> DataFrame:
        """Expected group tables (48 rows per league), saved: qualifiers and seeds read them several times."""
        return cut_lineage(standings.expected_standings(self.groups, self.forecasts, self.strengths))

    @cached_property
    def qualifiers(self) -> DataFrame:
        return standings.select_qualifiers(self.expected)

    @cached_property
    def seeds(self) -> DataFrame:
        return standings.seed_qualifiers(self.qualifiers)

    @cached_property
    def bracket(self) -> DataFrame:
        return cut_lineage(brackets.seeded_bracket(self.seeds))

    @cached_property
    def fixture_table(self) -> DataFrame:
        return standings.fixture_predictions(self.fixtures, self.forecasts, self.strengths)

    @cached_property
    def favourites(self) -> DataFrame:
        return brackets.favourite_bracket(self.bracket, self.forecasts, self.strengths)

    @cached_property
    def reach(self) -> DataFrame:
        return brackets.bracket_reach(self.bracket, self.forecasts)
