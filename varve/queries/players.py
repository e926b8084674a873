"""Queries for the player dimension, its SCD histories and career analytics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.jobs.base import run_concurrently
from varve.jobs.dimensions import create_players_loader
from varve.jobs.histories import (
    create_player_history_loader,
    create_profile_history_loader,
)
from varve.models.points import forecast_points
from varve.operators.scd import collapse_spans
from varve.plans import players
from varve.plans.players import FIRST_SEASON, LAST_SEASON
from varve.reports import players as reports
from varve.sources.raw import read_source
from varve.sources.workspace import materialize, new_scratch_path


def players_backfill(
    spark: SparkSession,
    source_dir: str,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
) -> DataFrame:
    """Backfill every season's snapshot of the cumulative player dimension in one run."""
    loader = create_players_loader(
        _read_seasons(spark, source_dir), new_scratch_path(spark), "backfill"
    )
    loader.backfill(first, last)
    return loader.table.read()


def players_season_load(
    spark: SparkSession, source_dir: str, season: int = 2021
) -> DataFrame:
    """Incrementally load one season, inserting new players and carrying inactive ones forward."""
    loader = create_players_loader(
        _read_seasons(spark, source_dir), new_scratch_path(spark)
    )
    loader.prepare(season)
    loader.load(season)
    return loader.table.read([season])


def players_scd_backfill(
    spark: SparkSession, source_dir: str, as_of: int = 2020
) -> DataFrame:
    """Build the SCD Type 2 history of scoring class only; inactive seasons extend an interval."""
    spans = players.state_spans(_read_seasons(spark, source_dir), as_of)
    return collapse_spans(spans, players.CLASS_HISTORY).withColumn(
        "current_season", F.lit(as_of)
    )


def players_scd_increment(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Merge one season's stored snapshot into the SCD history of scoring class and activity."""
    seasons = _read_seasons(spark, source_dir)
    target_dir = new_scratch_path(spark)
    snapshot_loader = create_players_loader(seasons, target_dir, "backfill")
    prior_history_loader = create_player_history_loader(
        players.state_spans(seasons, season - 1), target_dir
    )
    run_concurrently(
        spark,
        [
            partial(snapshot_loader.backfill, season, season),
            partial(prior_history_loader.prepare, season),
        ],
    )
    history_loader = snapshot_loader.history()
    history_loader.load(season)
    return history_loader.table.read([season])


def players_scd_catch_up(
    spark: SparkSession, source_dir: str, stored: int = 2018, last: int = LAST_SEASON
) -> DataFrame:
    """Merge each season after ``stored`` in order and return every version of the SCD history."""
    spans = materialize(players.state_spans(_read_seasons(spark, source_dir), last))
    loader = create_player_history_loader(spans, new_scratch_path(spark))
    loader.backfill(stored, stored)
    loader.catch_up(last)
    return loader.table.read()


def player_profile_scd_merge(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Merge one season into the profile SCD history, which covers only seasons played."""
    spans = players.build_profile_spans(_read_seasons(spark, source_dir))
    loader = create_profile_history_loader(spans, new_scratch_path(spark))
    loader.prepare(season)
    loader.load(season)
    return loader.table.read([season])


def players_method_reconciliation(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return the values that differ between the backfilled and incremental snapshots."""
    seasons = _read_seasons(spark, source_dir)
    return reports.diff_load_methods(
        players.build_backfilled_snapshot(seasons, season),
        players.build_incremental_snapshot(seasons, season),
    )


def player_history_unnest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode the latest snapshot's history arrays into one row per player and season."""
    return reports.explode_history(
        players.build_incremental_snapshot(_read_seasons(spark, source_dir))
    )


def player_career_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each player's first, best and latest season using only the latest snapshot."""
    return reports.summarize_career_progress(
        players.build_incremental_snapshot(_read_seasons(spark, source_dir))
    )


def player_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the players who join, continue, retire, return or stay retired in each season."""
    return reports.count_status_changes(
        players.build_recency_snapshots(_read_seasons(spark, source_dir))
    )


def player_points_forecast(
    spark: SparkSession, source_dir: str, season: int = 2021
) -> DataFrame:
    """Forecast next-season points and scoring class for players active in ``season``."""
    return forecast_points(_read_seasons(spark, source_dir), season)


def _read_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "player_seasons")
