"""Deduplicated box scores, and the dimensions and totals built from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.keys import null_safe_join_condition
from varve.functions.periods import start_of_day
from varve.jobs.box_scores import upsert_box_scores, plan_upsert_actions
from varve.operators.scd import collapse_spans
from varve.plans import box_scores, players
from varve.plans.box_scores import LINE_KEY
from varve.reports import box_scores as reports
from varve.sources.raw import read_source
from varve.sources.workspace import new_scratch_path


def game_details_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate box scores, keeping the most recently received row per game, team and player."""
    return box_scores.get_latest_lines(_read_game_details(spark, source_dir)).drop(
        "received_at"
    )


def player_game_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a fact table with game dates and additive measures from deduplicated box scores."""
    return box_scores.build_player_game_facts(
        _read_game_details(spark, source_dir), _read_games(spark, source_dir)
    )


def game_details_upsert(
    spark: SparkSession, source_dir: str, cut_off: date = date(2023, 1, 1)
) -> DataFrame:
    """Upsert rows received on or after ``cut_off`` into a table of the rows received before it.

    The ``action`` column indicates whether each key was inserted, updated or kept.
    """
    game_details = _read_game_details(spark, source_dir)
    target_dir = new_scratch_path(spark)
    is_new = F.col("received_at") >= start_of_day(cut_off)
    table = upsert_box_scores(game_details.filter(~is_new), target_dir)
    actions = plan_upsert_actions(game_details.filter(is_new), table)
    upsert_box_scores(game_details.filter(is_new), target_dir)
    merged = table.read().select(*LINE_KEY, "pts", "reb", "ast", "received_at")
    return (
        merged.alias("line")
        .join(
            actions.alias("delivered"),
            null_safe_join_condition("line", "delivered", LINE_KEY),
            "left",
        )
        .select("line.*", F.coalesce("action", F.lit("kept")).alias("action"))
    )


def game_team_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each team's points per game, before and after deduplication."""
    return reports.compute_team_totals(_read_game_details(spark, source_dir))


def box_scores_to_player_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cumulative player dimension with career totals from raw box scores."""
    return box_scores.build_careers(
        _read_game_details(spark, source_dir), _read_games(spark, source_dir)
    )


def player_team_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each player's team from box scores and game dates."""
    return box_scores.build_team_history(
        _read_game_details(spark, source_dir), _read_games(spark, source_dir)
    )


def team_points_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each team's season points by its players' scoring class as of that season."""
    spans = players.state_spans(read_source(spark, source_dir, "player_seasons"))
    history = collapse_spans(spans, players.CLASS_HISTORY)
    return reports.sum_points_by_class(
        _read_game_details(spark, source_dir), _read_games(spark, source_dir), history
    )


def _read_game_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "game_details")


def _read_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "games")
