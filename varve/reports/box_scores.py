"""Team-level aggregations of box-score rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.scd import lookup_as_of
from varve.plans.box_scores import LINE_KEY, get_scored_lines
from varve.plans.players import CLASS_HISTORY


def compute_team_totals(box_scores: DataFrame) -> DataFrame:
    """Total rows and points per game and team, before and after deduplication, in one pass.

    ``won`` is null unless the game has exactly two teams.
    """
    game_window = Window.partitionBy("game_id")
    opponent_pts = F.sum("pts").over(game_window) - F.col("pts")
    return (
        box_scores.filter(F.col("team_id").isNotNull())
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("raw_lines"),
            F.sum("pts").alias("raw_pts"),
            F.max(F.struct("received_at", "pts")).pts.alias("pts"),
        )
        .groupBy("game_id", "team_id")
        .agg(
            F.sum("raw_lines").alias("raw_lines"),
            F.zeroifnull(F.sum("raw_pts")).alias("raw_pts"),
            F.count("*").alias("kept_lines"),
            F.zeroifnull(F.sum("pts")).alias("pts"),
        )
        .withColumn(
            "won",
            F.when(F.count("*").over(game_window) == 2, F.col("pts") > opponent_pts),
        )
    )


def sum_points_by_class(
    box_scores: DataFrame, games: DataFrame, history: DataFrame
) -> DataFrame:
    """Sum points by team, season and the player's scoring class as of that season.

    Rows are pre-aggregated per player before the point-in-time join to ``history``. Players with
    no matching history record get the class ``unknown``.
    """
    player_totals = (
        get_scored_lines(
            box_scores.filter(F.col("team_id").isNotNull()), games, also=["player_name"]
        )
        .groupBy("team_id", "season", "player_name")
        .agg(F.count("*").alias("line_count"), F.sum("pts").alias("pts"))
    )
    return (
        lookup_as_of(player_totals, history, CLASS_HISTORY, "season")
        .fillna("unknown", ["scoring_class"])
        .groupBy("team_id", "season", "scoring_class")
        .agg(F.sum("line_count").alias("line_count"), F.sum("pts").alias("pts"))
    )
