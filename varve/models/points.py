"""Forecast next season's points per game by linear regression on the current season's stats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.keys import all_not_null
from varve.operators.regression import fit_least_squares
from varve.operators.spans import ordered_window
from varve.plans.players import (
    STAT_COLUMNS,
    FIRST_SEASON,
    SCORING_SCALE,
    dedupe_seasons,
)


def forecast_points(seasons: DataFrame, season: int) -> DataFrame:
    """Predict next season's points for each player with complete stats in ``season``.

    The model is trained on earlier seasons only. Predictions are null if the fit has no unique
    solution. ``actual_pts`` is the observed value, where available.
    """
    fit = fit_least_squares(
        _build_examples(seasons, FIRST_SEASON, season - 1), STAT_COLUMNS, "actual_pts"
    )
    predicted = fit.predict() if fit.is_unique else F.lit(None).cast("double")
    return _build_examples(seasons, season, season).select(
        "player_name",
        predicted.alias("predicted_pts"),
        SCORING_SCALE.classify(predicted).alias("predicted_class"),
        "actual_pts",
    )


def _build_examples(seasons: DataFrame, start: int, end: int) -> DataFrame:
    """Label complete rows in seasons ``start`` through ``end`` with the next season's points."""
    season = F.col("season")
    window = ordered_window(["player_name"], "season")
    next_pts = F.when(
        F.lead(season).over(window) == season + 1, F.lead("pts").over(window)
    )
    deduped = dedupe_seasons(seasons.filter(season.between(start, end + 1)))
    return deduped.withColumn("actual_pts", next_pts).filter(
        (season <= end) & all_not_null(STAT_COLUMNS)
    )
