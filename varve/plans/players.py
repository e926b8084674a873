"""Player model: a cumulative dimension of seasons played and its SCD2 histories.

Players are keyed by name only, so rows with a null name are ignored and different spellings are
treated as different players.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.tiers import TierScale
from varve.operators.cumulative import (
    Dimension,
    cumulate_at,
    cumulate_range,
    cumulate_spans,
)
from varve.operators.scd import SCD2Spec
from varve.operators.spans import END, START, as_spans, ordered_window

FIRST_SEASON = 1996
LAST_SEASON = 2022

# Points-per-game thresholds (exclusive) for the average, good and star tiers.
SCORING_SCALE = TierScale((10, 15, 20))

STAT_COLUMNS = ("gp", "pts", "reb", "ast")
PROFILE_COLUMNS = ("height", "college", "country")
DESCRIPTIVE_COLUMNS = (*PROFILE_COLUMNS, "draft_year", "draft_round", "draft_number")

DIMENSION = Dimension(
    keys=("player_name",),
    period="current_season",
    origin=FIRST_SEASON,
    history="seasons",
    descriptive=DESCRIPTIVE_COLUMNS,
    state=("scoring_class",),
    idle="years_since_last_active",
)

_INTERVAL_COLUMNS = ("start_season", "end_season")
CLASS_HISTORY = SCD2Spec(DIMENSION.keys, ("scoring_class",), *_INTERVAL_COLUMNS)
STATE_HISTORY = SCD2Spec(
    DIMENSION.keys, ("scoring_class", "is_active"), *_INTERVAL_COLUMNS
)
PROFILE_HISTORY = SCD2Spec(DIMENSION.keys, PROFILE_COLUMNS, *_INTERVAL_COLUMNS)


def dedupe_seasons(seasons: DataFrame) -> DataFrame:
    """Deduplicate to one row per player and season.

    Mid-season rows duplicate a season with fewer games, so stats come from the row with the most
    games. Each descriptive column takes its maximum value.
    """
    return (
        seasons.filter(F.col("player_name").isNotNull())
        .groupBy("player_name", "season")
        .agg(
            F.max(F.struct(*STAT_COLUMNS)).alias("figures"),
            *(F.max(name).alias(name) for name in DESCRIPTIVE_COLUMNS),
        )
        .select("player_name", "season", "figures.*", *DESCRIPTIVE_COLUMNS)
    )


def stepwise_activity(seasons: DataFrame) -> DataFrame:
    """Build activity rows for incremental loads, from ``FIRST_SEASON`` on and without lookahead."""
    return _build_activity(
        dedupe_seasons(seasons.filter(F.col("season") >= FIRST_SEASON))
    )


def backfill_activity(seasons: DataFrame) -> DataFrame:
    """Build activity rows for a backfill, using each player's full history.

    Descriptive columns take their maximum value over the whole career, and players who only
    played before ``FIRST_SEASON`` are included.
    """
    # Order by season so that the downstream cumulative windows can reuse the sort.
    career_window = ordered_window(DIMENSION.keys, "season").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_attributes = {
        name: F.max(name).over(career_window) for name in DESCRIPTIVE_COLUMNS
    }
    return _build_activity(dedupe_seasons(seasons).withColumns(max_attributes))


def snapshots(
    seasons: DataFrame, first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON
) -> DataFrame:
    """Build the backfilled snapshots for ``first_season`` through ``last_season``."""
    return cumulate_range(
        backfill_activity(seasons), DIMENSION, first_season, last_season
    )


def build_recency_snapshots(
    seasons: DataFrame, last_season: int = LAST_SEASON
) -> DataFrame:
    """Build snapshots of the years since each player was last active, without history arrays.

    ``played_before`` is the player's second most recent active season.
    """
    previous_season = F.lag(DIMENSION.period).over(
        ordered_window(DIMENSION.keys, DIMENSION.period)
    )
    recency_dimension = replace(
        DIMENSION, history=None, descriptive=(), state=("played_before",)
    )
    activity = stepwise_activity(seasons).withColumn("played_before", previous_season)
    return cumulate_range(activity, recency_dimension, FIRST_SEASON, last_season)


def build_backfilled_snapshot(
    seasons: DataFrame, season: int = LAST_SEASON
) -> DataFrame:
    """Build the backfilled snapshot for a single season."""
    return cumulate_at(backfill_activity(seasons), DIMENSION, season)


def build_incremental_snapshot(
    seasons: DataFrame, season: int = LAST_SEASON
) -> DataFrame:
    """Build the snapshot that incrementally loading each season through ``season`` would produce."""
    return cumulate_at(stepwise_activity(seasons), DIMENSION, season)


def state_spans(seasons: DataFrame, last_season: int = LAST_SEASON) -> DataFrame:
    """Build spans of the backfilled scoring class and active status through ``last_season``."""
    spans = cumulate_spans(
        _build_activity(dedupe_seasons(seasons)), DIMENSION, last_season
    )
    return spans.select(*DIMENSION.keys, *STATE_HISTORY.tracked, START, END)


def build_profile_spans(seasons: DataFrame) -> DataFrame:
    """Build one profile span per season played. Unlike snapshots, these can have gaps."""
    deduped = dedupe_seasons(seasons.filter(F.col("season").isNotNull()))
    return as_spans(deduped.select("player_name", "season", *PROFILE_COLUMNS), "season")


def _build_activity(season_stats: DataFrame) -> DataFrame:
    eligible_pts = F.when(F.col("season") >= FIRST_SEASON, F.col("pts"))
    return season_stats.select(
        "player_name",
        F.col("season").alias("current_season"),
        *DESCRIPTIVE_COLUMNS,
        F.array(F.struct("season", *STAT_COLUMNS)).alias("seasons"),
        SCORING_SCALE.classify(eligible_pts).alias("scoring_class"),
    )
