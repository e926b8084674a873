"""Box score model: one stat line per game, team and player, and the tables derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.keys import all_not_null
from varve.operators.cumulative import Dimension, cumulate_range
from varve.operators.dedupe import dedupe
from varve.operators.scd import SCD2Spec, collapse_spans
from varve.operators.spans import as_spans, ordered_window
from varve.plans.players import LAST_SEASON, SCORING_SCALE

LINE_KEY = ("game_id", "team_id", "player_id")
ADDITIVE_STATS = tuple(
    "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus".split()
)

# Matches whole minutes or minutes:seconds.
_TIME_PLAYED_PATTERN = r"^(\d{1,4})(?::(\d{1,2}))?$"

CAREER_DIMENSION = Dimension(
    keys=("player_id",),
    period="current_season",
    state=("games_played", "pts_per_game", "scoring_class"),
    totals=("career_games", "career_pts"),
    idle="years_since_last_active",
)
TEAM_HISTORY = SCD2Spec(("player_id",), ("team_id",), "start_date", "end_date")


def get_latest_lines(
    lines: DataFrame, tiebreak_cols: Sequence[str] = ("pts", "reb", "ast")
) -> DataFrame:
    """Deduplicate to the latest line received per key, since later lines are corrections.

    Ties on ``received_at`` are broken by ``tiebreak_cols`` and then by all remaining columns, in
    descending order, so the result is deterministic regardless of input order.
    """
    order_cols = ["received_at", *tiebreak_cols]
    order_cols += [
        name for name in lines.columns if name not in (*LINE_KEY, *order_cols)
    ]
    return dedupe(lines, LINE_KEY, [F.desc_nulls_last(name) for name in order_cols])


def build_player_game_facts(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Build a fact table from the latest lines, with game dates, flags and seconds played.

    Names and ratios are omitted because they can be looked up or derived. Lines with no match in
    ``games`` are kept with a null date.
    """
    minutes, seconds = (
        F.regexp_extract("min", _TIME_PLAYED_PATTERN, group) for group in (1, 2)
    )
    latest = get_latest_lines(lines).join(games, "game_id", "left")
    return latest.select(
        *LINE_KEY,
        "game_date",
        "season",
        F.col("start_position").isNotNull().alias("started"),
        F.col("comment").isNotNull().alias("sat_out"),
        (minutes.try_cast("int") * 60 + F.zeroifnull(seconds.try_cast("int"))).alias(
            "seconds"
        ),
        *ADDITIVE_STATS,
    )


def get_scored_lines(
    lines: DataFrame, games: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the latest lines that have non-null ``pts`` and a known ``season``.

    ``also`` lists extra columns to keep besides those two, the key and ``received_at``.
    """
    stat_cols = ["pts", *also]
    latest = get_latest_lines(
        lines.select(*LINE_KEY, "received_at", *stat_cols), stat_cols
    )
    seasons = games.select("game_id", "season").filter(F.col("season").isNotNull())
    return latest.filter(F.col("pts").isNotNull()).join(seasons, "game_id")


def build_careers(
    lines: DataFrame, games: DataFrame, last_season: int = LAST_SEASON
) -> DataFrame:
    """Build a cumulative player dimension of season and career totals through ``last_season``."""
    activity = (
        get_scored_lines(lines.filter(F.col("player_id").isNotNull()), games)
        .groupBy("player_id", F.col("season").alias("current_season"))
        .agg(F.count("*").alias("games_played"), F.sum("pts").alias("career_pts"))
        .withColumn("career_games", F.col("games_played"))
        .withColumn("pts_per_game", F.col("career_pts") / F.col("games_played"))
        .withColumn("scoring_class", SCORING_SCALE.classify(F.col("pts_per_game")))
    )
    is_active = F.col("is_active")
    return cumulate_range(activity, CAREER_DIMENSION, None, last_season).select(
        "player_id",
        "current_season",
        F.when(is_active, F.col("games_played")).otherwise(0).alias("games_played"),
        F.when(is_active, F.col("pts_per_game")).alias("pts_per_game"),
        *CAREER_DIMENSION.totals,
        "scoring_class",
        CAREER_DIMENSION.idle,
        is_active,
    )


def build_team_history(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Build the SCD2 history of each player's team stints, from first to last game date.

    A player listed for several teams on one day is assigned the lowest ``team_id``. Gaps between
    games do not end a stint.
    """
    min_team_id = F.min("team_id").alias("team_id")
    game_days = (
        lines.filter(all_not_null(LINE_KEY))
        .groupBy("game_id", "player_id")
        .agg(min_team_id)
        .join(games.filter(F.col("game_date").isNotNull()), "game_id")
        .groupBy("player_id", "game_date")
        .agg(min_team_id)
    )
    stints = collapse_spans(
        as_spans(game_days, "game_date"),
        TEAM_HISTORY,
        bridge_gaps=True,
        measures={"game_days": F.count("*").cast("int")},
    )
    next_start = F.lead("start_date").over(
        ordered_window(TEAM_HISTORY.keys, "start_date")
    )
    return stints.withColumn("is_current", next_start.isNull())
