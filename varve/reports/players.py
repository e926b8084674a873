"""Career reports built from player snapshots, without rereading the season facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.plans.players import DESCRIPTIVE_COLUMNS


def explode_history(snapshot: DataFrame) -> DataFrame:
    """Explode each player's history to one row per season, with 1-based index and career length."""
    exploded = snapshot.select(
        "player_name",
        F.size("seasons").alias("career_length"),
        F.posexplode("seasons").alias("offset", "entry"),
    )
    career_index = (F.col("offset") + 1).alias("career_index")
    return exploded.select("player_name", career_index, "entry.*", "career_length")


def summarize_career_progress(snapshot: DataFrame) -> DataFrame:
    """Summarize each player's first, best and latest season. Ties for best go to the earliest."""
    first = F.get("seasons", 0)
    last = F.try_element_at("seasons", F.lit(-1))
    best_pts = F.array_max("seasons.pts")
    best = F.get("seasons", F.array_position("seasons.pts", best_pts).cast("int") - 1)
    return snapshot.filter(F.size("seasons") > 0).select(
        "player_name",
        F.size("seasons").alias("seasons_played"),
        first.season.alias("first_season"),
        last.season.alias("last_season"),
        first.pts.alias("first_pts"),
        last.pts.alias("last_pts"),
        best.season.alias("best_season"),
        F.try_divide(last.pts.cast("double"), first.pts.cast("double")).alias(
            "pts_ratio"
        ),
    )


def count_status_changes(snapshots: DataFrame) -> DataFrame:
    """Count players per season by status: new, continued, returned, retired or stayed retired."""
    season = F.col("current_season")
    years_inactive = F.col("years_since_last_active")
    played_before = F.col("played_before")
    status = (
        F.when(years_inactive > 1, "stayed_retired")
        .when(years_inactive == 1, "retired")
        .when(played_before.isNull(), "new")
        .when(played_before == season - 1, "continued")
        .otherwise("returned")
    )
    return (
        snapshots.filter(years_inactive.isNotNull())
        .groupBy(season.alias("season"), status.alias("status"))
        .agg(
            F.count("*").alias("players"),
            F.avg(years_inactive).alias("mean_years_since_last_active"),
        )
    )


def diff_load_methods(backfilled: DataFrame, stepwise: DataFrame) -> DataFrame:
    """Return the values that differ between a season's backfilled and stepwise snapshots.

    A player found only in the backfill produces a single row, for the ``player_name`` column.
    """

    def build_comparison(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"backfilled.{column}").alias("backfill_value"),
            F.col(f"stepwise.{column}").alias("stepwise_value"),
        )

    backfill_name = F.col("backfilled.player_name")
    stepwise_name = F.col("stepwise.player_name")
    comparisons = F.when(
        stepwise_name.isNull(), F.array(build_comparison("player_name"))
    ).otherwise(F.array(*map(build_comparison, DESCRIPTIVE_COLUMNS)))
    return (
        backfilled.alias("backfilled")
        .join(stepwise.alias("stepwise"), backfill_name == stepwise_name, "left")
        .select(backfill_name, F.inline(comparisons))
        .filter(~F.col("backfill_value").eqNullSafe(F.col("stepwise_value")))
    )
