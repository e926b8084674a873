"""Queries for the actor dimension, its SCD Type 2 histories, and career and cast reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.periods import start_of_day
from varve.jobs.base import run_concurrently
from varve.jobs.dimensions import actors_load
from varve.jobs.histories import ActorStates, create_actor_history_loader
from varve.models.projection import project_states
from varve.plans import actors
from varve.plans.actors import FIRST_YEAR, LAST_YEAR
from varve.reports import actors as reports
from varve.sources.raw import read_source
from varve.sources.workspace import new_scratch_path


def actor_year_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect each actor's films per year, with their mean rating rounded to two decimal places."""
    rollup = actors.rollup_by_year(_read_credits(spark, source_dir))
    return rollup.select("actorid", "year", "actor", "films", "avg_rating")


def actors_cumulative_load(
    spark: SparkSession, source_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Backfill all yearly snapshots of the cumulative actor dimension in one run."""
    loader = actors_load(
        _read_credits(spark, source_dir), new_scratch_path(spark), since=first
    )
    loader.backfill(first, last)
    return loader.table.read()


def actors_year_load(
    spark: SparkSession, source_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Incrementally load one year of the dimension, appending its films to each actor's history."""
    loader = actors_load(_read_credits(spark, source_dir), new_scratch_path(spark))
    loader.prepare(year)
    loader.load(year)
    return loader.table.read([year])


def actors_late_repair(
    spark: SparkSession, source_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Repair stored snapshots that are missing credits received after the film's release year."""
    credits = _read_credits(spark, source_dir)
    target_dir = new_scratch_path(spark)
    is_late = F.year("received_at") > F.col("year")
    actors_load(credits.filter(~is_late), target_dir).backfill(first, last)
    loader = actors_load(credits, target_dir)
    loader.repair(credits.filter(is_late))
    return loader.table.read()


def actors_scd_backfill(
    spark: SparkSession, source_dir: str, as_of: int = 2020
) -> DataFrame:
    """Backfill the SCD Type 2 history of class, activity and name from film credits."""
    spans = actors.build_state_spans(_read_credits(spark, source_dir), as_of)
    loader = create_actor_history_loader(spans, new_scratch_path(spark))
    loader.backfill(as_of, as_of)
    return loader.table.read()


def actors_scd_increment(
    spark: SparkSession, source_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Merge one year's stored snapshot into the SCD Type 2 history.

    A name change alone does not open a new interval.
    """
    credits = _read_credits(spark, source_dir)
    target_dir = new_scratch_path(spark)
    snapshot_loader = actors_load(credits, target_dir)
    prior_history_loader = create_actor_history_loader(
        actors.build_state_spans(credits, year - 1), target_dir
    )
    run_concurrently(
        spark,
        [
            partial(snapshot_loader.backfill, year, year),
            partial(prior_history_loader.prepare, year),
        ],
    )
    history_loader = snapshot_loader.history()
    history_loader.load(year)
    return history_loader.table.read([year])


def actors_scd_restatement(
    spark: SparkSession, source_dir: str, as_of: int = 2020
) -> DataFrame:
    """Restate the history with credits received after ``as_of`` and return the changes."""
    credits = _read_credits(spark, source_dir)
    is_late = F.col("received_at") >= start_of_day(date(as_of + 1, 1, 1))
    states = ActorStates(spark, new_scratch_path(spark), as_of)
    states.build(credits.filter(~is_late))
    return states.restate(credits, credits.filter(is_late))


def actor_class_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count year-over-year class transitions for active actors."""
    active_years = actors.build_yearly_activity(
        _read_credits(spark, source_dir)
    ).filter(F.col("year") <= LAST_YEAR)
    return reports.count_class_transitions(active_years)


def actor_class_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the actor count and mean time in state for each year and state."""
    return reports.compute_class_headcount(_history(_read_credits(spark, source_dir)))


def actor_class_projection(
    spark: SparkSession, source_dir: str, horizon_years: int = 10
) -> DataFrame:
    """Project the distribution of class and activity using historical transition rates."""
    return project_states(
        _history(_read_credits(spark, source_dir)), LAST_YEAR, horizon_years
    )


def actor_longest_star_runs(
    spark: SparkSession, source_dir: str, count: int = 100
) -> DataFrame:
    """Rank the longest streaks of consecutive years in which an actor was active and a star."""
    return reports.get_longest_star_runs(
        _history(_read_credits(spark, source_dir)), LAST_YEAR, count
    )


def actor_best_films(spark: SparkSession, source_dir: str, count: int = 3) -> DataFrame:
    """Return each actor's top-rated films from the latest snapshot's ``films`` array."""
    return reports.get_top_rated_films(
        actors.build_snapshot(_read_credits(spark, source_dir)), count
    )


def film_cast_class_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each film's cast members by their class as of the year before release."""
    credits = _read_credits(spark, source_dir).filter(
        F.col("year").between(FIRST_YEAR, LAST_YEAR)
    )
    return reports.count_cast_by_class(credits, _history(credits))


def _read_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "actor_films")


def _history(credits: DataFrame) -> DataFrame:
    return actors.build_state_history(actors.build_yearly_activity(credits))
