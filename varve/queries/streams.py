"""Streaming queries that process all available source files and then terminate."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from varve.plans import tables
from varve.plans.actors import LAST_YEAR
from varve.sources.ledger import Ledger
from varve.sources.raw import read_source, stream_source
from varve.sources.workspace import new_scratch_path
from varve.streaming import traffic
from varve.streaming.actors import start_actor_states
from varve.streaming.box_scores import start_first_lines

ONE_DAY = timedelta(days=1)


def stream_host_daily_metrics(
    spark: SparkSession, source_dir: str, lateness: timedelta = ONE_DAY
) -> DataFrame:
    """Count daily hits and visitors per host, quarantining hits outside the ``lateness`` bound."""
    hits = stream_source(spark, source_dir, "web_events")
    target_dir = new_scratch_path(spark)
    traffic.start_host_metrics(hits, target_dir, lateness).awaitTermination()
    return Ledger(spark, target_dir, tables.HOST_DAILY_METRICS).read()


def stream_host_closed_days(
    spark: SparkSession, source_dir: str, lateness: timedelta = ONE_DAY
) -> DataFrame:
    """Emit each host's daily metrics once, when no more hits can arrive within ``lateness``."""
    hits = stream_source(spark, source_dir, "web_events")
    target_dir = new_scratch_path(spark)
    traffic.start_closed_days(hits, target_dir, lateness).awaitTermination()
    return Ledger(spark, target_dir, tables.HOST_CLOSED_DAYS).read()


def stream_user_devices_datelist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain a date list per user and browser, using devices as a static lookup table."""
    hits = stream_source(spark, source_dir, "web_events")
    target_dir = new_scratch_path(spark)
    devices = read_source(spark, source_dir, "devices")
    traffic.start_browser_lists(hits, devices, target_dir).awaitTermination()
    return Ledger(spark, target_dir, tables.USER_DEVICES_CURRENT).read()


def stream_host_activity_reduced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the monthly arrays, restating earlier days when hits arrive late."""
    hits = stream_source(spark, source_dir, "web_events")
    target_dir = new_scratch_path(spark)
    traffic.start_host_arrays(hits, target_dir).awaitTermination()
    return Ledger(spark, target_dir, tables.HOST_ACTIVITY_STREAMED).read()


def stream_host_user_masks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain a 32-bit activity mask per host, user and month."""
    hits = stream_source(spark, source_dir, "web_events")
    target_dir = new_scratch_path(spark)
    traffic.start_host_masks(hits, target_dir).awaitTermination()
    return Ledger(spark, target_dir, tables.HOST_USER_MASKS).read()


def stream_game_details_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate box-score rows by game, team and player, emitting each key exactly once."""
    box_scores = stream_source(spark, source_dir, "game_details")
    target_dir = new_scratch_path(spark)
    start_first_lines(box_scores, target_dir).awaitTermination()
    return (
        Ledger(spark, target_dir, tables.GAME_DETAILS_FIRST).read().drop("received_at")
    )


def stream_actors_scd(
    spark: SparkSession, source_dir: str, as_of: int = LAST_YEAR
) -> DataFrame:
    """Maintain the SCD history of actor quality class and activity from out-of-order credits."""
    credits = stream_source(spark, source_dir, "actor_films")
    target_dir = new_scratch_path(spark)
    start_actor_states(credits, target_dir, as_of).awaitTermination()
    return Ledger(spark, target_dir, tables.ACTOR_STATES).read()
