"""Approximate metrics computed from bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.keys import all_not_null
from varve.jobs.host_activity import write_visitor_sketches
from varve.operators import sketches
from varve.operators.reduced import build_monthly_arrays
from varve.plans import actors, players, traffic
from varve.plans.traffic import FIRST_DAY, HOST_ARRAYS, LAST_DAY
from varve.sources.raw import read_source
from varve.sources.workspace import new_scratch_path

PERCENTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9}


def host_activity_reduced_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build monthly arrays of exact hits and estimated visitors without shuffling user IDs."""
    daily_sketches = traffic.build_host_sketches(
        read_source(spark, source_dir, "web_events")
    )
    return build_monthly_arrays(
        sketches.estimate_daily_visitors(daily_sketches), HOST_ARRAYS
    )


def host_visitors_rollup_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write daily visitor sketches per host and roll them up into weekly and monthly estimates."""
    table = write_visitor_sketches(
        read_source(spark, source_dir, "web_events"), new_scratch_path(spark)
    )
    return sketches.estimate_period_visitors(table.read(), ["host"], ["week", "month"])


def host_rolling_visitors_approx(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Estimate rolling 7-day and 30-day unique visitors per host and day."""
    daily_sketches = traffic.build_host_sketches(
        read_source(spark, source_dir, "web_events"), FIRST_DAY, last
    )
    return sketches.estimate_rolling_visitors(daily_sketches, ["host"], [7, 30], last)


def dominant_traffic_approx(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: users, devices and hosts with enough hits to skew the traffic tables."""
    hits = read_source(spark, source_dir, "web_events")
    return sketches.find_heavy_hitters(
        hits, ["user_id", "device_id", "host"], min_share
    )


def class_bounds_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate per-period percentiles of the class metrics to validate the fixed class thresholds.

    Each percentile is an observed value from the period, with a rank error of at most 0.1%.
    """
    season_stats = players.dedupe_seasons(
        read_source(spark, source_dir, "player_seasons")
    )
    ratings = actors.rollup_by_year(read_source(spark, source_dir, "actor_films"))
    metrics = (
        season_stats.select(F.lit("players"), "season", F.col("pts").cast("double"))
        .union(ratings.select(F.lit("actors"), "year", "avg_rating"))
        .toDF("dimension", "period", "metric")
    )
    estimates = F.percentile_approx("metric", list(PERCENTILES.values()), accuracy=1000)
    return (
        metrics.filter(all_not_null(["period", "metric"]))
        .groupBy("dimension", "period")
        .agg(
            F.count("*").alias("entities"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
