"""Queries for host date lists, monthly activity arrays and derived traffic metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.periods import shift_period
from varve.jobs.datelists import hosts_load
from varve.jobs.host_activity import HostActivityLoader
from varve.models.rhythm import cluster_profiles, build_weekly_profiles
from varve.models.visitors import WEEK, forecast_visitors
from varve.operators.engagement import compute_growth_accounting
from varve.operators.overlap import compute_audience_overlap
from varve.operators.reduced import build_monthly_arrays
from varve.plans import traffic
from varve.plans.traffic import FIRST_DAY, HOST_ARRAYS, HOST_LISTS, LAST_DAY
from varve.reports import hosts as reports
from varve.sources.raw import read_source
from varve.sources.workspace import new_scratch_path

# Load dates across a month boundary: out of order, with one day repeated and one skipped.
ROLLOVER_DAYS = (
    date(2023, 1, 31),
    date(2023, 2, 2),
    date(2023, 1, 30),
    date(2023, 2, 2),
)


def hosts_cumulated_load(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill daily snapshots of active dates per host and user in one run."""
    loader = hosts_load(_hits(spark, source_dir), new_scratch_path(spark), since=first)
    loader.backfill(first, last)
    return loader.table.read()


def hosts_day_load(
    spark: SparkSession, source_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Incrementally load one day of host-user date lists, carrying inactive pairs forward."""
    loader = hosts_load(_hits(spark, source_dir), new_scratch_path(spark))
    loader.prepare(day)
    loader.load(day)
    return loader.table.read([day])


def hosts_late_repair(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Merge late-arriving hits into the stored snapshots and return the changed rows."""
    hits = _hits(spark, source_dir)
    loader = hosts_load(hits.filter(~traffic.is_late()), new_scratch_path(spark))
    loader.backfill(FIRST_DAY, last)
    return loader.repair(hits.filter(traffic.is_late()))


def host_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits and exact unique visitors per host and day."""
    daily_metrics = traffic.aggregate_host_daily(_hits(spark, source_dir))
    return daily_metrics.withColumnsRenamed(traffic.DAILY_METRIC_NAMES)


def host_activity_first_load(
    spark: SparkSession, source_dir: str, day: date = FIRST_DAY
) -> DataFrame:
    """Create the monthly array table and run its initial load, zero-padding earlier days."""
    loader = HostActivityLoader(_hits(spark, source_dir), new_scratch_path(spark))
    loader.load(day)
    return loader.table.read()


def host_activity_day_upsert(
    spark: SparkSession, source_dir: str, day: date = date(2023, 1, 10)
) -> DataFrame:
    """Upsert one day of host metrics into the stored monthly arrays."""
    loader = HostActivityLoader(_hits(spark, source_dir), new_scratch_path(spark))
    if day > FIRST_DAY:
        loader.backfill(FIRST_DAY, shift_period(day, -1))
    loader.load(day)
    return loader.table.read()


def host_activity_backfill(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Backfill the monthly arrays for all days through ``last`` in one run."""
    loader = HostActivityLoader(_hits(spark, source_dir), new_scratch_path(spark))
    loader.backfill(None, last)
    return loader.table.read()


def host_activity_month_rollover(
    spark: SparkSession,
    source_dir: str,
    stored: date = date(2023, 1, 29),
    days: Sequence[date] = ROLLOVER_DAYS,
) -> DataFrame:
    """Backfill the arrays through ``stored``, then upsert each of ``days`` in the given order."""
    loader = HostActivityLoader(_hits(spark, source_dir), new_scratch_path(spark))
    loader.backfill(FIRST_DAY, stored)
    for day in days:
        loader.load(day)
    return loader.table.read()


def host_activity_late_restatement(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Restate the stored arrays to include late-arriving hits and return the changed elements."""
    hits = _hits(spark, source_dir)
    target_dir = new_scratch_path(spark)
    HostActivityLoader(hits.filter(~traffic.is_late()), target_dir).backfill(
        first, last
    )
    return HostActivityLoader(hits, target_dir).restate(first, last)


def host_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each host's monthly arrays and add its monthly distinct visitor count."""
    hits = _hits(spark, source_dir)
    return reports.summarize_host_months(
        _build_host_arrays(hits), traffic.build_host_masks(hits)
    )


def network_daily_from_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the arrays element-wise across hosts, returning one row per calendar day."""
    return reports.aggregate_network_daily(_build_host_arrays(_hits(spark, source_dir)))


def host_visit_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distribution of users by number of active days, per host and month."""
    return reports.compute_visit_frequency(
        traffic.build_host_masks(_hits(spark, source_dir))
    )


def host_traffic_spikes(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2023, 1, 8),
    last: date = LAST_DAY,
) -> DataFrame:
    """Detect days on which a host's hits spike above its trailing seven-day baseline."""
    daily_metrics = traffic.aggregate_host_daily(
        _hits(spark, source_dir), shift_period(first, -WEEK), last
    )
    return reports.detect_traffic_spikes(daily_metrics, baseline_days=WEEK).filter(
        F.col("day") >= first
    )


def host_growth_accounting(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per host and day."""
    datelists = traffic.host_lists(_hits(spark, source_dir), FIRST_DAY, last)
    states = ("new", "retained", "resurrected", "churned", "stale")
    counts = compute_growth_accounting(datelists, HOST_LISTS, ["host"], last)
    return counts.withColumnsRenamed({state: f"{state}_users" for state in states})


def host_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise audience overlap between hosts, both overall and same-day."""
    masks = traffic.build_host_masks(_hits(spark, source_dir))
    overlap = compute_audience_overlap(masks, group="host", member="user_id")
    return overlap.withColumnsRenamed(
        {"shared": "shared_users", "same_day": "same_day_users"}
    )


def host_visitors_forecast(
    spark: SparkSession, source_dir: str, cutoff_date: date = date(2023, 2, 21)
) -> DataFrame:
    """Forecast each host's daily visitors for the week after ``cutoff_date``."""
    daily_metrics = traffic.aggregate_host_daily(
        _hits(spark, source_dir), FIRST_DAY, shift_period(cutoff_date, WEEK)
    )
    return forecast_visitors(daily_metrics, FIRST_DAY, cutoff_date)


def host_rhythm_clusters(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY, weeks: int = 8
) -> DataFrame:
    """Cluster hosts by day-of-week visitor distribution over the trailing ``weeks`` full weeks."""
    daily_metrics = traffic.aggregate_host_daily(
        _hits(spark, source_dir), shift_period(last, 1 - weeks * WEEK), last
    )
    return cluster_profiles(build_weekly_profiles(daily_metrics))


def _hits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "web_events")


def _build_host_arrays(hits: DataFrame) -> DataFrame:
    return build_monthly_arrays(traffic.aggregate_host_daily(hits), HOST_ARRAYS)
