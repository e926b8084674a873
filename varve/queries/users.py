"""Queries for user date lists, activity bitmasks and derived engagement metrics."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.periods import month_end
from varve.jobs.datelists import create_user_devices_loader
from varve.models.returns import predict_return_probability
from varve.operators import datelist, engagement
from varve.operators.components import find_connected_components
from varve.plans import traffic
from varve.plans.traffic import BROWSER_LISTS, FIRST_DAY, LAST_DAY, USER_LISTS
from varve.reports.users import compute_monthly_engagement
from varve.sources.raw import read_source
from varve.sources.workspace import new_scratch_path

END_OF_JANUARY = month_end(FIRST_DAY)
SUNDAYS = tuple(date(2023, 1, 1) + timedelta(weeks=week) for week in range(9))


def user_browser_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join hits to their device's browser type and count them per user, browser and day."""
    return traffic.count_daily_browser_hits(*_read_sources(spark, source_dir))


def user_devices_datelist_load(
    spark: SparkSession,
    source_dir: str,
    first: date = FIRST_DAY,
    last: date = END_OF_JANUARY,
) -> DataFrame:
    """Backfill daily snapshots of active dates per user and browser in one run."""
    loader = create_user_devices_loader(
        *_read_sources(spark, source_dir), new_scratch_path(spark), since=first
    )
    loader.backfill(first, last)
    return loader.table.read()


def user_devices_day_load(
    spark: SparkSession, source_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Incrementally load one day of user-browser date lists, carrying inactive pairs forward."""
    loader = create_user_devices_loader(
        *_read_sources(spark, source_dir), new_scratch_path(spark)
    )
    loader.prepare(day)
    loader.load(day)
    return loader.table.read([day])


def user_devices_late_repair(
    spark: SparkSession, source_dir: str, last: date = END_OF_JANUARY
) -> DataFrame:
    """Merge late-arriving hits into the stored snapshots and return the changed rows."""
    hits, devices = _read_sources(spark, source_dir)
    loader = create_user_devices_loader(
        hits.filter(~traffic.is_late()), devices, new_scratch_path(spark)
    )
    loader.backfill(FIRST_DAY, last)
    return loader.repair(hits.filter(traffic.is_late()))


def user_devices_datelist_int(
    spark: SparkSession, source_dir: str, month: date = FIRST_DAY
) -> DataFrame:
    """Encode one month of each date list as a 32-bit mask, in integer and binary string form."""
    snapshot = _build_snapshot(spark, source_dir, month_end(month))
    return datelist.datelist_int(snapshot, BROWSER_LISTS, month).orderBy(
        *BROWSER_LISTS.keys
    )


def user_datelist_map(
    spark: SparkSession, source_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Reshape a snapshot to one row per user, with a map from browser to active days."""
    return datelist.datelist_map(
        _build_snapshot(spark, source_dir, day), BROWSER_LISTS, "browser_type"
    )


def user_devices_snapshot_rewind(
    spark: SparkSession, source_dir: str, dates: Sequence[date] = SUNDAYS
) -> DataFrame:
    """Reconstruct historical snapshots from the latest one, avoiding the need to retain them."""
    return datelist.rewind_snapshot(
        _build_snapshot(spark, source_dir, LAST_DAY), BROWSER_LISTS, dates
    )


def user_activity_streaks(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Build the SCD Type 2 history of active and inactive streaks per user and browser."""
    return datelist.build_activity_runs(
        _build_snapshot(spark, source_dir, last), BROWSER_LISTS, last
    )


def user_month_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge browser bitmasks per user and month to derive active days, streaks and weekend days."""
    return compute_monthly_engagement(
        traffic.build_browser_masks(*_read_sources(spark, source_dir))
    )


def browser_active_users_rolling(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts per browser and day."""
    snapshot = _build_snapshot(spark, source_dir, last)
    counts = engagement.count_rolling_active_members(
        snapshot, BROWSER_LISTS, ["browser_type"], [1, 7, 30], last
    )
    return counts.withColumnRenamed("known", "known_users")


def user_cohort_retention(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first active date."""
    datelists = traffic.build_user_datelists(
        read_source(spark, source_dir, "web_events"), FIRST_DAY, last
    )
    return (
        engagement.compute_cohort_retention(datelists, USER_LISTS, last)
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
        .withColumnRenamed("active", "active_users")
    )


def user_device_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of users linked by shared devices, such as households."""
    components = find_connected_components(
        read_source(spark, source_dir, "web_events"), "user_id", "device_id"
    )
    return components.select(
        F.col("user_id").cast("string"),
        F.col("group").cast("string").alias("group_id"),
        F.col("group_members").alias("group_users"),
        F.col("group_shared").alias("group_devices"),
    )


def user_return_model(
    spark: SparkSession,
    source_dir: str,
    training_date: date = END_OF_JANUARY,
    scoring_date: date = date(2023, 2, 14),
) -> DataFrame:
    """Predict the probability that each recently active user returns within two weeks."""
    return predict_return_probability(
        read_source(spark, source_dir, "web_events"), training_date, scoring_date
    )


def _read_sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "web_events"), read_source(
        spark, source_dir, "devices"
    )


def _build_snapshot(spark: SparkSession, source_dir: str, day: date) -> DataFrame:
    datelists = traffic.build_browser_datelists(
        *_read_sources(spark, source_dir), FIRST_DAY, day
    )
    as_of = F.lit(day).alias(BROWSER_LISTS.as_of)
    return datelists.select(*BROWSER_LISTS.keys, as_of, BROWSER_LISTS.dates)
