"""Daily job that loads the three activity tables through a run date."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.periods import month_start, period_range
from varve.jobs.base import ProgressCallback, log_progress, run_concurrently
from varve.jobs.warehouse import DAILY_TABLES, Warehouse
from varve.plans import tables, traffic
from varve.sources.table import Table


def load_activity_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    run_date: date,
    since: date = traffic.FIRST_DAY,
    landed: bool = False,
    on_loaded: ProgressCallback = log_progress,
) -> None:
    """Load each activity table's missing days through ``run_date``.

    An empty table is backfilled from ``since`` in a single run. Otherwise, days are loaded in
    order, one table at a time, and ``on_loaded`` is called after each load. Progress is tracked in
    the tables themselves, so repeating an interrupted call resumes where it stopped.
    """
    warehouse = Warehouse(spark, source_dir, target_dir, since, landed)
    loaders = [warehouse.load_of(name) for name in DAILY_TABLES]
    backfill_loaders = [loader for loader in loaders if not loader.finished()]
    run_concurrently(
        spark,
        (partial(loader.backfill, since, run_date) for loader in backfill_loaders),
    )

    pending = [(day, loader) for loader in loaders for day in loader.missing(run_date)]
    for day, loader in sorted(pending, key=lambda task: task[0]):
        loader.load(day)
        on_loaded(loader.table.spec.name, day)


def repair_activity_tables(
    warehouse: Warehouse, first: date, last: date
) -> dict[str, DataFrame]:
    """Merge late-arriving hits dated ``first`` through ``last`` into the activity tables.

    All hits in the range are compared with the stored data, so the result does not depend on when
    the original loads ran. Returns the changes for each table.
    """
    hits = warehouse.hits.filter(F.col("event_time").cast("date").between(first, last))
    browser_loader, host_loader, array_loader = map(warehouse.load_of, DAILY_TABLES)
    changes = (
        browser_loader.repair(hits),
        host_loader.repair(hits),
        array_loader.restate(first, last),
    )
    return dict(zip(DAILY_TABLES, changes))


def build_activity_report(
    spark: SparkSession, target_dir: str, first: date, last: date
) -> DataFrame:
    """Count the active and known keys per day in each activity table."""
    days = period_range(first, last)
    keys_by_table = {
        spec.name: _daily_keys_from_date_lists(
            Table(spark, target_dir, spec).read(days), layout.dates
        )
        for spec, layout in [
            (tables.USER_DEVICES_CUMULATED, traffic.BROWSER_LISTS),
            (tables.HOSTS_CUMULATED, traffic.HOST_LISTS),
        ]
    }
    monthly_table = Table(spark, target_dir, tables.HOST_ACTIVITY_REDUCED)
    keys_by_table[monthly_table.spec.name] = _daily_keys_from_monthly_arrays(
        monthly_table.read_existing(map(month_start, days))
    )

    # Union with a date spine so that days with no keys still appear in the report.
    date_spine = spark.range(1).select(F.explode(F.lit(days)).alias("day"))
    table_dfs = (
        df.unionByName(date_spine, allowMissingColumns=True).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in keys_by_table.items()
    )
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .filter(F.col("day").between(first, last))
        .groupBy("table_name", "day")
        .agg(
            F.count_if("is_active").alias("active_keys"),
            F.count("is_active").alias("known_keys"),
        )
    )


def _daily_keys_from_date_lists(snapshots: DataFrame, dates_col: str) -> DataFrame:
    """Return an activity flag per known key and day from date-list snapshots."""
    is_active = F.array_contains(dates_col, F.col("date"))
    return snapshots.select(F.col("date").alias("day"), is_active.alias("is_active"))


def _daily_keys_from_monthly_arrays(monthly_df: DataFrame) -> DataFrame:
    """Explode monthly arrays to one row per host and day, from its first hit of the month."""
    active_days = F.transform("hit_array", lambda hit_count: hit_count > 0)
    return (
        monthly_df.select("month", active_days.alias("active_days"))
        .withColumn("first_slot", F.array_position("active_days", True) - 1)
        .select("*", F.posexplode("active_days").alias("slot", "is_active"))
        .filter(F.col("slot") >= F.col("first_slot"))
        .select(F.date_add("month", "slot").alias("day"), "is_active")
    )
