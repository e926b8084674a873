"""Queries that keep the three activity tables in sync."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.periods import period_range, shift_period
from varve.jobs.base import run_concurrently
from varve.jobs.daily import load_activity_tables
from varve.jobs.datelists import hosts_load
from varve.jobs.host_activity import HostActivityLoader
from varve.jobs.nightly import ingest_batch
from varve.jobs.purge import purge_users, find_bot_users
from varve.plans.traffic import FIRST_DAY, LAST_DAY, is_late
from varve.reports.stored import (
    compute_activity_totals,
    reconcile_visitors,
    get_snapshot_versions,
)
from varve.sources.raw import read_source
from varve.sources.workspace import materialize, new_scratch_path


def activity_nightly_run(
    spark: SparkSession,
    source_dir: str,
    stored: date = date(2023, 2, 26),
    last: date = LAST_DAY,
) -> DataFrame:
    """Replay hits in nightly batches by arrival date and report table totals after each run.

    The initial load covers hits received through ``stored``. Each run adds one day through
    ``last``, and a final run ingests the remaining late arrivals. A snapshot's totals are
    recomputed only if it was rewritten.
    """
    hits, devices = _read_sources(spark, source_dir)
    target_dir = new_scratch_path(spark)
    received_date = F.col("received_at").cast("date")
    ingest_batch(hits.filter(received_date <= stored), devices, target_dir, stored)

    nightly_batches = [
        (received_date == day, day)
        for day in period_range(shift_period(stored, 1), last)
    ]
    reports, totals, previous_versions = [], None, {}
    for run_number, (batch_filter, day) in enumerate(
        [*nightly_batches, (received_date > last, last)], 1
    ):
        ingest_batch(hits.filter(batch_filter), devices, target_dir, day)
        versions = get_snapshot_versions(spark, target_dir, FIRST_DAY, day)
        unchanged_dates = [
            as_of
            for as_of in previous_versions
            if versions.get(as_of) == previous_versions[as_of]
        ]
        totals = materialize(
            compute_activity_totals(
                spark, target_dir, FIRST_DAY, day, totals, unchanged_dates
            )
        )
        reports.append(
            totals.select(F.lit(run_number).alias("run"), "*").drop("array_rows")
        )
        previous_versions = versions
    return reduce(DataFrame.unionByName, reports)


def activity_user_purge(
    spark: SparkSession, source_dir: str, last: date = LAST_DAY
) -> DataFrame:
    """Purge bot users from the tables and report the removed and remaining counts per day."""
    hits, devices = _read_sources(spark, source_dir)
    target_dir = new_scratch_path(spark)
    load_activity_tables(spark, source_dir, target_dir, last)
    metric_names = ("browser_rows", "host_rows", "hits")
    before = materialize(
        compute_activity_totals(spark, target_dir, FIRST_DAY, last).select(
            "day", *metric_names
        )
    )
    purge_users(find_bot_users(hits, devices), hits, devices, target_dir)
    after = compute_activity_totals(spark, target_dir, FIRST_DAY, last)

    comparison_columns = (
        column
        for name in metric_names
        for column in (
            after[name],
            (before[name] - after[name]).alias(f"{name}_removed"),
        )
    )
    return after.join(before, "day").select(
        "day", *comparison_columns, after.host_visitors, after.array_rows
    )


def activity_tables_reconciliation(
    spark: SparkSession,
    source_dir: str,
    last: date = LAST_DAY,
    skipped_days: Sequence[date] = (date(2023, 2, 1),),
) -> DataFrame:
    """Reconcile date lists built without late hits with arrays built without ``skipped_days``."""
    hits = read_source(spark, source_dir, "web_events")
    target_dir = new_scratch_path(spark)
    is_skipped = F.col("event_time").cast("date").isin(*skipped_days)
    datelist_loader = hosts_load(hits.filter(~is_late()), target_dir)
    array_loader = HostActivityLoader(hits.filter(~is_skipped), target_dir)
    run_concurrently(
        spark,
        (
            partial(loader.backfill, FIRST_DAY, last)
            for loader in (datelist_loader, array_loader)
        ),
    )
    return reconcile_visitors(
        datelist_loader.table, array_loader.table, FIRST_DAY, last
    )


def _read_sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "web_events"), read_source(
        spark, source_dir, "devices"
    )
