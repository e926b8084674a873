"""Nightly job that ingests a batch of hits with any event dates into the three activity tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from varve.errors import MethodConflictError
from varve.functions.periods import is_in_periods
from varve.jobs.base import ProgressCallback, log_progress, run_concurrently
from varve.jobs.datelists import DateListLoader, hosts_load, create_user_devices_loader
from varve.jobs.host_activity import HostActivityLoader
from varve.jobs.purge import exclude_purged_users
from varve.plans import tables, traffic
from varve.sources.table import Table, table_exists


def ingest_batch(
    batch: DataFrame,
    devices: DataFrame,
    target_dir: str,
    last: date,
    since: date = traffic.FIRST_DAY,
    on_loaded: ProgressCallback = log_progress,
) -> None:
    """Update the tables through ``last`` to match a full reload of all batches received so far.

    The batch is staged first, and its late-arriving hits are applied to days already loaded. New
    days are then loaded from all staged hits, so early arrivals are counted when their day is
    loaded. The first batch is backfilled and must contain all hits from ``since`` onward.

    Batches are identified by a content checksum. Re-ingesting a batch is idempotent and resumes
    an interrupted run.
    """
    spark = batch.sparkSession
    is_first_batch = not table_exists(spark, target_dir, tables.WEB_EVENTS_DELIVERED)
    if is_first_batch and HostActivityLoader(batch, target_dir).finished():
        raise MethodConflictError(
            f"the tables in {target_dir} were not loaded from deliveries"
        )
    staging = Table(spark, target_dir, tables.WEB_EVENTS_DELIVERED)
    new_hits = exclude_purged_users(
        staging.read([_stage_batch(batch, staging)]), target_dir
    )
    hits = exclude_purged_users(staging.read(), target_dir)

    def update_date_lists(loader: DateListLoader) -> None:
        if loader.finished():
            loader.repair(new_hits)
        loader.catch_up(last, on_loaded)

    def update_host_activity() -> None:
        loader = HostActivityLoader(hits, target_dir)
        if loaded_days := loader.finished():
            _recompute_late_counts(
                hits, new_hits.filter(is_in_periods("day", loaded_days)), target_dir
            )
        else:
            loader.backfill(since, last)
        loader.catch_up(last, on_loaded)

    loaders = create_user_devices_loader(hits, devices, target_dir, since), hosts_load(
        hits, target_dir, since
    )
    run_concurrently(
        spark,
        [
            *(partial(update_date_lists, loader) for loader in loaders),
            update_host_activity,
        ],
    )


def _stage_batch(batch: DataFrame, staging: Table) -> int:
    """Stage a batch, sorted by day and keyed by a checksum of its rows. Return the checksum."""
    rows = batch.withColumn("day", F.col("event_time").cast("date"))
    columns = staging.schema.names[:-1]
    hash_sum = F.sum(
        F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)")
    )
    # Compute the checksum during the write so that the batch is scanned only once.
    observation = Observation()
    rows = rows.sortWithinPartitions("day").observe(
        observation, hash_sum.alias("total")
    )
    return staging.add(rows, lambda: int(observation.get["total"] or 0) % (1 << 62))


def _recompute_late_counts(
    hits: DataFrame, late_hits: DataFrame, target_dir: str
) -> None:
    """Recompute counts for only the (host, day) pairs present in ``late_hits``."""
    days = sorted(day for (day,) in late_hits.select("day").distinct().collect())
    if days:
        affected_keys = late_hits.select("host", "day").distinct()
        affected_hits = hits.filter(is_in_periods("day", days)).join(
            affected_keys, ["host", "day"], "left_semi"
        )
        HostActivityLoader(affected_hits, target_dir).restate(days[0], days[-1])
