"""Purge users from the three activity tables, e.g. for bot removal or deletion requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.jobs.base import run_concurrently
from varve.jobs.datelists import hosts_load, create_user_devices_loader
from varve.jobs.host_activity import HostActivityLoader
from varve.plans import tables, traffic
from varve.sources.ledger import Ledger
from varve.sources.table import Table, table_exists
from varve.sources.workspace import Scratch


def purge_users(
    users: DataFrame, hits: DataFrame, devices: DataFrame, target_dir: str
) -> None:
    """Remove all activity for the ``user_id`` values in ``users`` from the activity tables.

    The monthly arrays have no user-level detail, so the hosts these users visited are recomputed.
    The source is the staged batches if the tables were built from them, and ``hits`` otherwise.

    ``users`` may be any size. The IDs are recorded in ``purged_users`` so that later loads and
    repairs cannot reintroduce them. Rerunning is idempotent and resumes an interrupted purge. Raw
    and staged hits are not modified.
    """
    spark = hits.sparkSession
    if table_exists(spark, target_dir, tables.WEB_EVENTS_DELIVERED):
        hits = Table(spark, target_dir, tables.WEB_EVENTS_DELIVERED).read()
    with Scratch(spark) as scratch:
        user_ids = users.select(F.col("user_id").cast(hits.schema["user_id"].dataType))
        user_ids = scratch.materialize(user_ids.dropna().distinct())
        purge_ledger = Ledger(spark, target_dir, tables.PURGED_USERS)
        purge_ledger.append(user_ids.join(purge_ledger.read(), "user_id", "left_anti"))

        visits = (
            hits.select("user_id", "host")
            .distinct()
            .join(user_ids, "user_id", "left_semi")
        )
        affected_hosts = scratch.materialize(visits.select("host").distinct())
        user_devices_loader = create_user_devices_loader(hits, devices, target_dir)
        activity_loader = HostActivityLoader(
            exclude_purged_users(hits, target_dir), target_dir
        )
        run_concurrently(
            spark,
            [
                partial(
                    user_devices_loader.remove, traffic.cast_user_id_to_string(user_ids)
                ),
                partial(hosts_load(hits, target_dir).remove, user_ids),
                partial(activity_loader.recount, affected_hosts),
            ],
        )


def exclude_purged_users(hits: DataFrame, target_dir: str) -> DataFrame:
    """Filter out hits from users who were purged from ``target_dir``."""
    spark = hits.sparkSession
    if not table_exists(spark, target_dir, tables.PURGED_USERS):
        return hits
    return hits.join(
        Ledger(spark, target_dir, tables.PURGED_USERS).read(), "user_id", "left_anti"
    )


def find_bot_users(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Return users with a hit from a device whose ``browser_type`` ends in ``Bot``."""
    bot_devices = devices.filter(F.col("browser_type").endswith("Bot"))
    user_devices = hits.select("user_id", "device_id").distinct()
    return user_devices.join(bot_devices, "device_id", "left_semi").select("user_id")
