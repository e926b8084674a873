"""Web traffic transformations: user activity by browser and by host.

Hits are attributed to the date of their ``event_time``. Anonymous hits are excluded from all
metrics. ``first`` and ``last`` define an inclusive date range, which is unbounded by default.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.bitmask import to_bit_string
from varve.operators.activity import (
    count_daily_events,
    select_dated_events,
    join_lookup,
    merge_masks,
    build_monthly_masks,
)
from varve.operators.datelist import DateListSpec, masks_to_datelists
from varve.operators.reduced import MonthlyArraySpec, aggregate_daily_metrics
from varve.operators.sketches import build_daily_sketches

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2023, 2, 28)

BROWSER_LISTS = DateListSpec(("user_id", "browser_type"), "device_activity_datelist")
HOST_LISTS = DateListSpec(("host", "user_id"), "host_activity_datelist")
USER_LISTS = DateListSpec(("user_id",), "dates")
HOST_ARRAYS = MonthlyArraySpec(
    ("host",), {"hit_array": "hits", "unique_visitors": "visitors"}
)

# Output column names for daily metrics published as a standalone table.
DAILY_METRIC_NAMES = {"hits": "daily_hits", "visitors": "daily_unique_visitors"}


def is_late() -> Column:
    """Return a condition that is true for hits received after their event date."""
    return F.col("received_at").cast("date") > F.col("event_time").cast("date")


def dedupe_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate hits, keeping the earliest ``received_at`` and counting ``deliveries``."""
    return hits.groupBy("user_id", "device_id", "host", "event_time").agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("deliveries")
    )


def count_daily_browser_hits(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Count hits per user, browser and day. A device mapped to two browsers counts for both."""
    events = _select_dated_hits(hits, ["user_id", "device_id"])
    return cast_user_id_to_string(
        count_daily_events(events, devices, "device_id", BROWSER_LISTS.keys)
    )


def build_browser_masks(
    hits: DataFrame,
    devices: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Build monthly activity bitmasks per user and browser, dropping hits with no known browser."""
    keys = ["user_id", "device_id"]
    device_masks = cast_user_id_to_string(
        build_monthly_masks(_select_dated_hits(hits, keys, first, last), keys)
    )
    return merge_masks(
        join_lookup(device_masks, devices, "device_id"), BROWSER_LISTS.keys
    )


def build_browser_datelists(
    hits: DataFrame,
    devices: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Build the list of active dates for each user and browser."""
    return masks_to_datelists(
        build_browser_masks(hits, devices, first, last), BROWSER_LISTS
    )


def build_user_datelists(
    hits: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Build the list of active dates for each user across all hosts and devices."""
    events = _select_dated_hits(hits, USER_LISTS.keys, first, last)
    return masks_to_datelists(build_monthly_masks(events, USER_LISTS.keys), USER_LISTS)


def select_host_hits(
    hits: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Select the host, user and day of each hit included in host metrics, keeping duplicates."""
    return _select_dated_hits(hits, HOST_LISTS.keys, first, last)


def build_host_masks(
    hits: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Build monthly activity bitmasks per host and user."""
    return build_monthly_masks(select_host_hits(hits, first, last), HOST_LISTS.keys)


def format_masks_for_storage(masks: DataFrame) -> DataFrame:
    """Cast ``user_id`` to string and add the integer and bit-string mask columns for storage."""
    mask = F.col("mask")
    mask_columns = {"datelist_int": mask, "datelist_bit": to_bit_string(mask)}
    return cast_user_id_to_string(masks).withColumns(mask_columns)


def unite_mask_rows(rows: DataFrame) -> DataFrame:
    """Merge the stored bitmasks for each host, user and month."""
    return format_masks_for_storage(
        merge_masks(rows.withColumnRenamed("datelist_int", "mask"), HOST_LISTS.keys)
    )


def aggregate_host_visits(hits: DataFrame) -> DataFrame:
    """Count ``hits`` per host, day and user so that daily metrics can be recomputed."""
    return add_visits(select_host_hits(hits).withColumn("hits", F.lit(1)))


def add_visits(visits: DataFrame) -> DataFrame:
    """Sum ``hits`` per host, day and user."""
    return visits.groupBy("day", "host", "user_id").agg(F.sum("hits").alias("hits"))


def host_lists(
    hits: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Build the list of active dates for each host and user."""
    return masks_to_datelists(build_host_masks(hits, first, last), HOST_LISTS)


def aggregate_host_daily(
    hits: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Count ``hits`` and exact distinct ``visitors`` per host and active day."""
    return aggregate_daily_metrics(
        select_host_hits(hits, first, last), HOST_ARRAYS.keys, "user_id"
    )


def build_host_sketches(
    hits: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Count ``hits`` and build a visitor ``sketch`` per host and active day."""
    return build_daily_sketches(
        select_host_hits(hits, first, last), HOST_ARRAYS.keys, "user_id"
    )


def cast_user_id_to_string(df: DataFrame) -> DataFrame:
    """Cast ``user_id`` to string to match the user tables, since many IDs overflow a bigint."""
    return df.withColumn("user_id", F.col("user_id").cast("string"))


def _select_dated_hits(
    hits: DataFrame,
    columns: Sequence[str],
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    # Landed hits are partitioned by day, so filtering on that column enables partition pruning.
    time_column = "day" if "day" in hits.columns else "event_time"
    return select_dated_events(hits, time_column, columns, first, last)
