"""Aggregation of event logs into daily activity per key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.bitmask import day_bit
from varve.functions.keys import all_not_null


def select_dated_events(
    events: DataFrame,
    time_col: str,
    columns: Sequence[str],
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Select ``columns`` and the ``day`` of each event from ``first`` through ``last``.

    Events with a null in ``time_col`` or any of ``columns`` are dropped.
    """
    events = events.filter(all_not_null([*columns, time_col]))
    events = events.select(*columns, F.col(time_col).cast("date").alias("day"))
    if first is not None:
        events = events.filter(F.col("day") >= first)
    if last is not None:
        events = events.filter(F.col("day") <= last)
    return events


def join_lookup(facts: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``facts`` to the distinct ``lookup`` rows that contain no nulls.

    The lookup may grow with the facts, so Spark picks the join strategy from their runtime sizes.
    """
    return facts.join(lookup.filter(all_not_null(lookup.columns)).distinct(), join_key)


def count_daily_events(
    events: DataFrame, lookup: DataFrame, join_key: str, keys: Sequence[str]
) -> DataFrame:
    """Count events per day and ``keys``, some of which come from ``lookup``.

    ``events`` is the output of ``select_dated_events``. It is pre-aggregated so that the join
    shuffles daily counts instead of individual events.
    """
    counts = events.groupBy(events.columns).agg(F.count("*").alias("num_events"))
    enriched = join_lookup(counts, lookup, join_key)
    return enriched.groupBy(*keys, "day").agg(F.sum("num_events").alias("num_events"))


def build_monthly_masks(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one activity bitmask, ``mask``, per key and ``month``.

    This is the cheapest exact summary of active days: after partial aggregation, each input
    partition shuffles one integer per key and month, regardless of the number of events.
    """
    month = F.trunc("day", "month").alias("month")
    return events.groupBy(*keys, month).agg(
        F.bit_or(day_bit(F.col("day"))).alias("mask")
    )


def merge_masks(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the masks for each key and month with a bitwise OR."""
    return masks.groupBy(*keys, "month").agg(F.bit_or("mask").alias("mask"))
