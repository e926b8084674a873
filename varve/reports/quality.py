"""Data quality reports for the source tables."""

from collections.abc import Mapping
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.dedupe import find_key_violations
from varve.operators.spans import cumulative_window
from varve.plans.box_scores import LINE_KEY
from varve.plans.traffic import is_late

BUSINESS_KEYS = {
    "player_seasons": ("player_name", "season"),
    "actor_films": ("actorid", "filmid"),
    "game_details": LINE_KEY,
    "devices": ("device_id",),
}
_KEY_COLUMNS = ("key_1", "key_2", "key_3")


def build_business_key_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report business keys that are duplicated or contain nulls, with key columns cast to string.

    Rows that differ only in ``received_at`` are redeliveries and count as one variant.
    """

    def report_table(table: str) -> DataFrame:
        key = BUSINESS_KEYS[table]
        column_aliases = zip_longest(
            map(F.col, key), _KEY_COLUMNS, fillvalue=F.lit(None)
        )
        return find_key_violations(sources[table].drop("received_at"), key).select(
            F.lit(table).alias("table_name"),
            *(column.cast("string").alias(name) for column, name in column_aliases),
            "row_count",
            "variants",
            "has_null",
        )

    return reduce(DataFrame.unionByName, map(report_table, sources))


def count_excluded_hits(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Count each day's total hits and the hits the daily loads will drop or miss, by reason.

    Hits are pre-aggregated by device before the join, so a hot key contributes one row per day.
    """
    counts = {
        "hits": F.count("*"),
        "anonymous_hits": F.count_if(F.col("user_id").isNull()),
        "no_host_hits": F.count_if(F.col("host").isNull()),
        "late_hits": F.count_if(is_late()),
    }
    valid_devices = (
        devices.filter(F.col("browser_type").isNotNull()).select("device_id").distinct()
    )
    return (
        hits.groupBy(F.col("event_time").cast("date").alias("day"), "device_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(
            valid_devices.withColumn("no_browser_hits", F.lit(0)), "device_id", "left"
        )
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.sum(F.coalesce("no_browser_hits", "hits")).alias("no_browser_hits"),
        )
        .select(
            "day",
            "hits",
            "anonymous_hits",
            "no_host_hits",
            "no_browser_hits",
            "late_hits",
        )
    )


def compute_arrival_lag(hits: DataFrame) -> DataFrame:
    """Count hits by event date and days late, with the cumulative share received at each lag.

    Hits with a negative lag caused by clock skew count as on time.
    """
    day = F.col("event_time").cast("date")
    days_late = F.greatest(F.datediff(F.col("received_at").cast("date"), day), F.lit(0))
    running_hits = F.sum("hits").over(cumulative_window(["day"], "days_late"))
    return (
        hits.filter(F.col("event_time").isNotNull())
        .groupBy(day.alias("day"), days_late.alias("days_late"))
        .agg(F.count("*").alias("hits"))
        .withColumn(
            "share_arrived",
            running_hits / F.sum("hits").over(Window.partitionBy("day")),
        )
    )
