"""Bounded-size sketches for counts that are too expensive to maintain exactly."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.spans import fill_periods

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB. Low-cardinality
# sketches are much smaller and nearly exact.
SKETCH_PRECISION = 14

_BUCKETS_PER_HEAVY_VALUE = 32


def build_daily_sketches(
    events: DataFrame, keys: Sequence[str], member: str
) -> DataFrame:
    """Compute exact ``hits`` and a mergeable HLL ``sketch`` of distinct members per key and day."""
    sketch = F.hll_sketch_agg(F.xxhash64(member), SKETCH_PRECISION)
    return events.groupBy(*keys, "day").agg(
        F.count("*").alias("hits"), sketch.alias("sketch")
    )


def estimate_daily_visitors(sketches: DataFrame) -> DataFrame:
    """Replace each day's sketch with estimated ``visitors``, clamped between 1 and ``hits``."""
    estimate = F.greatest(F.least(F.hll_sketch_estimate("sketch"), "hits"), F.lit(1))
    return sketches.withColumn("visitors", estimate).drop("sketch")


def estimate_period_visitors(
    sketches: DataFrame, keys: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Compute exact ``active_days`` and estimated ``visitors`` per key and calendar period.

    ``grains`` may include week, month, quarter and year; all are computed in one pass.
    """
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("day", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        sketches.select(*keys, "sketch", F.inline(F.array(*periods)))
        .groupBy(*keys, "grain", "period_start")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def estimate_rolling_visitors(
    sketches: DataFrame,
    keys: Sequence[str],
    window_sizes: Sequence[int],
    end_date: date,
) -> DataFrame:
    """Estimate ``visitors_<n>d`` per trailing window, from each key's first day to ``end_date``."""

    def estimate_trailing(days: int) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy("day")
            .rowsBetween(1 - days, Window.currentRow)
        )
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    gap_filled = fill_periods(
        sketches.select(*keys, "day", "sketch"), keys, "day", end_date
    )
    return gap_filled.select(
        *keys,
        "day",
        *(estimate_trailing(days).alias(f"visitors_{days}d") for days in window_sizes),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values that occur in at least ``min_share`` of rows, with their ``hits``.

    The first pass counts rows by hash bucket (Fang et al., "Computing Iceberg Queries
    Efficiently", 1998). At most ``1 / min_share`` buckets per column can reach the threshold, and
    they contain every heavy hitter. These buckets are broadcast and the second pass counts only
    their values, which avoids shuffling nearly all of the long tail of rare values.
    """
    is_heavy = F.try_divide("hits", F.lit(df.count())) >= min_share
    hits = F.count("*").alias("hits")
    num_buckets = F.lit(math.ceil(_BUCKETS_PER_HEAVY_VALUE / min_share))
    bucket_ids = F.array(*(F.pmod(F.xxhash64(name), num_buckets) for name in columns))
    bucketed = df.select(*columns, F.posexplode(bucket_ids).alias("position", "bucket"))
    heavy_buckets = bucketed.groupBy("position", "bucket").agg(hits).filter(is_heavy)

    position = F.col("position")
    string_values = (
        F.when(position == i, F.col(name).cast("string"))
        for i, name in enumerate(columns)
    )
    return (
        bucketed.join(F.broadcast(heavy_buckets), ["position", "bucket"], "left_semi")
        .groupBy(
            F.get(F.lit(list(columns)), position).alias("column_name"),
            F.coalesce(*string_values).alias("key_value"),
        )
        .agg(hits)
        .filter(F.col("key_value").isNotNull() & is_heavy)
    )
