"""Partitioning and task sizing for expanding compact states into one snapshot per period."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from varve.functions.keys import all_not_null
from varve.sources.table import SHARD_COLUMN

# Task size bounds, in uncompressed fact bytes times output periods: the minimum that justifies a
# separate task while cores are idle, and the maximum per task.
MIN_TASK_BYTES = 2 << 20
MOST_TASK_BYTES = 1 << 30
MAX_PERIOD_BUCKETS = 8
# Replicating a state to a period bucket is cheap compared with building this many snapshots.
PERIODS_PER_BUCKET = 14
# Uncompressed fact bytes that justify a separate key partition instead of more period buckets.
SLICE_BYTES = 4 << 20
# Uncompressed snapshot bytes that one task sorts after repartitioning by key.
GATHER_BYTES = 64 << 20
# Estimated sort memory per row, per column and per array element, excluding string data.
ROW_BYTES, COLUMN_BYTES, ITEM_BYTES = 64, 8, 32
# Skew detection: the number of hash buckets, and the excess over the median that signals a hot key.
KEY_BUCKETS, HOT_KEY_BYTES = 256, 4 << 20


@dataclass(frozen=True)
class FanOut:
    """A task grid of key partitions by period buckets.

    Each period is written as one file per key partition, and each state is shuffled once per
    period bucket.

    Attributes:
        slices: the number of key partitions, assigned by hash.
        lanes: the number of period buckets, assigned round-robin.
        even: whether the facts were checked for skew and no hot key was found.
    """

    slices: int
    lanes: int = 1
    even: bool = False

    @classmethod
    def of(
        cls, facts: DataFrame, num_periods: int, keys: Sequence[str] = ()
    ) -> "FanOut":
        """Choose a grid for expanding ``facts`` into ``num_periods`` snapshots.

        Adaptive query execution would size tasks by the compact state, which is much smaller than
        their output. Compressed file size is no better a guide, so ``facts`` is scanned once to
        estimate its size. If ``keys`` are given, the same scan checks them for skew.
        """
        cores = facts.sparkSession.sparkContext.defaultParallelism
        if not keys:
            return cls.sized(_estimate_memory_bytes(facts), num_periods, cores)
        bucket = F.when(
            all_not_null(keys), F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
        )
        bucket_sizes = dict(
            facts.groupBy(bucket).agg(F.sum(_estimate_row_bytes(facts))).collect()
        )
        non_null_sizes = [
            bucket_sizes.get(bucket_id, 0) for bucket_id in range(KEY_BUCKETS)
        ]
        is_balanced = max(non_null_sizes) - median(non_null_sizes) <= HOT_KEY_BYTES
        return replace(
            cls.sized(sum(bucket_sizes.values()), num_periods, cores), even=is_balanced
        )

    @classmethod
    def sized(cls, fact_bytes: int, num_periods: int, cores: int) -> "FanOut":
        """Choose a grid for a known input size.

        Key partitions limit task size. Period buckets use the remaining cores without adding files.
        """
        work_bytes = fact_bytes * num_periods
        min_tasks = max(work_bytes // MOST_TASK_BYTES, 1)
        num_tasks = max(min(work_bytes // MIN_TASK_BYTES, cores), min_tasks)
        key_partitions = min(max(fact_bytes // SLICE_BYTES, min_tasks), num_tasks)
        period_buckets = min(
            num_tasks // key_partitions, num_periods, MAX_PERIOD_BUCKETS
        )
        return cls(num_tasks // period_buckets, period_buckets)

    def widened(self, num_periods: int) -> "FanOut":
        """Return a grid with as many period buckets as ``num_periods`` justifies.

        The grid has at least as many tasks but writes fewer, larger files. Use it for states that
        are ready to be expanded, since any further work on them is repeated in every bucket.
        """
        num_tasks = self.slices * self.lanes
        period_buckets = max(
            min(num_periods // PERIODS_PER_BUCKET, num_tasks, MAX_PERIOD_BUCKETS),
            self.lanes,
        )
        return FanOut(math.ceil(num_tasks / period_buckets), period_buckets)

    def deal(
        self, states: DataFrame, keys: Sequence[str], weight: Column | int = 1
    ) -> DataFrame:
        """Replicate each state to every period bucket of its key partition and repartition.

        Large states are spread across up to ``weight`` key partitions.
        """
        num_tasks = self.slices * self.lanes
        first_task = F.pmod(F.xxhash64(*keys), F.lit(self.slices)) * self.lanes
        return (
            states.withColumn(
                "_lanes", F.least(F.lit(weight), F.lit(self.slices)) * self.lanes
            )
            .withColumn("_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1)))
            .withColumn(
                SHARD_COLUMN, ((first_task + F.col("_lane")) % num_tasks).cast("int")
            )
            .repartitionById(num_tasks, SHARD_COLUMN)
        )


def filter_assigned_periods(snapshots: DataFrame, period_number: Column) -> DataFrame:
    """Filter snapshots expanded from ``FanOut.deal`` output to each bucket's assigned periods."""
    is_assigned = F.pmod(period_number, F.col("_lanes")) == F.col("_lane")
    return snapshots.filter(is_assigned).drop("_lane", "_lanes")


def own_days(first: Column, last: Column) -> Column:
    """Explode the days from ``first`` through ``last`` that ``FanOut.deal`` assigned to the row."""
    period_buckets = F.col("_lanes")
    start = F.date_add(
        first, F.pmod(F.col("_lane") - F.unix_date(first), period_buckets)
    )
    return F.explode(
        F.when(
            start <= last, F.sequence(start, last, F.make_dt_interval(period_buckets))
        )
    )


def repartition_for_window(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition stored ``snapshots`` for a window over ``keys``, scaling with their size.

    Snapshots have more rows than their facts and compress very well, so neither the session's
    shuffle partition count nor adaptive query execution keeps the per-task sort small. The input
    is scanned once to estimate its size, so pass only the required columns.
    """
    num_tasks = _estimate_memory_bytes(snapshots) // GATHER_BYTES + 1
    if num_tasks == 1:
        return snapshots
    cores = snapshots.sparkSession.sparkContext.defaultParallelism
    return snapshots.repartition(max(num_tasks, cores), *keys)


def _estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows`` in bytes."""
    return rows.agg(F.zeroifnull(F.sum(_estimate_row_bytes(rows)))).first()[0]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = F.lit(ROW_BYTES + COLUMN_BYTES * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            size += F.zeroifnull(F.array_size(field.name)) * ITEM_BYTES
    return size
