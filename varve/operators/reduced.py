"""Reduced fact tables: one row per key and ``month``, with one array slot per day.

Slot ``i`` (1-based) holds day ``i`` of the month. Days without activity hold 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.joins import full_outer_join_by_key


@dataclass(frozen=True)
class MonthlyArraySpec:
    """The key columns and a mapping from each array column to its daily metric."""

    keys: tuple[str, ...]
    metrics: Mapping[str, str]

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, "month"]


def aggregate_daily_metrics(
    events: DataFrame, keys: Sequence[str], user_col: str, weight: str | None = None
) -> DataFrame:
    """Count ``hits`` and exact distinct ``visitors`` per key and day.

    ``weight`` names a column of hit counts for pre-aggregated events. Spark also groups by user
    in the first stage, so a hot key's visitors are distributed across all tasks.
    """
    hits = F.sum(weight) if weight else F.count("*")
    # Inside a struct, a wide decimal id is compared and copied as bytes, without being decoded.
    visitors = F.count_distinct(F.when(F.col(user_col).isNotNull(), F.struct(user_col)))
    return events.groupBy(*keys, "day").agg(
        hits.alias("hits"), visitors.alias("visitors")
    )


def count_month_slots(end_date: date | None = None) -> Column:
    """Return the number of days in a row's ``month``, excluding those after ``end_date``."""
    month_end = F.last_day("month")
    return F.dayofmonth(F.least(month_end, F.lit(end_date)) if end_date else month_end)


def build_monthly_arrays(
    daily: DataFrame, layout: MonthlyArraySpec, end_date: date | None = None
) -> DataFrame:
    """Build arrays for each month in ``daily``, truncated after ``end_date`` if it is given."""
    if end_date:
        daily = daily.filter(F.col("day") <= end_date)

    def to_dense_array(array_col: str) -> Column:
        # Referencing the month's map column inside the lambda would rebuild it for every slot.
        slots = F.array_repeat(array_col, count_month_slots(end_date))
        return F.transform(
            slots, lambda day_map, i: F.zeroifnull(F.try_element_at(day_map, i + 1))
        )

    return _build_slot_maps(daily, layout).withColumns(
        {name: to_dense_array(name) for name in layout.metrics}
    )


def upsert_slots(
    existing: DataFrame,
    daily: DataFrame,
    layout: MonthlyArraySpec,
    min_slots: Column,
    reset: date | None = None,
) -> DataFrame:
    """Upsert ``daily`` into the ``existing`` arrays by position, inserting rows for new keys.

    Arrays are padded to ``min_slots`` and never shrink. Slots missing from ``daily`` keep their
    value, except on the ``reset`` date, where they are set to 0.
    """

    def merge_array(array_col: str) -> Column:
        old = F.col("old")[array_col]
        new = F.col("new")[array_col]

        def merge_slot(slot: Column) -> Column:
            old_value = F.try_element_at(old, slot)
            if reset:
                old_value = F.when(F.date_add("month", slot - 1) != reset, old_value)
            return F.coalesce(F.try_element_at(new, slot), old_value, F.lit(0))

        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(old), min_slots)), merge_slot
        )

    joined = full_outer_join_by_key(
        existing, _build_slot_maps(daily, layout), layout.grain
    )
    return joined.select(
        *layout.grain, *(merge_array(name).alias(name) for name in layout.metrics)
    )


def monthly_arrays_step(
    existing: DataFrame,
    daily: DataFrame,
    layout: MonthlyArraySpec,
    day: date,
    min_slots: int = 0,
) -> DataFrame:
    """Incrementally load one day into the ``existing`` rows for its month.

    Days may be reloaded, skipped or loaded out of order. ``min_slots`` is the month's current
    array length, so that a new key loaded for an earlier day is padded to match. Keys left with
    no activity after a reload are dropped.
    """
    updates = daily.filter(F.col("day") == day)
    arrays = upsert_slots(
        existing, updates, layout, F.lit(max(min_slots, day.day)), reset=day
    )
    return arrays.filter(F.exists(F.concat(*layout.metrics), lambda value: value != 0))


def greatest_slots(arrays: DataFrame, layout: MonthlyArraySpec) -> DataFrame:
    """Return the element-wise maximum per key and month. Assumes few rows per group."""

    def elementwise_max(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: F.greatest(x, y))

    def aggregate_max(array_col: str) -> Column:
        empty_array = F.array().cast(arrays.schema[array_col].dataType.simpleString())
        return F.aggregate(
            F.collect_list(array_col), empty_array, elementwise_max
        ).alias(array_col)

    return arrays.groupBy(layout.grain).agg(*map(aggregate_max, layout.metrics))


def explode_monthly_arrays(arrays: DataFrame, layout: MonthlyArraySpec) -> DataFrame:
    """Explode the arrays into one row of metrics per key and ``day``, including inactive days."""
    slot = F.col("slot")
    first_array_col = next(iter(layout.metrics))
    return arrays.select("*", F.posexplode(first_array_col).alias("slot", "_")).select(
        *layout.keys,
        F.date_add("month", slot).alias("day"),
        *(
            F.get(array_col, slot).alias(metric)
            for array_col, metric in layout.metrics.items()
        ),
    )


def _build_slot_maps(daily: DataFrame, layout: MonthlyArraySpec) -> DataFrame:
    """Return one row per key and month, with a day-of-month to value map for each array column."""
    entry = F.struct(F.dayofmonth("day").alias("slot"), *layout.metrics.values())
    by_month = daily.groupBy(*layout.keys, F.trunc("day", "month").alias("month"))
    days = F.col("days")
    return by_month.agg(F.collect_list(entry).alias("days")).select(
        *layout.grain,
        *(
            F.map_from_arrays(days["slot"], days[metric]).alias(array_col)
            for array_col, metric in layout.metrics.items()
        ),
    )
