"""Activity date lists: the distinct dates on which each key was active, in ascending order.

*Date lists* have one row per key. A *snapshot* holds the date lists as of a given date, with that
date in an as-of column.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.bitmask import to_bit_string, pack_month, unpack_month
from varve.functions.periods import each_period, month_start
from varve.operators.joins import full_outer_join_by_key


@dataclass(frozen=True)
class DateListSpec:
    """Column names for the keys, the date array and the snapshot date."""

    keys: tuple[str, ...]
    dates: str
    as_of: str = "date"


def masks_to_datelists(masks: DataFrame, layout: DateListSpec) -> DataFrame:
    """Unpack one bitmask per key and month into one date list per key."""
    monthly_masks = F.sort_array(F.collect_list(F.struct("month", "mask")))
    dates = F.flatten(
        F.transform(monthly_masks, lambda entry: unpack_month(entry.mask, entry.month))
    )
    # The aggregation sorts rows by grouping key. Leading with a hash avoids most key comparisons.
    partitioned = masks.repartition(*layout.keys).withColumn(
        "_hash", F.xxhash64(*layout.keys)
    )
    return (
        partitioned.groupBy("_hash", *layout.keys)
        .agg(dates.alias(layout.dates))
        .drop("_hash")
    )


def union_dates(left: Column, right: Column) -> Column:
    """Return the sorted union of two date lists, either of which may be null."""
    return F.coalesce(F.sort_array(F.array_union(left, right)), left, right)


def merge_datelists(
    old_df: DataFrame, new_df: DataFrame, layout: DateListSpec
) -> DataFrame:
    """Merge each key's dates from both inputs. The merge is idempotent."""
    dates = union_dates(F.col("old")[layout.dates], F.col("new")[layout.dates])
    inputs = (df.select(*layout.keys, layout.dates) for df in (old_df, new_df))
    return full_outer_join_by_key(*inputs, layout.keys).select(
        *layout.keys, dates.alias(layout.dates)
    )


def unite_lists(datelists: DataFrame, layout: DateListSpec) -> DataFrame:
    """Merge each key's rows into one deduplicated date list. Assumes few rows per key."""
    dates = F.sort_array(F.array_distinct(F.flatten(F.collect_list(layout.dates))))
    return datelists.groupBy(*layout.keys).agg(dates.alias(layout.dates))


def datelist_step(
    previous: DataFrame, active_keys: DataFrame, layout: DateListSpec, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from the previous one and the day's distinct active keys."""
    current = active_keys.select(*layout.keys, F.array(F.lit(day)).alias(layout.dates))
    return merge_datelists(previous, current, layout).withColumn(
        layout.as_of, F.lit(day)
    )


def explode_visits(datelists: DataFrame, layout: DateListSpec) -> DataFrame:
    """Explode date lists into one row per key and active ``day``.

    ``visit`` is the zero-based position in the list. ``previous_day`` and ``next_day`` are the
    adjacent active dates.
    """
    dates = F.col(layout.dates)
    visit_index = F.col("visit")
    return datelists.select("*", F.posexplode(dates).alias("visit", "day")).withColumns(
        {
            "previous_day": F.get(dates, visit_index - 1),
            "next_day": F.get(dates, visit_index + 1),
        }
    )


def datelist_range(
    datelists: DataFrame,
    layout: DateListSpec,
    first: date,
    last: date,
    explode_days: Callable[[Column, Column], Column] = each_period,
) -> DataFrame:
    """Build a snapshot for every day from ``first`` through ``last``, without a shuffle.

    A snapshot's date list is a prefix of the full list and is valid until the next active day.
    ``explode_days`` generates the days in that span. When a list is replicated across tasks, it
    should generate only the days assigned to each task.
    """
    valid_from = F.greatest("day", F.lit(first))
    valid_to = F.least(F.col("next_day") - 1, F.lit(last))
    return (
        explode_visits(datelists, layout)
        .withColumn(layout.dates, F.slice(layout.dates, 1, F.col("visit") + 1))
        .withColumn(layout.as_of, explode_days(valid_from, valid_to))
        .drop("visit", "day", "previous_day", "next_day")
    )


def rewind_snapshot(
    snapshot: DataFrame, layout: DateListSpec, dates: Sequence[date]
) -> DataFrame:
    """Reconstruct the snapshots for ``dates`` by truncating a later snapshot's date lists.

    Requesting a date after the snapshot's as-of date fails the job, since it has no data for it.
    """
    as_of = F.col(layout.as_of)
    target_dates = F.lit(sorted(set(dates))).cast("array<date>")
    error = F.raise_error(F.concat(F.lit("cannot rewind to a day after "), as_of))
    validated_dates = F.when(F.array_max(target_dates) > as_of, error).otherwise(
        target_dates
    )
    return (
        snapshot.withColumn(layout.as_of, F.explode(validated_dates))
        .filter(F.get(layout.dates, 0) <= as_of)
        .withColumn(layout.dates, F.filter(layout.dates, lambda day: day <= as_of))
    )


def datelist_int(snapshot: DataFrame, layout: DateListSpec, month: date) -> DataFrame:
    """Encode the dates in ``month`` as bitmask ``datelist_int`` and bit string ``datelist_bit``."""
    mask = pack_month(F.col(layout.dates), F.lit(month_start(month)))
    return snapshot.withColumn("datelist_int", mask).select(
        *layout.keys,
        "datelist_int",
        to_bit_string(F.col("datelist_int")).alias("datelist_bit"),
        layout.as_of,
    )


def datelist_map(snapshot: DataFrame, layout: DateListSpec, map_key: str) -> DataFrame:
    """Aggregate date lists into a map keyed by the low-cardinality key column ``map_key``."""
    group_keys = [name for name in layout.keys if name != map_key]
    entries = F.sort_array(F.collect_list(F.struct(map_key, layout.dates)))
    grouped = snapshot.groupBy(*group_keys, layout.as_of)
    return grouped.agg(F.map_from_entries(entries).alias(layout.dates))


def build_activity_runs(
    datelists: DataFrame, layout: DateListSpec, last: date
) -> DataFrame:
    """Build each key's runs of active and inactive days, from its first day through ``last``."""
    dates = F.col(layout.dates)
    starts = F.filter(
        dates, lambda day, index: ~F.get(dates, index - 1).eqNullSafe(day - 1)
    )
    ends = F.filter(
        dates, lambda day, index: ~F.get(dates, index + 1).eqNullSafe(day + 1)
    )
    runs = datelists.select(
        *layout.keys, starts.alias("starts"), ends.alias("ends")
    ).select("*", F.posexplode("ends").alias("run", "end"))

    def build_run(active: bool, start: Column, end: Column) -> Column:
        flag = F.lit(active).alias("is_active")
        return F.struct(flag, start.alias("start_date"), end.alias("end_date"))

    run_index, end = F.col("run"), F.col("end")
    gap_end = F.coalesce(F.get("starts", run_index + 1) - 1, F.lit(last))
    run_pair = F.array(
        build_run(True, F.get("starts", run_index), end),
        build_run(False, end + 1, gap_end),
    )
    return (
        runs.select(*layout.keys, F.inline(run_pair))
        .withColumn("spell_days", F.datediff("end_date", "start_date") + 1)
        .filter(F.col("spell_days") > 0)
    )
