"""Exact daily engagement metrics computed from date lists.

Each operator first aggregates members' visits into daily deltas, then accumulates them over time.
This avoids generating a row per member and inactive day or holding sets of members in memory. The
date lists must not contain dates after ``last``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.datelist import DateListSpec, explode_visits
from varve.operators.spans import fill_periods, cumulative_window, ordered_window


def count_rolling_active_members(
    datelists: DataFrame,
    layout: DateListSpec,
    group_keys: Sequence[str],
    window_days: Sequence[int],
    last: date,
) -> DataFrame:
    """Count distinct active members over trailing windows, per group and day.

    ``active_<n>d`` counts members active in the last n days, and ``known`` counts all seen to date.
    A visit counts until it falls out of the window or is superseded by the member's next visit,
    so no member is double counted.
    """
    active_cols = [f"active_{days}d" for days in window_days]

    def build_delta(day: Column, increments: Sequence[int], is_new: Column) -> Column:
        fields = (
            F.lit(increment).alias(name)
            for increment, name in zip(increments, active_cols)
        )
        return F.struct(day.alias("day"), *fields, is_new.cast("int").alias("known"))

    visit_delta = build_delta(
        F.col("day"), [1] * len(window_days), F.col("previous_day").isNull()
    )
    expiry_deltas = [
        build_delta(
            F.least(F.col("day") + days, "next_day"),
            [-1 if other_days == days else 0 for other_days in window_days],
            F.lit(0),
        )
        for days in window_days
    ]
    metric_cols = [*active_cols, "known"]
    daily_deltas = (
        explode_visits(datelists, layout)
        .select(*group_keys, F.inline(F.array(visit_delta, *expiry_deltas)))
        .groupBy(*group_keys, "day")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    window = cumulative_window(group_keys, "day")
    return fill_periods(daily_deltas, group_keys, "day", last).withColumns(
        {name: F.sum(name).over(window) for name in metric_cols}
    )


def compute_growth_accounting(
    datelists: DataFrame, layout: DateListSpec, group_keys: Sequence[str], last: date
) -> DataFrame:
    """Count the members seen to date in each growth accounting state, per group and day.

    ``new`` members are active for the first time, ``retained`` both today and yesterday,
    ``resurrected`` today but not yesterday, ``churned`` yesterday but not today, and ``stale``
    on neither day.
    """
    daily_counts = (
        explode_visits(datelists, layout)
        .groupBy(*group_keys, "day")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("previous_day").isNull()).alias("new"),
            F.count_if(F.col("previous_day") + 1 == F.col("day")).alias("retained"),
        )
    )
    active = F.col("active")
    new = F.col("new")
    retained = F.col("retained")
    churned = F.lag(active, 1, 0).over(ordered_window(group_keys, "day")) - retained
    total_members = F.sum(new).over(cumulative_window(group_keys, "day"))
    return (
        fill_periods(daily_counts, group_keys, "day", last)
        .fillna(0, ["active", "new", "retained"])
        .select(
            *group_keys,
            "day",
            new,
            retained,
            (active - new - retained).alias("resurrected"),
            churned.alias("churned"),
            (total_members - active - churned).alias("stale"),
        )
    )


def compute_cohort_retention(
    datelists: DataFrame, layout: DateListSpec, last: date
) -> DataFrame:
    """Count ``active`` members by ``cohort_day``, their first active day, and ``days_since`` it."""
    cohort_keys = ["cohort_day"]
    daily_counts = (
        datelists.select(
            F.get(layout.dates, 0).alias(*cohort_keys),
            F.explode(layout.dates).alias("day"),
        )
        .groupBy(*cohort_keys, "day")
        .agg(F.count("*").alias("active"))
    )
    return fill_periods(daily_counts, cohort_keys, "day", last).select(
        *cohort_keys,
        F.datediff("day", *cohort_keys).alias("days_since"),
        F.first("active")
        .over(cumulative_window(cohort_keys, "day"))
        .alias("cohort_size"),
        F.zeroifnull("active").alias("active"),
    )
