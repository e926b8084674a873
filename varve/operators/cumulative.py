"""Cumulative dimensions: one row per entity and period, holding the entity's history to date.

All operators start from *activity*: one row per entity and period in which it had facts, with the
key, the period and every column listed in the ``Dimension``. Once an entity appears, it is carried
forward to every later snapshot. ``cumulate_step`` advances a stored snapshot incrementally by one
period; the other operators compute the result of a series of steps in a single query plan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.fan_out import FanOut, filter_assigned_periods
from varve.operators.joins import full_outer_join_by_key
from varve.operators.spans import (
    END,
    START,
    clip,
    explode_spans,
    cumulative_window,
    ordered_window,
)
from varve.sources.table import SHARD_COLUMN

IS_ACTIVE = "is_active"
_LAST_ACTIVE = "last_active"


@dataclass(frozen=True)
class Dimension:
    """Specification of how activity accumulates into snapshots.

    Attributes:
        keys: columns that identify an entity.
        period: the integer period column, in the activity and in the snapshots.
        origin: the first period to accumulate. Earlier activity adds its entity and sets the
            initial state, but the history is empty and the recency null until it is next active.
        history: an array column; a snapshot holds all periods' items, oldest period first.
        descriptive: columns that keep their latest non-null value.
        state: columns that keep the value from the latest active period, even if it is null.
        totals: columns that hold a running sum over the active periods.
        idle: if set, the name of a column that counts the periods since the last activity.
    """

    keys: tuple[str, ...]
    period: str
    origin: int | None = None
    history: str | None = None
    descriptive: tuple[str, ...] = ()
    state: tuple[str, ...] = ()
    totals: tuple[str, ...] = ()
    idle: str | None = None

    @property
    def columns(self) -> list[str]:
        """The snapshot's column names, in output order."""
        names = [*self.keys, *self.descriptive, self.history, *self.totals, *self.state]
        return [name for name in [*names, self.idle, IS_ACTIVE, self.period] if name]


def rollup_by_period(
    facts: DataFrame,
    dimension: Dimension,
    item_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate facts into one activity row per entity and period.

    The history gets one struct of ``item_cols`` per fact, sorted ascending with nulls first.
    Descriptive columns take their maximum value, and ``measures`` are additional aggregates.
    """
    return facts.groupBy(*dimension.keys, dimension.period).agg(
        *(F.max(name).alias(name) for name in dimension.descriptive),
        F.sort_array(F.collect_list(F.struct(*item_cols))).alias(dimension.history),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def cumulate_spans(activity: DataFrame, dimension: Dimension, last: int) -> DataFrame:
    """Build the snapshots through ``last`` as spans, one per active period and per inactive gap.

    Histories are not computed if the caller prunes that column.
    """
    keys = dimension.keys
    period = F.col(dimension.period)
    window = cumulative_window(keys, dimension.period)
    window_exprs = {
        **{
            name: F.last(name, ignorenulls=True).over(window)
            for name in dimension.descriptive
        },
        **{name: F.sum(name).over(window) for name in dimension.totals},
        "next_active": F.lead(period, 1, last + 1).over(
            ordered_window(keys, dimension.period)
        ),
    }
    if dimension.history:
        window_exprs[dimension.history] = F.flatten(
            F.collect_list(dimension.history).over(window)
        )

    def build_span(start: Column, end: Column, active: bool) -> Column:
        flag = F.when(F.col(_LAST_ACTIVE).isNotNull(), active)
        return F.struct(flag.alias(IS_ACTIVE), start.alias(START), end.alias(END))

    span_pair = F.array(
        build_span(period, period, True),
        build_span(period + 1, F.col("next_active") - 1, False),
    )
    spans = (
        _restrict_activity(activity, dimension, last)
        .withColumns(window_exprs)
        .select("*", F.inline(span_pair))
        .filter(F.col(START) <= F.col(END))
        .drop(dimension.period, "next_active")
    )
    return clip(spans, first=dimension.origin)


def cumulate_range(
    activity: DataFrame, dimension: Dimension, first: int | None, last: int
) -> DataFrame:
    """Build a snapshot for every period from ``first`` through ``last``.

    If ``first`` is None, each entity starts at its own first period.
    """
    spans = clip(cumulate_spans(activity, dimension, last), first=first)
    return _with_recency(explode_spans(spans, dimension.period), dimension)


def cumulate_range_distributed(
    activity: DataFrame,
    dimension: Dimension,
    first: int,
    last: int,
    fan_out: FanOut,
    items_per_share: int = 10_000,
) -> DataFrame:
    """Build the same snapshots as ``cumulate_range``, distributed over the ``fan_out`` task grid.

    Each entity is shuffled as one row with its full history, and every snapshot takes a prefix of
    it. Long histories are replicated to additional tasks, each of which builds a subset of the
    periods. ``SHARD_COLUMN`` identifies the task.
    """
    keys = dimension.keys
    history_col = dimension.history
    count_dimension = replace(
        dimension, history=None, totals=(*dimension.totals, "_items")
    )
    spans = cumulate_spans(
        activity.withColumn("_items", F.size(history_col)), count_dimension, last
    )
    period_items = F.collect_list(
        F.when(F.col(IS_ACTIVE), F.struct(START, history_col))
    )
    span = F.struct(
        *(name for name in spans.columns if name not in (*keys, history_col))
    )
    states = spans.groupBy(*keys).agg(
        F.flatten(F.sort_array(period_items)[history_col]).alias(history_col),
        F.collect_list(span).alias("_spans"),
    )
    weight = (
        F.least(F.floor(F.size(history_col) / items_per_share), F.lit(last - first)) + 1
    )
    sharded = (
        fan_out.deal(states, keys, weight)
        .select("*", F.inline("_spans"))
        .drop("_spans")
    )
    exploded = explode_spans(clip(sharded, first=first), dimension.period)
    snapshots = filter_assigned_periods(exploded, F.col(dimension.period)).withColumn(
        history_col, F.slice(history_col, 1, F.zeroifnull("_items").cast("int"))
    )
    return _with_recency(snapshots, dimension, SHARD_COLUMN)


def cumulate_at(activity: DataFrame, dimension: Dimension, period: int) -> DataFrame:
    """Build the snapshot for one period without computing the histories of earlier snapshots."""
    activity_period = F.col(dimension.period)
    aggregates = [
        F.max(_LAST_ACTIVE).alias(_LAST_ACTIVE),
        *(F.max_by(name, activity_period).alias(name) for name in dimension.state),
        *(F.sum(name).alias(name) for name in dimension.totals),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), activity_period)).alias(name)
            for name in dimension.descriptive
        ),
    ]
    if dimension.history:
        period_items = F.sort_array(
            F.collect_list(F.struct(activity_period, dimension.history))
        )
        aggregates.append(
            F.flatten(period_items[dimension.history]).alias(dimension.history)
        )
    snapshot = (
        _restrict_activity(activity, dimension, period)
        .groupBy(*dimension.keys)
        .agg(*aggregates)
    )
    return _with_recency(
        snapshot.withColumn(dimension.period, F.lit(period)), dimension
    )


def cumulate_step(
    previous: DataFrame, activity: DataFrame, dimension: Dimension, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` by merging its activity into the previous snapshot."""
    old, new = F.col("old"), F.col("new")
    is_active = new.isNotNull()
    columns = {
        **{name: F.coalesce(new[name], old[name]) for name in dimension.descriptive},
        **{
            name: F.when(is_active, new[name]).otherwise(old[name])
            for name in dimension.state
        },
        **{
            name: F.coalesce(old[name] + new[name], old[name], new[name])
            for name in dimension.totals
        },
        IS_ACTIVE: is_active,
        dimension.period: F.lit(period),
    }
    if dimension.history:
        histories = old[dimension.history], new[dimension.history]
        columns[dimension.history] = F.coalesce(F.concat(*histories), *histories)
    if dimension.idle:
        columns[dimension.idle] = F.when(is_active, 0).otherwise(
            F.zeroifnull(old[dimension.idle]) + 1
        )
    current = activity.filter(F.col(dimension.period) == period)
    return (
        full_outer_join_by_key(previous, current, dimension.keys)
        .withColumns(columns)
        .select(dimension.columns)
    )


def derive_backfilled_spans(
    snapshots: DataFrame, keys: Sequence[str], first: int, last: int
) -> DataFrame:
    """Derive state spans from the active rows of ``snapshots``, given as single-period spans.

    The snapshots from ``first`` through ``last`` must come from a single backfill. An inactive row
    then repeats the previous state, so it is dropped before the shuffle unless it is at ``first``.
    """
    start, is_active = F.col(START), F.col(IS_ACTIVE)

    def build_span(start: Column, end: Column, active: Column) -> Column:
        return F.struct(active.alias(IS_ACTIVE), start.alias(START), end.alias(END))

    inactive_span = build_span(
        start + 1, F.col("next_active") - 1, F.when(is_active.isNotNull(), False)
    )
    state_cols = (
        name for name in snapshots.columns if name not in (IS_ACTIVE, START, END)
    )
    return (
        snapshots.filter(is_active | (start == first))
        .withColumn(
            "next_active", F.lead(start, 1, last + 1).over(ordered_window(keys, START))
        )
        .select(
            *state_cols,
            F.inline(F.array(build_span(start, start, is_active), inactive_span)),
        )
        .filter(F.col(START) <= F.col(END))
    )


def _restrict_activity(
    activity: DataFrame, dimension: Dimension, last: int
) -> DataFrame:
    """Keep activity through ``last``, clearing recency, totals and history before the origin."""
    period = F.col(dimension.period)
    activity = activity.filter(period <= last).withColumn(_LAST_ACTIVE, period)
    if dimension.origin is None:
        return activity
    in_range = period >= dimension.origin
    masked = {
        name: F.when(in_range, F.col(name))
        for name in [_LAST_ACTIVE, *dimension.totals]
    }
    if dimension.history:
        masked[dimension.history] = F.when(
            in_range, F.col(dimension.history)
        ).otherwise(F.array())
    return activity.withColumns(masked)


def _with_recency(
    snapshots: DataFrame, dimension: Dimension, *extra_cols: str
) -> DataFrame:
    elapsed = F.col(dimension.period) - F.col(_LAST_ACTIVE)
    recency = {IS_ACTIVE: elapsed == 0}
    if dimension.idle:
        recency[dimension.idle] = elapsed
    return snapshots.withColumns(recency).select(*dimension.columns, *extra_cols)
