"""Type 2 slowly changing dimensions (SCD2): one interval per entity and run of unchanged values.

Both interval bounds are inclusive. Intervals are never open-ended: an interval is current when it
ends in the latest period of the history.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.periods import Period, period_ordinal, shift_period
from varve.operators.joins import full_outer_join_by_key
from varve.operators.spans import (
    END,
    START,
    as_spans,
    clip,
    compute_coverage,
    cumulative_window,
    ordered_window,
)


@dataclass(frozen=True)
class SCD2Spec:
    """The column layout of an SCD2 table.

    Attributes:
        keys: columns that identify an entity.
        tracked: columns whose changes open a new interval. Comparison is null-safe.
        start, end: names of the interval bound columns, which hold years or dates.
        carried: descriptive columns. A backfill opens a new interval when they change; an
            incremental merge overwrites them on the current interval instead.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    start: str
    end: str
    carried: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names of the SCD2 table."""
        return [*self.keys, *self.carried, *self.tracked, self.start, self.end]

    def spans(self, intervals: DataFrame) -> DataFrame:
        """Rename the bounds of ``intervals`` to the column names the span operators expect."""
        return intervals.withColumnsRenamed({self.start: START, self.end: END})


def collapse_spans(
    spans: DataFrame,
    history: SCD2Spec,
    bridge_gaps: bool = False,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge each entity's consecutive spans with equal values into intervals.

    An entity's spans must not overlap. A gap between spans closes the interval unless
    ``bridge_gaps`` is set. ``measures`` are aggregates over each interval's spans. The windows
    and the aggregation share one shuffle and one sort.
    """
    value_cols = [*history.carried, *history.tracked]
    window = ordered_window(history.keys, START)
    continues_run = F.lag(F.struct(*value_cols)).over(window) == F.struct(*value_cols)
    if not bridge_gaps:
        continues_run &= F.lag(END).over(window) + 1 == F.col(START)
    return (
        spans.withColumn("opens", F.when(continues_run, None).otherwise(F.col(START)))
        .withColumn(
            history.start, F.max("opens").over(cumulative_window(history.keys, START))
        )
        .groupBy(*history.keys, *value_cols, history.start)
        .agg(
            F.max(END).alias(history.end),
            *(measure.alias(name) for name, measure in (measures or {}).items()),
        )
    )


def backfill(
    snapshots: DataFrame,
    history: SCD2Spec,
    period: str,
    as_of: Period,
    bridge_gaps: bool = False,
) -> DataFrame:
    """Build the SCD2 history through ``as_of`` from one row per entity and ``period``."""
    return collapse_spans(
        clip(as_spans(snapshots, period), last=as_of), history, bridge_gaps
    )


def merge_scd2_snapshot(
    previous: DataFrame, snapshot: DataFrame, history: SCD2Spec, period: Period
) -> DataFrame:
    """Merge the snapshot for ``period`` into the history as of the previous period.

    A current interval is extended if its tracked values are unchanged. A changed, new or
    returning entity opens a new interval. An entity missing from the snapshot keeps its interval
    unchanged. Closed intervals are copied without a shuffle.
    """
    previous = previous.select(history.columns)
    is_current = F.col(history.end) >= shift_period(period, -1)
    joined = full_outer_join_by_key(
        previous.filter(is_current),
        snapshot.select(*history.keys, *history.carried, *history.tracked),
        history.keys,
    )
    old = F.col("old")
    new = F.col("new")
    load_period = F.lit(period)

    def get_tracked(record: Column) -> list[Column]:
        return [record[name].alias(name) for name in history.tracked]

    def build_interval(record: Column, start: Column, end: Column) -> Column:
        return F.struct(
            *get_tracked(record), start.alias(history.start), end.alias(history.end)
        )

    is_unchanged = (
        old.isNotNull()
        & new.isNotNull()
        & (F.struct(get_tracked(old)) == F.struct(get_tracked(new)))
    )
    old_interval = build_interval(
        old,
        old[history.start],
        F.when(is_unchanged, load_period).otherwise(old[history.end]),
    )
    new_interval = build_interval(new, load_period, load_period)
    intervals = (
        F.when(old.isNull(), F.array(new_interval))
        .when(new.isNull() | is_unchanged, F.array(old_interval))
        .otherwise(F.array(old_interval, new_interval))
    )
    carried_cols = [
        F.when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
        for name in history.carried
    ]
    merged = joined.select(*history.keys, *carried_cols, F.inline(intervals))
    return previous.filter(~is_current).unionByName(merged)


def lookup_as_of(
    facts: DataFrame,
    intervals: DataFrame,
    history: SCD2Spec,
    as_of_col: str,
    bin_width: int = 4,
) -> DataFrame:
    """Add each entity's tracked values as of ``as_of_col`` to its facts, or nulls if unmatched.

    This point-in-time join is keyed by entity and by bins of ``bin_width`` periods. Each fact is
    therefore compared with at most that many intervals, and a hot key is spread across its bins.
    """

    def get_bin(df: DataFrame, period: str) -> Column:
        return F.floor(period_ordinal(df, period) / bin_width)

    bins = F.sequence(
        get_bin(intervals, history.start), get_bin(intervals, history.end)
    )
    binned_intervals = intervals.withColumn("_bin", F.explode(bins)).alias("valid")
    key_conditions = [
        F.col(f"fact.{name}") == F.col(f"valid.{name}")
        for name in [*history.keys, "_bin"]
    ]
    range_condition = F.col(f"fact.{as_of_col}").between(
        F.col(f"valid.{history.start}"), F.col(f"valid.{history.end}")
    )
    return (
        facts.withColumn("_bin", get_bin(facts, as_of_col))
        .alias("fact")
        .join(binned_intervals, [*key_conditions, range_condition], "left")
        .select("fact.*", *(f"valid.{name}" for name in history.tracked))
        .drop("_bin")
    )


def find_gaps_and_overlaps(intervals: DataFrame, history: SCD2Spec) -> DataFrame:
    """Find the period ranges in each entity's history that are not covered exactly once.

    Returns one row per run of periods with the same number of ``covering_intervals``, using the
    bound column names from ``history``. ``problem`` is ``gap`` or ``overlap``.
    """
    invalid_segments = compute_coverage(history.spans(intervals), history.keys).filter(
        F.col("covering") != 1
    )
    coverage_spec = SCD2Spec(history.keys, ("covering",), history.start, history.end)
    return collapse_spans(invalid_segments, coverage_spec).select(
        *history.keys,
        history.start,
        history.end,
        F.col("covering").cast("int").alias("covering_intervals"),
        F.when(F.col("covering") == 0, "gap").otherwise("overlap").alias("problem"),
    )


def diff_intervals(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the intervals that differ between two histories, with ``action`` removed or added."""
    net_count = F.col("balance")
    return (
        old.select(*columns, F.lit(-1).alias("balance"))
        .unionByName(new.select(*columns, F.lit(1).alias("balance")))
        .groupBy(*columns)
        .agg(F.sum(net_count).alias("balance"))
        .filter(net_count != 0)
        .select(
            *columns,
            F.when(net_count < 0, "removed").otherwise("added").alias("action"),
        )
    )
