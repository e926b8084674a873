"""Operators on spans: rows that are valid from ``span_start`` through ``span_end`` inclusive.

Using spans keeps an operator's cost proportional to the number of changes rather than to the
number of periods between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from varve.functions.periods import Period, each_period

START = "span_start"
END = "span_end"


def ordered_window(keys: Sequence[str], period: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``period``.

    Partitions stay small as long as each key has one row per period.
    """
    return Window.partitionBy(*keys).orderBy(period)


def cumulative_window(keys: Sequence[str], period: str) -> WindowSpec:
    """Return an ``ordered_window`` framed from the first row through the current row."""
    return ordered_window(keys, period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def as_spans(snapshots: DataFrame, period: str) -> DataFrame:
    """Convert each row to a span that starts and ends in its ``period``."""
    return snapshots.withColumns({START: F.col(period), END: F.col(period)}).drop(
        period
    )


def clip(
    spans: DataFrame, first: Period | None = None, last: Period | None = None
) -> DataFrame:
    """Clip spans to the range ``first`` through ``last``, dropping those entirely outside it."""
    if first is not None:
        spans = spans.filter(F.col(END) >= first)
    if last is not None:
        spans = spans.filter(F.col(START) <= last).withColumn(
            END, F.least(END, F.lit(last))
        )
    if first is not None:
        spans = spans.withColumn(START, F.greatest(START, F.lit(first)))
    return spans


def explode_spans(spans: DataFrame, period: str) -> DataFrame:
    """Explode each span into one row per period, adding the column named by ``period``."""
    return spans.withColumn(period, each_period(F.col(START), F.col(END)))


def fill_periods(
    df: DataFrame, keys: Sequence[str], period: str, last: Period
) -> DataFrame:
    """Add null-valued rows for missing periods, from each key's first period through ``last``.

    ``df`` must have at most one row per key and period.
    """
    span_end = F.least(
        F.lead(period).over(ordered_window(keys, period)) - 1, F.lit(last)
    )
    spans = df.withColumn(END, span_end).withColumnRenamed(period, START)
    value_cols = [name for name in df.columns if name not in (*keys, period)]
    is_original = F.col(period) == F.col(START)
    return explode_spans(spans, period).select(
        *keys,
        period,
        *(F.when(is_original, F.col(name)).alias(name) for name in value_cols),
    )


def compute_coverage(
    spans: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each key's timeline at every span boundary and compute the coverage of each segment.

    ``covering`` counts the spans that cover the segment, possibly 0, and ``opened`` counts those
    that start with it. Each column in ``sum_cols`` is summed over the covering spans. Only one
    aggregated row per key and boundary is sorted, so any number of spans may share a key.
    """
    bound_type = spans.schema[START].dataType
    # Widen integer bounds because end + 1 could overflow their type.
    end = F.col(END) if isinstance(bound_type, DateType) else F.col(END).cast("bigint")

    def build_delta(boundary: Column, sign: int) -> Column:
        signed_values = ((F.col(name) * sign).alias(name) for name in sum_cols)
        return F.struct(
            boundary.alias(START), F.lit(sign).alias("covering"), *signed_values
        )

    running_cols = ["covering", *sum_cols]
    return (
        spans.select(
            *keys,
            F.inline(F.array(build_delta(F.col(START), 1), build_delta(end + 1, -1))),
        )
        .groupBy(*keys, START)
        .agg(
            F.count_if(F.col("covering") == 1).alias("opened"),
            *(F.sum(name).alias(name) for name in running_cols),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window(keys, START))
                for name in running_cols
            }
        )
        .withColumn(END, F.lead(START).over(ordered_window(keys, START)) - 1)
        .filter(F.col(END).isNotNull())
        .withColumns({bound: F.col(bound).cast(bound_type) for bound in (START, END)})
    )
