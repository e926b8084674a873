"""Period arithmetic. A period is either an integer year (or season) or a calendar date.

In Spark, ``column + 1`` and ``sequence`` natively support both types.
"""

import calendar
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

Period = int | date


def shift_period(period: Period, offset: int) -> Period:
    """Return ``period`` shifted forward by ``offset`` periods."""
    return period + (timedelta(days=offset) if isinstance(period, date) else offset)


def periods_between(first: Period, last: Period) -> int:
    """Return the difference ``last - first`` as a number of periods."""
    return (last - first).days if isinstance(first, date) else last - first


def period_range(first: Period, last: Period) -> list[Period]:
    """Return all periods from ``first`` to ``last``, inclusive."""
    return [
        shift_period(first, offset)
        for offset in range(periods_between(first, last) + 1)
    ]


def find_contiguous_ranges(periods: Iterable[Period]) -> list[tuple[Period, Period]]:
    """Group consecutive periods into sorted, inclusive ``(first, last)`` ranges."""
    ranges = []
    for period in sorted(set(periods)):
        is_consecutive = ranges and periods_between(ranges[-1][1], period) == 1
        ranges.append((ranges.pop()[0] if is_consecutive else period, period))
    return ranges


def parse_period(text: str) -> Period:
    """Parse a year such as ``2021`` or an ISO date such as ``2023-01-31``."""
    return int(text) if text.removeprefix("-").isdigit() else date.fromisoformat(text)


def month_start(day: date) -> date:
    """Return the first day of the month containing ``day``."""
    return day.replace(day=1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` to allow predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def is_in_periods(column: str, periods: Iterable[Period]) -> Column:
    """Test whether ``column`` is one of ``periods``.

    Unlike ``isin``, this supports any date. PySpark cannot convert dates before the year 1000,
    which appear in data from unset clocks.
    """
    literals = [
        f"date '{period}'" if isinstance(period, date) else str(period)
        for period in periods
    ]
    return F.expr(f"`{column}` in ({', '.join(literals)})" if literals else "false")


def each_period(first: Column, last: Column) -> Column:
    """Explode the inclusive range ``first`` to ``last`` into one row per period.

    Produces no rows when ``first > last``, where ``sequence`` alone would generate a descending
    range.
    """
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def period_ordinal(df: DataFrame, period_col: str) -> Column:
    """Convert a period column of ``df`` to an integer that increases by one per period."""
    is_date = isinstance(df.schema[period_col].dataType, DateType)
    return F.unix_date(period_col) if is_date else F.col(period_col)
