"""Load monthly host activity arrays and daily visitor sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.periods import is_in_periods, month_start, period_range
from varve.jobs.base import PeriodLoad
from varve.operators.reduced import (
    build_monthly_arrays,
    monthly_arrays_step,
    upsert_slots,
)
from varve.plans import tables, traffic
from varve.plans.traffic import HOST_ARRAYS
from varve.sources.files import PeriodLog
from varve.sources.table import Table
from varve.sources.workspace import materialize


class HostActivityLoader(PeriodLoad):
    """Daily loader for ``host_activity_reduced``, which is partitioned by month.

    An array slot of 0 can mean either no activity or a day that was never loaded, so loaded days
    are tracked in a separate log. Each month's arrays extend to its latest loaded day. A table
    maintained by a streaming job has no such log and is rejected with ``SchemaMismatchError``.
    """

    period_type = date

    def __init__(self, hits: DataFrame, target_dir: str) -> None:
        self.table = Table(hits.sparkSession, target_dir, tables.HOST_ACTIVITY_REDUCED)
        self._hits = hits
        self._days = PeriodLog(self.table.folder / "_days")

    def finished(self) -> list[date]:
        return self._days.periods()

    def backfill(self, first: date | None, last: date) -> None:
        """Rebuild monthly partitions from the month of ``first`` through ``last``.

        If ``first`` is None, start from the month of the earliest hit. Days already loaded after
        ``last`` in the same month are also rebuilt rather than dropped.
        """
        self._check_range(first or last, last)
        last = last.replace(day=max(last.day, self._widths().get(month_start(last), 0)))
        months = _distinct_months(period_range(first, last)) if first else None
        daily = traffic.aggregate_host_daily(
            self._hits, months[0] if months else None, last
        )
        replaced_months = self.table.replace(
            build_monthly_arrays(daily, HOST_ARRAYS, last), months
        )
        self._days.add(
            period_range(min(replaced_months, default=month_start(last)), last)
        )

    def load(self, period: date) -> None:
        """Upsert one day into its month partition. Days may be rerun, skipped or out of order."""
        self._check_range(period, period)
        month = month_start(period)
        arrays = monthly_arrays_step(
            self.table.read_existing([month]),
            traffic.aggregate_host_daily(self._hits, period, period),
            HOST_ARRAYS,
            period,
            self._widths().get(month, 0),
        )
        self.table.replace(arrays, [month])
        self._days.add([period])

    def restate(self, first: date, last: date) -> DataFrame:
        """Apply late-arriving hits to the loaded days from ``first`` through ``last``.

        Distinct visitor counts are not additive, so each day is recomputed. Only rows with a
        changed slot are upserted. Returns the before and after values of the changed slots, so a
        rerun returns no rows.
        """
        days = [day for day in self.finished() if first <= day <= last]
        existing = self.table.read_existing(_distinct_months(days))
        slot = F.dayofmonth("day")
        changes = materialize(
            traffic.aggregate_host_daily(self._hits, first, last)
            .filter(is_in_periods("day", days))
            .withColumn("month", F.trunc("day", "month"))
            .join(existing, HOST_ARRAYS.grain, "left")
            .select(
                "host",
                "day",
                F.zeroifnull(F.try_element_at("hit_array", slot)).alias("hits_before"),
                F.col("hits").alias("hits_after"),
                F.zeroifnull(F.try_element_at("unique_visitors", slot)).alias(
                    "visitors_before"
                ),
                F.col("visitors").alias("visitors_after"),
            )
            .filter("hits_before != hits_after or visitors_before != visitors_after")
        )
        if days:
            self.table.upsert(
                self._corrected(existing, changes, _distinct_months(days))
            )
        return changes

    def recount(self, hosts: DataFrame) -> None:
        """Recompute all loaded days for ``hosts``, dropping host-month rows with no hits left."""
        days = self.finished()
        if not days:
            return
        months = _distinct_months(days)
        host_hits = self._hits.join(hosts, "host", "left_semi")
        daily = traffic.aggregate_host_daily(host_hits, days[0], days[-1]).filter(
            is_in_periods("day", days)
        )
        recomputed = upsert_slots(
            self.table.read([]), daily, HOST_ARRAYS, self._width_of(months)
        )
        unaffected = self.table.read_existing(months).join(hosts, "host", "left_anti")
        self.table.replace(unaffected.unionByName(recomputed), months)

    def _corrected(
        self, existing: DataFrame, changes: DataFrame, months: list[date]
    ) -> DataFrame:
        daily = changes.withColumnsRenamed(
            {"hits_after": "hits", "visitors_after": "visitors"}
        )
        affected_keys = daily.select("host", F.trunc("day", "month").alias("month"))
        affected_rows = existing.join(affected_keys, HOST_ARRAYS.grain, "left_semi")
        return upsert_slots(affected_rows, daily, HOST_ARRAYS, self._width_of(months))

    def _width_of(self, months: list[date]) -> Column:
        widths = self._widths()
        width_map = F.map_from_arrays(
            F.lit(months), F.lit([widths[month] for month in months])
        )
        return width_map[F.col("month")]

    def _widths(self) -> dict[date, int]:
        """Return each month's array length, which equals its latest loaded day of the month."""
        return {month_start(day): day.day for day in self.finished()}


def write_visitor_sketches(
    hits: DataFrame,
    target_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> Table:
    """Write ``host_visitor_sketches``, used to estimate distinct visitors over any set of days."""
    table = Table(hits.sparkSession, target_dir, tables.HOST_VISITOR_SKETCHES)
    table.replace(traffic.build_host_sketches(hits, first, last))
    return table


def _distinct_months(days: list[date]) -> list[date]:
    return sorted({month_start(day) for day in days})
