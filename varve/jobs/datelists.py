"""Loaders for the daily date-list snapshots."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.periods import is_in_periods, period_range
from varve.jobs.base import SnapshotLoad
from varve.operators.datelist import (
    DateListSpec,
    datelist_range,
    datelist_step,
    union_dates,
)
from varve.operators.fan_out import FanOut, own_days
from varve.operators.joins import full_outer_join_by_key
from varve.plans import tables, traffic
from varve.sources.table import COPY_COLUMN, Table
from varve.sources.workspace import Scratch, materialize


class DateListLoader(SnapshotLoad):
    """Loader for daily snapshots of each key's active dates since ``origin``.

    ``to_date_lists(hits, first, last)`` aggregates hits into date lists for a date range.
    """

    period_type = date

    def __init__(
        self,
        table: Table,
        layout: DateListSpec,
        hits: DataFrame,
        to_date_lists: Callable[[DataFrame, date, date], DataFrame],
        origin: date,
    ) -> None:
        self.table = table
        self.origin = origin
        self._layout = layout
        self._hits = hits
        self._to_lists = to_date_lists

    def build(self, first: date, last: date) -> DataFrame:
        date_lists = self._to_lists(self._hits, self.origin, last)
        if first == last:
            return date_lists.withColumn(self._layout.as_of, F.lit(last))
        return self._snapshots(date_lists, period_range(first, last)).drop(COPY_COLUMN)

    def backfill(self, first: date, last: date) -> None:
        if first == last:
            super().backfill(first, last)
            return
        self._check_range(first, last)
        days = period_range(first, last)
        with Scratch(self.table.spark) as scratch:
            # Materialize the date lists because both task sizing and the fan-out read them.
            date_lists = scratch.materialize(
                self._to_lists(self._hits, self.origin, last)
            )
            self.table.replace(self._snapshots(date_lists, days), days, regroup=False)

    def advance(self, previous_df: DataFrame, period: date) -> DataFrame:
        active_df = self._to_lists(self._hits, period, period)
        return datelist_step(previous_df, active_df, self._layout, period)

    def repair(self, late_hits: DataFrame) -> DataFrame:
        """Merge the dates from ``late_hits`` into every affected snapshot.

        Only the latest snapshot is read, since earlier date lists are prefixes of its lists.
        Returns the changed rows with ``action`` set to inserted or updated. A rerun returns no rows.
        """
        loaded_days = self._periods_to_repair()
        with Scratch(self.table.spark) as scratch:
            repaired_lists = scratch.materialize(
                self._with_late_days(late_hits, loaded_days[-1])
            )
            changed_lists = materialize(
                repaired_lists.filter(F.col("changed_from").isNotNull())
            )
            self._rewrite(
                repaired_lists, changed_lists.agg(F.min("changed_from")).first()[0]
            )

        as_of = F.col(self._layout.as_of)
        action = F.when(as_of >= F.col("known_from"), "updated").otherwise("inserted")
        changed_df = self._snapshots(changed_lists, loaded_days).filter(
            as_of >= F.col("changed_from")
        )
        return changed_df.select(*self.table.schema.names, action.alias("action"))

    def remove(self, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` from every snapshot, using its columns as join keys."""
        latest_df = self.table.read(self._periods_to_repair()[-1:]).drop(
            self._layout.as_of
        )
        first_day = F.min(F.get(self._layout.dates, 0))
        (changed_from,) = (
            latest_df.join(keys_df, keys_df.columns, "left_semi").agg(first_day).first()
        )
        self._rewrite(
            latest_df.join(keys_df, keys_df.columns, "left_anti"), changed_from
        )

    def _rewrite(self, date_lists: DataFrame, first: date | None) -> None:
        """Rebuild the stored snapshots from ``first`` onward using the complete ``date_lists``."""
        if first is None:
            return
        *earlier_days, latest_day = (day for day in self.finished() if day >= first)
        # Write the latest snapshot last so that a retry after a failure detects the same changes.
        if earlier_days:
            snapshots = self._snapshots(date_lists, earlier_days)
            self.table.replace(snapshots, earlier_days, regroup=False, atomic=False)
        self.table.replace(
            date_lists.withColumn(self._layout.as_of, F.lit(latest_day)), [latest_day]
        )

    def _with_late_days(self, late_hits: DataFrame, latest_day: date) -> DataFrame:
        """Return the merged date lists with each key's earliest stored and earliest new date."""
        layout = self._layout
        late_lists = self._to_lists(late_hits, self.origin, latest_day)
        old_dates = F.col("old")[layout.dates]
        new_dates = F.col("new")[layout.dates]
        return full_outer_join_by_key(
            self.table.read([latest_day]), late_lists, layout.keys
        ).select(
            *layout.keys,
            union_dates(old_dates, new_dates).alias(layout.dates),
            F.array_min(old_dates).alias("known_from"),
            F.array_min(
                F.coalesce(F.array_except(new_dates, old_dates), new_dates)
            ).alias("changed_from"),
        )

    def _snapshots(self, date_lists: DataFrame, days: list[date]) -> DataFrame:
        layout = self._layout
        fan_out = FanOut.of(date_lists, len(days)).widened(len(days))
        # Each date list yields one row per day, so duplicate keys can be detected before exploding.
        row_num = F.row_number().over(
            Window.partitionBy(*layout.keys).orderBy(layout.dates)
        )
        partitioned_df = fan_out.deal(
            date_lists.withColumn(COPY_COLUMN, row_num), layout.keys
        )
        snapshots = datelist_range(partitioned_df, layout, days[0], days[-1], own_days)
        filtered_df = snapshots.filter(is_in_periods(layout.as_of, days))
        return filtered_df.select(*date_lists.columns, layout.as_of, COPY_COLUMN)


def create_user_devices_loader(
    hits: DataFrame,
    devices: DataFrame,
    target_dir: str,
    since: date = traffic.FIRST_DAY,
) -> DateListLoader:
    """Create the loader for ``user_devices_cumulated`` (active dates per user and browser)."""

    def to_date_lists(hits_df: DataFrame, first: date, last: date) -> DataFrame:
        return traffic.build_browser_datelists(hits_df, devices, first, last)

    table = Table(hits.sparkSession, target_dir, tables.USER_DEVICES_CUMULATED)
    return DateListLoader(table, traffic.BROWSER_LISTS, hits, to_date_lists, since)


def hosts_load(
    hits: DataFrame, target_dir: str, since: date = traffic.FIRST_DAY
) -> DateListLoader:
    """Create the loader for ``hosts_cumulated`` (active dates per host and user)."""
    table = Table(hits.sparkSession, target_dir, tables.HOSTS_CUMULATED)
    return DateListLoader(table, traffic.HOST_LISTS, hits, traffic.host_lists, since)
