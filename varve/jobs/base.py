"""Base classes and helpers for loading tables by period."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from varve.errors import InvalidPeriod, MissingPeriod
from varve.functions.periods import (
    Period,
    period_range,
    shift_period,
    find_contiguous_ranges,
)
from varve.sources.table import Table

ProgressCallback = Callable[[str, Period], None]


def log_progress(table_name: str, period: Period) -> None:
    """Log that a period has been loaded. This is the default progress callback."""
    logging.getLogger(__name__).info("%s is loaded for %s", table_name, period)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], None]]) -> None:
    """Run independent jobs concurrently to make use of otherwise idle cores.

    If a job fails, its exception is raised after the remaining jobs finish.
    """
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]:
            future.result()


class PeriodLoad(ABC):
    """Base class for loaders that support range backfills and incremental loads by period.

    Attributes:
        period_type: ``int`` for years and seasons, ``date`` for days.
        origin: The first period of the table's history, if defined.
    """

    table: Table
    period_type: type
    origin: Period | None = None

    @abstractmethod
    def finished(self) -> list[Period]:
        """Return the fully loaded periods in ascending order."""

    @abstractmethod
    def backfill(self, first: Period, last: Period) -> None:
        """Load ``first`` through ``last`` in a single run, directly from the source facts."""

    @abstractmethod
    def load(self, period: Period) -> None:
        """Load one period incrementally, using only stored data and that period's facts."""

    def missing(self, last: Period) -> list[Period]:
        """Return the missing periods from the earliest loaded period through ``last``."""
        self._check_range(last, last)
        loaded_periods = set(self.finished())
        first = min(loaded_periods, default=last)
        return [
            period
            for period in period_range(first, last)
            if period not in loaded_periods
        ]

    def catch_up(
        self, last: Period, on_loaded: ProgressCallback = log_progress
    ) -> None:
        """Load the missing periods in order. Call again to resume after an interruption.

        An empty table is backfilled instead, from ``origin`` if set, otherwise for ``last`` only.
        """
        if not self.finished():
            self.backfill(last if self.origin is None else self.origin, last)
            on_loaded(self.table.spec.name, last)
        for period in self.missing(last):
            self.load(period)
            on_loaded(self.table.spec.name, period)

    def _check_range(self, first: Period, last: Period) -> None:
        name = self.table.spec.name
        if not all(isinstance(period, self.period_type) for period in (first, last)):
            raise InvalidPeriod(
                f"the periods of {name} are of type {self.period_type.__name__}"
            )
        if first > last:
            raise InvalidPeriod(f"{name} cannot be loaded from {first} back to {last}")
        if self.origin is not None and first < self.origin:
            raise InvalidPeriod(
                f"{name} begins with {self.origin}, so it cannot hold {first}"
            )


class SnapshotLoad(PeriodLoad):
    """Base loader for tables with a full snapshot per period, derived from the previous one."""

    @abstractmethod
    def build(self, first: Period, last: Period) -> DataFrame:
        """Build the snapshots for ``first`` through ``last`` from the source facts alone."""

    @abstractmethod
    def advance(self, previous_df: DataFrame, period: Period) -> DataFrame:
        """Build the snapshot for ``period`` from the previous period's snapshot."""

    def dependents(self) -> list["SnapshotLoad"]:
        """Return the loaders for existing downstream tables."""
        return []

    def finished(self) -> list[Period]:
        return self.table.partitions()

    def backfill(self, first: Period, last: Period) -> None:
        self._check_range(first, last)
        # Each task explodes its entities into its assigned periods. Only the compact pre-explode
        # state is shuffled, never the snapshots, which grow quadratically with the range.
        self.table.replace(
            self.build(first, last), period_range(first, last), regroup=False
        )

    def prepare(self, period: Period) -> None:
        """Backfill the previous snapshot needed to load ``period``. No-op for the origin."""
        if period != self.origin:
            self.backfill(shift_period(period, -1), shift_period(period, -1))

    def load(self, period: Period) -> None:
        """Load one period. Reloading also recomputes later snapshots and downstream tables."""
        self._check_range(period, period)
        is_reload = period in self.finished()
        self._step(period)
        if is_reload:
            self.renew(shift_period(period, 1))
            self._corrected(period)

    def renew(self, first: Period) -> None:
        """Recompute the loaded periods from ``first`` onward. Rerun if interrupted.

        Each period is loaded incrementally if the previous one exists, and backfilled otherwise.
        """
        loaded_periods = self.finished()
        for start, end in find_contiguous_ranges(
            period for period in loaded_periods if period >= first
        ):
            if shift_period(start, -1) in loaded_periods:
                self._step(start)
            else:
                self.backfill(start, start)
            for period in period_range(shift_period(start, 1), end):
                self._step(period)

    def _step(self, period: Period) -> None:
        """Build and write one snapshot from the previous one.

        Only the origin starts from an empty snapshot; doing so later would lose all history.
        """
        previous_df = self.table.read(
            [] if period == self.origin else [shift_period(period, -1)]
        )
        self.table.replace(self.advance(previous_df, period), [period])

    def _corrected(self, first: Period) -> None:
        for dependent in self.dependents():
            dependent.renew(first)

    def _periods_to_repair(self) -> list[Period]:
        if not (loaded_periods := self.finished()):
            raise MissingPeriod(f"{self.table.spec.name} has no snapshot to repair")
        return loaded_periods
