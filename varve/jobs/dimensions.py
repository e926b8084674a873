"""Loaders for the cumulative player and actor dimensions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.jobs.base import SnapshotLoad
from varve.jobs.histories import HistoryLoader
from varve.operators.cumulative import (
    Dimension,
    cumulate_at,
    cumulate_range_distributed,
    cumulate_step,
)
from varve.operators.fan_out import FanOut
from varve.operators.scd import SCD2Spec
from varve.plans import actors, players, tables
from varve.sources.table import Table, TableSpec, table_exists
from varve.sources.workspace import Scratch

# The two player load methods apply different rules, so their rows must not be mixed in one table.
PLAYER_LOAD_METHODS = {
    "stepwise": players.stepwise_activity,
    "backfill": players.backfill_activity,
}


@dataclass(frozen=True)
class DimensionSpec:
    """Table specs and transformation rules for a dimension and its SCD Type 2 history.

    ``steps`` indicates whether a snapshot can be built incrementally from the previous snapshot
    and the current period's facts.
    """

    spec: TableSpec
    dimension: Dimension
    to_activity: Callable[[DataFrame], DataFrame]
    history_spec: TableSpec
    history: SCD2Spec
    steps: bool = True


class DimensionLoader(SnapshotLoad):
    """Loader for cumulative dimension snapshots built from ``facts``."""

    period_type = int

    def __init__(
        self, facts: DataFrame, target_dir: str, dim_spec: DimensionSpec, origin: int
    ) -> None:
        self.table = Table(facts.sparkSession, target_dir, dim_spec.spec)
        self.origin = origin
        self._facts = facts
        self._target_dir = target_dir
        self._subject = dim_spec

    def build(self, first: int, last: int) -> DataFrame:
        facts = self._facts
        keys = self._subject.dimension.keys
        fan_out = FanOut.of(facts, last - first + 1, keys)
        # One shuffle by entity key serves both the per-period and cumulative aggregations. A hot
        # key would overload one task, so skewed facts are aggregated by period in a separate shuffle.
        if fan_out.even:
            facts = facts.repartition(*keys)
        return self._snapshots(self._subject.to_activity(facts), first, last, fan_out)

    def advance(self, previous_df: DataFrame, period: int) -> DataFrame:
        dim_spec = self._subject
        if not dim_spec.steps:
            return self.build(period, period)
        return cumulate_step(
            previous_df, dim_spec.to_activity(self._facts), dim_spec.dimension, period
        )

    def history(self, one_backfill: bool = False) -> HistoryLoader:
        """Create the loader that derives the SCD Type 2 history from the stored snapshots.

        Set ``one_backfill`` if a single backfill wrote all snapshots, to shuffle far fewer rows.
        """
        table_spec = self._subject.history_spec
        scd_spec = self._subject.history
        return HistoryLoader(
            self.table, self._target_dir, table_spec, scd_spec, one_backfill
        )

    def dependents(self) -> list[SnapshotLoad]:
        has_history = table_exists(
            self.table.spark, self._target_dir, self._subject.history_spec
        )
        return [self.history()] if has_history else []

    def repair(self, late_facts: DataFrame) -> None:
        """Update the snapshots and their SCD history for late-arriving facts.

        ``late_facts`` contains the key and period of each late fact. Only the affected entities
        are rebuilt, starting from the earliest affected period.
        """
        loaded_periods = self._periods_to_repair()
        dimension = self._subject.dimension
        keys = list(dimension.keys)
        period = F.col(dimension.period)
        late_facts = late_facts.filter(period <= loaded_periods[-1])
        (first_late_period,) = late_facts.agg(F.min(period)).first()
        if first_late_period is None:
            return
        affected_keys = late_facts.groupBy(keys).agg(F.min(period).alias("stale_from"))
        facts = self._facts.join(affected_keys, keys, "left_semi")
        with Scratch(self.table.spark) as scratch:
            activity = scratch.materialize(
                self._subject.to_activity(facts).join(affected_keys, keys)
            )
            start_expr = F.min(F.greatest(period, "stale_from")).alias(dimension.period)
            start_periods = (
                activity.filter(period <= loaded_periods[-1])
                .groupBy(keys)
                .agg(start_expr)
            )
            first = max(first_late_period, loaded_periods[0])
            last = loaded_periods[-1]
            fan_out = FanOut.of(facts, last - first + 1) if first < last else FanOut(1)
            rebuilt_df = self._snapshots(
                activity.drop("stale_from"), first, last, fan_out
            )
            self.table.upsert_from(rebuilt_df, start_periods)
        self._corrected(first_late_period)

    def _snapshots(
        self, activity: DataFrame, first: int, last: int, fan_out: FanOut
    ) -> DataFrame:
        """Build snapshots from ``activity``, using ``fan_out`` to partition multi-period ranges."""
        dimension = self._subject.dimension
        if first == last:
            return cumulate_at(activity, dimension, last)
        return cumulate_range_distributed(activity, dimension, first, last, fan_out)


def create_players_loader(
    seasons: DataFrame, target_dir: str, method: str = "stepwise"
) -> DimensionLoader:
    """Create the loader for ``players`` using one of the ``PLAYER_LOAD_METHODS``.

    The table records its load method; requesting a different one raises ``MethodConflictError``.
    """
    dim_spec = DimensionSpec(
        tables.PLAYERS,
        players.DIMENSION,
        PLAYER_LOAD_METHODS[method],
        tables.PLAYERS_SCD,
        players.STATE_HISTORY,
        steps=method == "stepwise",
    )
    loader = DimensionLoader(seasons, target_dir, dim_spec, players.FIRST_SEASON)
    loader.table.claim(method)
    return loader


def actors_load(
    credits: DataFrame, target_dir: str, since: int = actors.FIRST_YEAR
) -> DimensionLoader:
    """Create the loader for ``actors``, with film histories starting in the year ``since``."""
    dim_spec = DimensionSpec(
        tables.ACTORS,
        actors.DIMENSION,
        lambda facts: actors.build_yearly_activity(facts, since),
        tables.ACTORS_HISTORY_SCD,
        actors.STATE_HISTORY_WITH_NAME,
    )
    return DimensionLoader(credits, target_dir, dim_spec, since)
