"""Loaders for the SCD Type 2 history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.periods import each_period, period_range
from varve.jobs.base import SnapshotLoad
from varve.operators import scd
from varve.operators.cumulative import derive_backfilled_spans
from varve.operators.fan_out import repartition_for_window
from varve.operators.spans import END, START, as_spans, clip
from varve.plans import actors, players, tables
from varve.sources.ledger import Ledger
from varve.sources.table import Table, TableSpec
from varve.sources.workspace import Scratch, materialize


class HistoryLoader(SnapshotLoad):
    """Loader that writes a full SCD history per as-of year, so every version stays queryable.

    ``states`` is either a dimension snapshot table or a DataFrame of state spans.
    ``one_backfill`` indicates that a single backfill wrote the entire snapshot table.
    """

    period_type = int

    def __init__(
        self,
        states: Table | DataFrame,
        target_dir: str,
        spec: TableSpec,
        history: scd.SCD2Spec,
        one_backfill: bool = False,
    ) -> None:
        spark = states.spark if isinstance(states, Table) else states.sparkSession
        self.table = Table(spark, target_dir, spec)
        self._states = states
        self._history = history
        self._one_backfill = one_backfill

    def build(self, first: int, last: int) -> DataFrame:
        scd_spec = self._history
        version_col = self.table.spec.partition
        spans = self._spans(None, last)
        if isinstance(self._states, Table):
            projected_df = spans.select(
                *scd_spec.keys, *scd_spec.carried, *scd_spec.tracked, START, END
            )
            spans = repartition_for_window(projected_df, scd_spec.keys)
            if self._one_backfill:
                spans = derive_backfilled_spans(
                    spans, scd_spec.keys, self._states.partitions()[0], last
                )
        intervals = scd.collapse_spans(spans, scd_spec)
        # Derive each earlier version by truncating the latest intervals at its as-of year.
        versions = each_period(F.greatest(scd_spec.start, F.lit(first)), F.lit(last))
        return intervals.withColumn(version_col, versions).withColumn(
            scd_spec.end, F.least(scd_spec.end, version_col)
        )

    def advance(self, previous_df: DataFrame, period: int) -> DataFrame:
        merged_df = scd.merge_scd2_snapshot(
            previous_df, self._spans(period, period), self._history, period
        )
        return merged_df.withColumn(self.table.spec.partition, F.lit(period))

    def _spans(self, first: int | None, last: int) -> DataFrame:
        """Return state spans for the range. Raises ``MissingPeriod`` on a missing snapshot."""
        if isinstance(self._states, DataFrame):
            return clip(self._states, first, last)
        if first is None:
            first = min([last, *self._states.partitions()])
        return as_spans(
            self._states.read(period_range(first, last)), self._states.spec.partition
        )


def create_player_history_loader(
    states: Table | DataFrame, target_dir: str
) -> HistoryLoader:
    """Create the loader for ``players_scd`` (scoring class and active status)."""
    return HistoryLoader(states, target_dir, tables.PLAYERS_SCD, players.STATE_HISTORY)


def create_profile_history_loader(spans: DataFrame, target_dir: str) -> HistoryLoader:
    """Create the loader for ``player_profiles_scd`` (height, college, country in seasons played)."""
    return HistoryLoader(
        spans, target_dir, tables.PLAYER_PROFILES_SCD, players.PROFILE_HISTORY
    )


def create_actor_history_loader(
    states: Table | DataFrame, target_dir: str
) -> HistoryLoader:
    """Create the loader for ``actors_history_scd`` (quality class, active status and name)."""
    return HistoryLoader(
        states, target_dir, tables.ACTORS_HISTORY_SCD, actors.STATE_HISTORY_WITH_NAME
    )


class ActorStates:
    """Loader for ``actor_states``, a single SCD history as of a fixed year, updated in place."""

    def __init__(self, spark: SparkSession, target_dir: str, as_of: int) -> None:
        self.table = Ledger(spark, target_dir, tables.ACTOR_STATES)
        self.table.layers.claim(f"batch loads as of {as_of}")
        self._as_of = as_of

    def build(self, credits: DataFrame) -> None:
        """Build and write the history of every actor in ``credits``."""
        self.table.append(self._history(credits))

    def restate(self, credits: DataFrame, late_credits: DataFrame) -> DataFrame:
        """Rebuild the history of each actor in ``late_credits`` from all of their ``credits``.

        Only actors whose history changed are written. Returns the ``removed`` and ``added``
        intervals. A rerun returns no rows.
        """
        in_range = F.col("year").between(actors.FIRST_YEAR, self._as_of)
        affected_actors = (
            late_credits.filter(in_range).select("actorid").dropna().distinct()
        )
        with Scratch(credits.sparkSession) as scratch:
            affected_credits = credits.join(affected_actors, "actorid", "left_semi")
            rebuilt_df = scratch.materialize(self._history(affected_credits))
            existing_df = self.table.look_up(rebuilt_df.select("actorid"))
            changes = materialize(
                scd.diff_intervals(
                    existing_df, rebuilt_df, actors.STATE_HISTORY.columns
                )
            )
            if not changes.isEmpty():
                self.table.append(rebuilt_df.join(changes, "actorid", "left_semi"))
        return changes

    def _history(self, credits: DataFrame) -> DataFrame:
        return actors.build_state_history(
            actors.build_yearly_activity(credits), self._as_of
        )
