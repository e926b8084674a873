"""Access to the sources, tables and loaders for a pair of source and target directories."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from varve.errors import MissingPeriod
from varve.jobs.base import PeriodLoad
from varve.jobs.datelists import hosts_load, create_user_devices_loader
from varve.jobs.dimensions import actors_load, create_players_loader
from varve.jobs.histories import (
    create_actor_history_loader,
    create_player_history_loader,
    create_profile_history_loader,
)
from varve.jobs.host_activity import HostActivityLoader
from varve.jobs.purge import exclude_purged_users
from varve.plans import players, tables, traffic
from varve.sources.raw import read_source
from varve.sources.table import Table, TableSpec

YEARLY_TABLES = (
    "players",
    "actors",
    "players_scd",
    "actors_history_scd",
    "player_profiles_scd",
)
DAILY_TABLES = ("user_devices_cumulated", "hosts_cumulated", "host_activity_reduced")


@dataclass(frozen=True)
class Warehouse:
    """Locations of the raw sources and target tables, along with load options.

    Attributes:
        since: start date of the date lists.
        landed: whether to read hits from ``web_events_by_day`` instead of the raw log.
        method: load method for ``players``. Defaults to the table's existing method, or stepwise
            for a new table.
    """

    spark: SparkSession
    source_dir: str
    target_dir: str
    since: date = traffic.FIRST_DAY
    landed: bool = False
    method: str | None = None

    def source(self, name: str) -> DataFrame:
        """Read a raw source and validate it against its declared schema."""
        return read_source(self.spark, self.source_dir, name)

    def table(self, spec: TableSpec) -> Table:
        """Return a target table, creating it if it does not exist."""
        return Table(self.spark, self.target_dir, spec)

    @cached_property
    def hits(self) -> DataFrame:
        """Web hits used as input to the daily loads, excluding purged users."""
        if not self.landed:
            return exclude_purged_users(self.source("web_events"), self.target_dir)
        landing_table = self.table(tables.WEB_EVENTS_BY_DAY)
        if not landing_table.partitions():
            raise MissingPeriod(
                f"no hits have been landed in {landing_table.folder.path}"
            )
        return exclude_purged_users(landing_table.read(), self.target_dir)

    def load_of(self, table_name: str) -> PeriodLoad:
        """Return the loader for a table in ``YEARLY_TABLES`` or ``DAILY_TABLES``."""
        target_dir = self.target_dir
        match table_name:
            case "players":
                seasons = self.source("player_seasons")
                method = (
                    self.method or self.table(tables.PLAYERS).method() or "stepwise"
                )
                return create_players_loader(seasons, target_dir, method)
            case "actors":
                return actors_load(self.source("actor_films"), target_dir)
            case "players_scd":
                return create_player_history_loader(
                    self.table(tables.PLAYERS), target_dir
                )
            case "actors_history_scd":
                return create_actor_history_loader(
                    self.table(tables.ACTORS), target_dir
                )
            case "player_profiles_scd":
                spans = players.build_profile_spans(self.source("player_seasons"))
                return create_profile_history_loader(spans, target_dir)
            case "user_devices_cumulated":
                return create_user_devices_loader(
                    self.hits, self.source("devices"), target_dir, self.since
                )
            case "hosts_cumulated":
                return hosts_load(self.hits, target_dir, self.since)
            case "host_activity_reduced":
                return HostActivityLoader(self.hits, target_dir)
        raise ValueError(f"no load fills {table_name}")
