"""Yearly job that loads player and actor dimensions and SCD tables from raw seasons and credits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.periods import period_range, find_contiguous_ranges
from varve.jobs.base import PeriodLoad, ProgressCallback, log_progress, run_concurrently
from varve.jobs.dimensions import DimensionLoader, actors_load, create_players_loader
from varve.plans import tables
from varve.sources.raw import read_source
from varve.sources.table import Table, TableSpec


def load_dimension_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    as_of: int,
    method: str | None = None,
    on_loaded: ProgressCallback = log_progress,
) -> None:
    """Load player and actor snapshots through ``as_of``, and their SCD history as of that year.

    A table that already has the previous year is loaded incrementally: the snapshot from the new
    year's facts, and the history from the new snapshot. Other tables are backfilled. ``method``
    sets how players are loaded and defaults to the existing method, or backfill for a new table.

    Completed periods are skipped, so rerunning after an interruption loads only what is missing.
    """
    seasons = read_source(spark, source_dir, "player_seasons")
    credits = read_source(spark, source_dir, "actor_films")
    method = method or Table(spark, target_dir, tables.PLAYERS).method() or "backfill"

    def load_dimension(loader: DimensionLoader) -> None:
        was_empty = not loader.finished()
        _load_missing_periods(loader, loader.origin, as_of, on_loaded)
        _load_missing_periods(
            loader.history(one_backfill=was_empty), as_of, as_of, on_loaded
        )

    loaders = create_players_loader(seasons, target_dir, method), actors_load(
        credits, target_dir
    )
    run_concurrently(spark, (partial(load_dimension, loader) for loader in loaders))


def load_players(
    spark: SparkSession, source_dir: str, target_dir: str, method: str, last: int
) -> Table:
    """Load only the ``players`` table through season ``last`` using ``method``.

    Fails before writing anything if the table was initialized with a different method.
    """
    loader = create_players_loader(
        read_source(spark, source_dir, "player_seasons"), target_dir, method
    )
    _load_missing_periods(loader, loader.origin, last, log_progress)
    return loader.table


def build_dimension_report(
    spark: SparkSession, target_dir: str, as_of: int
) -> DataFrame:
    """Count stored snapshot rows, history entries and newly opened SCD intervals per period."""

    def summarize(
        spec: TableSpec, entries_col: str, history_spec: TableSpec, start_col: str
    ) -> DataFrame:
        intervals = Table(spark, target_dir, history_spec).read([as_of])
        opened_counts = intervals.groupBy(F.col(start_col).alias("period")).agg(
            F.count("*").alias("opened")
        )
        return (
            Table(spark, target_dir, spec)
            .read()
            .filter(F.col(spec.partition) <= as_of)
            .groupBy(F.col(spec.partition).alias("period"))
            .agg(
                F.count("*").alias("snapshot_rows"),
                F.count_if("is_active").alias("active_rows"),
                F.sum(F.size(entries_col)).alias("history_entries"),
            )
            .join(opened_counts, "period", "left")
            .select(F.lit(spec.name).alias("dimension"), "*")
            .withColumn("intervals_opened", F.zeroifnull("opened"))
            .drop("opened")
        )

    # Select one small nested field so that schema pruning skips the rest of the history in Parquet.
    return summarize(
        tables.PLAYERS, "seasons.season", tables.PLAYERS_SCD, "start_season"
    ).unionByName(
        summarize(
            tables.ACTORS, "films.rating", tables.ACTORS_HISTORY_SCD, "start_date"
        )
    )


def _load_missing_periods(
    loader: PeriodLoad, first: int, last: int, on_loaded: ProgressCallback
) -> None:
    """Load missing periods from ``first`` (or the table's start, if later) through ``last``."""
    loaded_periods = set(loader.finished())
    first = min(max(first, min(loaded_periods, default=first)), last)
    for start, end in find_contiguous_ranges(
        set(period_range(first, last)) - loaded_periods
    ):
        if start == end and start - 1 in loaded_periods:
            loader.load(end)
        else:
            loader.backfill(start, end)
        on_loaded(loader.table.spec.name, end)
