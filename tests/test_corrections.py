"""Every table matches a fresh load after corrections, batch ingestion and purges."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    list_data_files,
    feb,
    make_df,
    make_web_event,
    jan,
    collect_sorted_rows,
    make_source_df,
    write_sources,
)
from tests.test_jobs import SimulatedCrash, stop
from varve.errors import MethodConflictError
from varve.jobs.daily import load_activity_tables
from varve.jobs.dimensions import DimensionLoader, actors_load, create_players_loader
from varve.jobs.histories import HistoryLoader
from varve.jobs.nightly import ingest_batch
from varve.jobs.purge import purge_users
from varve.jobs.yearly import load_dimension_tables
from varve.operators.cumulative import cumulate_range, cumulate_range_distributed
from varve.operators.fan_out import FanOut
from varve.plans import actors, players, tables
from varve.sources.raw import read_source
from varve.sources.table import SHARD_COLUMN, Table

ACTIVITY_TABLES = (
    tables.USER_DEVICES_CUMULATED,
    tables.HOSTS_CUMULATED,
    tables.HOST_ACTIVITY_REDUCED,
)
DEVICES = [(1, "A")]


@pytest.fixture
def credits(spark, awkward_dir):
    return read_source(spark, awkward_dir, "actor_films")


@pytest.fixture
def activity(spark):
    return lambda directory: [
        collect_sorted_rows(Table(spark, directory, spec).read())
        for spec in ACTIVITY_TABLES
    ]


@pytest.fixture
def fresh_load(spark, tmp_path_factory):
    def load(events, end_date, target_dir=None):
        source_dir = write_sources(
            tmp_path_factory.mktemp("raw"), web_events=events, devices=DEVICES
        )
        target_dir = target_dir or str(tmp_path_factory.mktemp("fresh"))
        load_activity_tables(spark, source_dir, target_dir, end_date, since=jan(30))
        return target_dir

    return load


def make_source_dfs(spark, events):
    return make_source_df(spark, "web_events", events), make_source_df(
        spark, "devices", DEVICES
    )


def populate_dimension(
    loader: DimensionLoader, start_year: int, end_year: int
) -> DimensionLoader:
    loader.backfill(start_year, end_year)
    loader.history().backfill(start_year, start_year)
    loader.history().catch_up(end_year)
    return loader


def collect_dimension_and_history(loader: DimensionLoader) -> tuple[list, list]:
    return collect_sorted_rows(loader.table.read()), collect_sorted_rows(
        loader.history().table.read()
    )


def test_long_history_is_distributed_across_tasks(credits):
    activity_df = actors.build_yearly_activity(credits)
    distributed_df = cumulate_range_distributed(
        activity_df, actors.DIMENSION, 1980, 2021, FanOut(4), items_per_share=10
    )
    assert collect_sorted_rows(
        distributed_df.drop(SHARD_COLUMN)
    ) == collect_sorted_rows(cumulate_range(activity_df, actors.DIMENSION, 1980, 2021))
    task_counts_df = (
        distributed_df.select("actorid", F.spark_partition_id())
        .distinct()
        .groupBy("actorid")
        .count()
    )
    assert task_counts_df.agg(F.min("count"), F.max("count") > 1).first() == (1, True)


@pytest.mark.parametrize("grid", [FanOut(1, 4), FanOut(3, 2)], ids=str)
def test_splitting_by_period_adds_tasks_without_adding_files(credits, grid):
    activity_df = actors.build_yearly_activity(credits)
    distributed_df = cumulate_range_distributed(
        activity_df, actors.DIMENSION, 1980, 2021, grid, items_per_share=10
    )
    assert collect_sorted_rows(
        distributed_df.drop(SHARD_COLUMN)
    ) == collect_sorted_rows(cumulate_range(activity_df, actors.DIMENSION, 1980, 2021))
    year_task_pairs = (
        distributed_df.select(actors.DIMENSION.period, F.spark_partition_id())
        .distinct()
        .collect()
    )
    assert len({task for _, task in year_task_pairs}) == grid.slices * grid.lanes
    assert max(Counter(year for year, _ in year_task_pairs).values()) == grid.slices


@pytest.mark.parametrize(
    ("fact_bytes", "periods", "cores", "grid"),
    [
        (0, 50, 8, FanOut(1, 1)),
        (1 << 20, 50, 8, FanOut(1, 8)),
        (1 << 24, 2, 8, FanOut(4, 2)),
        (1 << 40, 50, 4000, FanOut(51_200, 1)),
    ],
)
def test_state_is_replicated_only_to_use_idle_cores(fact_bytes, periods, cores, grid):
    assert FanOut.sized(fact_bytes, periods, cores) == grid


def test_repair_updates_history_and_skips_unaffected_actors(
    credits, tmp_path, target_dir
):
    is_late = F.col("rating").eqNullSafe(9.0) | F.col("year").eqNullSafe(2020)
    unaffected_df = credits.limit(1).withColumns(
        {"actorid": F.lit("bystander"), "year": F.lit(2019)}
    )
    on_time_df = credits.filter(~is_late).union(unaffected_df)
    stale = collect_dimension_and_history(
        populate_dimension(actors_load(on_time_df, target_dir), 2019, 2021)
    )
    fresh = collect_dimension_and_history(
        populate_dimension(
            actors_load(credits.union(unaffected_df), str(tmp_path)), 2019, 2021
        )
    )
    assert stale[0] != fresh[0] and stale[1] != fresh[1]

    # The unaffected actor is no longer in the source, so rebuilding that actor would fail the test.
    loader = actors_load(credits, target_dir)
    for _ in range(2):
        loader.repair(credits.filter(is_late))
        assert collect_dimension_and_history(loader) == fresh


def test_reloading_season_rebuilds_subsequent_seasons(
    spark, awkward_dir, tmp_path, target_dir
):
    seasons_df = read_source(spark, awkward_dir, "player_seasons")
    stale_loader = populate_dimension(
        create_players_loader(seasons_df.filter("season != 2020"), target_dir),
        2019,
        2021,
    )
    stale = collect_dimension_and_history(stale_loader)
    prior_files = {f for f in list_data_files(target_dir) if "=2019" in str(f)}
    fresh = collect_dimension_and_history(
        populate_dimension(
            create_players_loader(seasons_df, str(tmp_path / "fresh")), 2019, 2021
        )
    )

    loader = create_players_loader(seasons_df, target_dir)
    for _ in range(2):
        loader.load(2020)
        assert collect_dimension_and_history(loader) == fresh != stale
    assert prior_files < list_data_files(target_dir)


def test_backfilled_table_keeps_backfill_semantics_on_later_loads(
    spark, awkward_dir, target_dir
):
    seasons_df = read_source(spark, awkward_dir, "player_seasons")
    loader = create_players_loader(seasons_df, target_dir, "backfill")
    loader.backfill(2021, 2021)
    with pytest.raises(MethodConflictError):
        create_players_loader(seasons_df, target_dir, "stepwise")
    loader.load(2022)
    assert collect_sorted_rows(loader.table.read()) == collect_sorted_rows(
        players.snapshots(seasons_df, 2021, 2022)
    )


def test_subsequent_yearly_run_is_incremental(
    spark, awkward_dir, target_dir, monkeypatch
):
    load_dimension_tables(spark, awkward_dir, target_dir, 1996, method="stepwise")
    prior_files = list_data_files(target_dir)
    for loader_class in (DimensionLoader, HistoryLoader):
        monkeypatch.setattr(loader_class, "build", stop)
    load_dimension_tables(spark, awkward_dir, target_dir, 1997)
    assert prior_files < list_data_files(target_dir)
    for history_spec in (tables.PLAYERS_SCD, tables.ACTORS_HISTORY_SCD):
        assert Table(spark, target_dir, history_spec).partitions() == [1996, 1997]


def test_ingestion_recovers_from_crash_and_is_idempotent(
    spark, activity, fresh_load, target_dir
):
    early_event = make_web_event(3, "h3", feb(1), days_late=-1)
    late_event = make_web_event(2, "h1", jan(30), days_late=2)
    first_batch = [
        make_web_event(1, "h1", jan(30)),
        make_web_event(1, "h2", jan(31)),
        early_event,
    ]
    second_batch = [
        make_web_event(1, "h1", feb(1)),
        late_event,
        late_event,
        make_web_event(1, "h1", jan(30), days_late=2),
    ]

    def ingest(rows, end_date, **options):
        ingest_batch(
            *make_source_dfs(spark, rows),
            target_dir,
            end_date,
            since=jan(30),
            **options,
        )

    ingest(first_batch, jan(31))
    with pytest.raises(SimulatedCrash):
        ingest(second_batch, feb(2), on_loaded=stop)
    expected = activity(fresh_load(first_batch + second_batch, feb(2)))
    ingest(second_batch, feb(2))
    assert activity(target_dir) == expected

    files = list_data_files(target_dir)
    ingest(first_batch[::-1], jan(31))
    assert list_data_files(target_dir) == files


def test_ingestion_rejects_tables_built_without_landed_events(spark, fresh_load):
    rows = [make_web_event(1, "h1", jan(30))]
    hits_df, devices_df = make_source_dfs(spark, rows)
    with pytest.raises(MethodConflictError):
        ingest_batch(
            hits_df, devices_df, fresh_load(rows, jan(30)), jan(31), since=jan(30)
        )


def test_purged_users_are_excluded_from_later_loads(
    spark, activity, fresh_load, target_dir
):
    retained_rows = [make_web_event(1, "h1", jan(30)), make_web_event(1, "h1", feb(2))]
    rows = [
        *retained_rows,
        make_web_event(2, "h1", jan(30)),
        make_web_event(2, "h2", jan(31)),
        make_web_event(3, "h1", feb(1)),
    ]
    fresh_load(rows, feb(1), target_dir)
    hits_df, devices_df = make_source_dfs(spark, rows)
    for users in ([(2,), (2,), (None,)], [(3,)], [(3,), (99,)]):
        purge_users(
            make_df(spark, "user_id bigint", users), hits_df, devices_df, target_dir
        )
    assert activity(target_dir) == activity(fresh_load(retained_rows, feb(1)))

    fresh_load([*rows, make_web_event(2, "h1", feb(2))], feb(2), target_dir)
    assert activity(target_dir) == activity(fresh_load(retained_rows, feb(2)))
