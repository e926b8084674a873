"""Test load jobs for idempotency, failure recovery and handling of corrected data."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    list_data_files,
    feb,
    make_web_event,
    jan,
    collect_sorted_rows,
    make_source_df,
    write_sources,
)
from varve.errors import InvalidPeriod, MissingPeriod, SchemaMismatchError
from varve.functions.periods import start_of_day
from varve.jobs.box_scores import upsert_box_scores
from varve.jobs.daily import build_activity_report, load_activity_tables
from varve.jobs.datelists import hosts_load
from varve.jobs.dimensions import actors_load, create_players_loader
from varve.jobs.histories import (
    ActorStates,
    HistoryLoader,
    create_actor_history_loader,
    create_player_history_loader,
)
from varve.jobs.host_activity import HostActivityLoader
from varve.jobs.landing import land_raw_events
from varve.jobs.warehouse import Warehouse
from varve.jobs.yearly import load_dimension_tables
from varve.plans import actors, box_scores, players, traffic
from varve.sources.raw import read_source


class SimulatedCrash(Exception):
    """Simulate a crash of the process running a load."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def hits(spark, awkward_dir):
    return read_source(spark, awkward_dir, "web_events")


@pytest.fixture
def credits(spark, awkward_dir):
    return read_source(spark, awkward_dir, "actor_films")


@pytest.fixture
def seasons(spark, awkward_dir):
    return read_source(spark, awkward_dir, "player_seasons")


def test_incremental_loads_from_empty_table_match_directly_built_snapshot(
    seasons, target_dir
):
    loader = create_players_loader(seasons, target_dir)
    for season in (1996, 1996, 1997, 1998):
        loader.load(season)
    assert collect_sorted_rows(loader.table.read([1998])) == collect_sorted_rows(
        players.build_incremental_snapshot(seasons, 1998)
    )


def test_reruns_are_idempotent_and_incremental_load_rewrites_only_its_partition(
    credits, target_dir
):
    loader = actors_load(credits, target_dir)
    loader.backfill(2018, 2020)
    rows_before = collect_sorted_rows(loader.table.read())
    loader.backfill(2018, 2020)
    prior_year_files = list_data_files(loader.table.partition_path(2019))
    loader.load(2020)
    assert collect_sorted_rows(loader.table.read()) == rows_before
    assert list_data_files(loader.table.partition_path(2019)) == prior_year_files


def test_load_fails_when_required_period_is_missing(credits, target_dir):
    loader = actors_load(credits, target_dir)
    loader.backfill(2018, 2018)
    with pytest.raises(MissingPeriod, match="2019"):
        loader.load(2020)
    with pytest.raises(MissingPeriod, match="2019"):
        create_actor_history_loader(loader.table, target_dir).backfill(2019, 2019)


def test_reload_without_previous_snapshot_fails_and_preserves_data(credits, target_dir):
    loader = actors_load(credits, target_dir)
    loader.backfill(2020, 2020)
    with pytest.raises(MissingPeriod, match="2019"):
        loader.load(2020)
    assert collect_sorted_rows(loader.table.read()) == collect_sorted_rows(
        actors.build_snapshot(credits, 2020)
    )


@pytest.mark.parametrize(
    ("first", "last"), [(jan(9), jan(8)), (jan(4), jan(8)), (2023, 2023)]
)
def test_backfill_rejects_reversed_early_and_wrong_type_ranges(
    hits, target_dir, first, last
):
    with pytest.raises(InvalidPeriod):
        hosts_load(hits, target_dir, since=jan(5)).backfill(first, last)


def test_catch_up_resumes_at_partially_written_partition(credits, target_dir):
    initial_loader = actors_load(credits, target_dir)
    initial_loader.backfill(2017, 2017)
    with pytest.raises(SimulatedCrash):
        initial_loader.catch_up(2020, on_loaded=stop)
    table = initial_loader.table
    committed_files = list_data_files(table.folder.path)
    table.read([2018]).drop("year").limit(2).write.parquet(table.partition_path(2019))

    loaded_years = []
    actors_load(credits, target_dir).catch_up(
        2020, lambda _, year: loaded_years.append(year)
    )
    assert loaded_years == [2019, 2020]
    assert committed_files < list_data_files(table.folder.path)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        actors.build_snapshots(credits, 2017, 2020)
    )


def test_backfilled_history_versions_match_incremental_versions(seasons, tmp_path):
    spans = players.state_spans(seasons)
    backfill_loader = create_player_history_loader(spans, str(tmp_path / "at_once"))
    backfill_loader.backfill(2019, 2021)
    incremental_loader = create_player_history_loader(spans, str(tmp_path / "in_turn"))
    incremental_loader.catch_up(2019)
    first_version_files = list_data_files(incremental_loader.table.folder.path)
    incremental_loader.catch_up(2021)
    assert collect_sorted_rows(incremental_loader.table.read()) == collect_sorted_rows(
        backfill_loader.table.read()
    )
    assert first_version_files < list_data_files(incremental_loader.table.folder.path)


def test_actor_history_is_sorted_by_name_and_start_date_with_nulls_last(
    credits, target_dir
):
    loader = create_actor_history_loader(actors.build_state_spans(credits), target_dir)
    loader.backfill(2020, 2020)
    loader.load(2021)
    for version in (2020, 2021):
        files = sorted(list_data_files(loader.table.partition_path(version)))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [
            (row["actor"] is None, row["actor"] or "", row["start_date"])
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert rows[0]["actor"] is not None and rows[-1]["actor"] is None


def test_actor_restatement_matches_full_rebuild_and_is_idempotent(
    spark, credits, target_dir
):
    is_late = F.col("received_at") >= start_of_day(date(2021, 1, 1))
    states = ActorStates(spark, target_dir, 2020)
    states.build(credits.filter(~is_late))
    assert not states.restate(credits, credits.filter(is_late)).isEmpty()
    expected_df = actors.build_state_history(
        actors.build_yearly_activity(credits), 2020
    )
    assert collect_sorted_rows(states.table.read()) == collect_sorted_rows(expected_df)

    files_before = list_data_files(target_dir)
    assert states.restate(credits, credits.filter(is_late)).isEmpty()
    assert list_data_files(target_dir) == files_before


def test_upsert_handles_replayed_and_out_of_order_batches(
    spark, awkward_dir, target_dir
):
    game_details_df = read_source(spark, awkward_dir, "game_details")
    is_new = F.col("received_at") >= start_of_day(jan(1))
    upsert_box_scores(game_details_df.filter(is_new), target_dir)
    for batch_df in (game_details_df.filter(~is_new), game_details_df.filter(is_new)):
        table = upsert_box_scores(batch_df, target_dir)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            box_scores.get_latest_lines(game_details_df)
        )


def test_interrupted_repair_completes_on_retry(hits, target_dir, monkeypatch):
    late_df = hits.filter(traffic.is_late())
    loader = hosts_load(hits.filter(~traffic.is_late()), target_dir)
    loader.backfill(jan(1), jan(6))
    original_replace = loader.table.replace
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            loader.table,
            "replace",
            lambda *args, **kwargs: stop(original_replace(*args, **kwargs)),
        )
        loader.repair(late_df)

    assert {row.action for row in loader.repair(late_df).collect()} == {
        "inserted",
        "updated",
    }
    expected_df = hosts_load(hits, target_dir).build(jan(1), jan(6))
    assert collect_sorted_rows(loader.table.read()) == collect_sorted_rows(expected_df)

    files_before = list_data_files(target_dir)
    assert loader.repair(late_df).isEmpty()
    assert list_data_files(target_dir) == files_before


def test_arrays_extend_to_latest_loaded_day_even_without_events(spark, target_dir):
    rows = [make_web_event(1, "h1", jan(2)), make_web_event(1, "h2", feb(2))]
    loader = HostActivityLoader(make_source_df(spark, "web_events", rows), target_dir)
    loader.load(jan(4))
    assert loader.table.read().isEmpty()
    loader.load(jan(2))
    january_files = list_data_files(target_dir)
    loader.load(feb(2))
    assert january_files < list_data_files(target_dir)
    assert loader.finished() == [jan(2), jan(4), feb(2)]
    assert collect_sorted_rows(loader.table.read().select("host", "hit_array")) == [
        ("h1", [0, 1, 0, 0]),
        ("h2", [0, 1]),
    ]


def test_reloading_day_removes_events_deleted_from_source(spark, target_dir):
    rows = [
        make_web_event(1, "h1", jan(1)),
        make_web_event(1, "h1", jan(2)),
        make_web_event(1, "h2", jan(2)),
    ]
    HostActivityLoader(make_source_df(spark, "web_events", rows), target_dir).backfill(
        jan(1), jan(2)
    )
    corrected_loader = HostActivityLoader(
        make_source_df(spark, "web_events", rows[:1]), target_dir
    )
    corrected_loader.load(jan(2))
    assert collect_sorted_rows(
        corrected_loader.table.read().select("host", "hit_array")
    ) == [("h1", [1, 0])]


def test_shorter_backfill_preserves_previously_loaded_days(hits, target_dir):
    loader = HostActivityLoader(hits, target_dir)
    loader.backfill(jan(1), feb(3))
    rows_before = collect_sorted_rows(loader.table.read())
    loader.backfill(jan(5), jan(10))
    assert collect_sorted_rows(loader.table.read()) == rows_before


def test_full_backfill_leaves_no_missing_days(hits, target_dir):
    loader = HostActivityLoader(hits, target_dir)
    loader.backfill(None, jan(9))
    assert loader.missing(jan(10)) == [jan(10)]


def test_array_restatement_matches_backfill_and_is_idempotent(
    hits, tmp_path, target_dir
):
    HostActivityLoader(hits.filter(~traffic.is_late()), target_dir).backfill(
        jan(1), feb(10)
    )
    loader = HostActivityLoader(hits, target_dir)
    assert not loader.restate(jan(1), feb(28)).isEmpty()
    backfill_loader = HostActivityLoader(hits, str(tmp_path / "complete"))
    backfill_loader.backfill(jan(1), feb(10))
    assert collect_sorted_rows(loader.table.read()) == collect_sorted_rows(
        backfill_loader.table.read()
    )

    files_before = list_data_files(target_dir)
    assert loader.restate(jan(1), feb(28)).isEmpty()
    assert loader.restate(feb(20), feb(28)).isEmpty()
    assert list_data_files(target_dir) == files_before


def test_landing_is_idempotent_and_stores_events_unchanged(hits, target_dir):
    land_raw_events(hits, target_dir)
    dated_table, undated_table = land_raw_events(hits, target_dir)
    assert collect_sorted_rows(
        dated_table.read().drop("day").unionByName(undated_table.read())
    ) == collect_sorted_rows(hits)
    assert collect_sorted_rows(undated_table.read()) == collect_sorted_rows(
        hits.filter("event_time is null")
    )
    single_day_df = hits.filter(F.col("event_time").cast("date") == jan(10))
    assert collect_sorted_rows(
        dated_table.read([jan(10)]).drop("day")
    ) == collect_sorted_rows(single_day_df)


def test_incremental_landing_rewrites_only_affected_partitions(spark, target_dir):
    rows = [
        make_web_event(1, "h1", jan(1)),
        make_web_event(1, "h1", jan(2)),
        make_web_event(2, "h1", jan(2), days_late=3),
    ]
    dated_table, _ = land_raw_events(
        make_source_df(spark, "web_events", rows[:2]), target_dir
    )
    first_day_files = list_data_files(dated_table.partition_path(jan(1)))
    events_df = make_source_df(spark, "web_events", rows)
    land_raw_events(events_df, target_dir, received_from=jan(5))
    assert collect_sorted_rows(dated_table.read().drop("day")) == collect_sorted_rows(
        events_df
    )
    assert list_data_files(dated_table.partition_path(jan(1))) == first_day_files


def test_load_from_landed_events_reads_only_its_partition(
    spark, hits, awkward_dir, target_dir
):
    warehouse = Warehouse(spark, awkward_dir, target_dir, landed=True)
    with pytest.raises(MissingPeriod):
        warehouse.load_of("hosts_cumulated")
    dated_table, _ = land_raw_events(
        hits.filter(F.col("event_time") < start_of_day(jan(3))), target_dir
    )
    # Deliberately corrupt another day's partition so the load fails if it reads those files.
    for file in list_data_files(dated_table.partition_path(jan(2))):
        file.write_text("not parquet")

    loader = warehouse.load_of("hosts_cumulated")
    loader.load(jan(1))
    expected_df = traffic.host_lists(hits, jan(1), jan(1))
    assert collect_sorted_rows(loader.table.read().drop("date")) == collect_sorted_rows(
        expected_df
    )


def test_daily_run_resumes_after_crash_without_repeating_or_skipping_days(
    spark, tmp_path, target_dir
):
    rows = [
        make_web_event(1, "h1", jan(30)),
        make_web_event(2, "h1", jan(31)),
        make_web_event(1, "h2", jan(31)),
    ]
    source_dir = write_sources(tmp_path / "source", web_events=rows, devices=[(1, "A")])
    run = partial(load_activity_tables, spark, source_dir, target_dir, since=jan(29))
    run(jan(30))
    with pytest.raises(SimulatedCrash):
        run(feb(1), on_loaded=stop)

    completed_steps = []
    for _ in range(2):
        run(feb(1), on_loaded=lambda *step: completed_steps.append(step))
    assert completed_steps == [
        ("hosts_cumulated", jan(31)),
        ("host_activity_reduced", jan(31)),
        ("user_devices_cumulated", feb(1)),
        ("hosts_cumulated", feb(1)),
        ("host_activity_reduced", feb(1)),
    ]
    assert collect_sorted_rows(
        build_activity_report(spark, target_dir, jan(31), feb(1))
    ) == [
        ("host_activity_reduced", jan(31), 2, 2),
        ("host_activity_reduced", feb(1), 0, 0),
        ("hosts_cumulated", jan(31), 2, 3),
        ("hosts_cumulated", feb(1), 0, 3),
        ("user_devices_cumulated", jan(31), 2, 2),
        ("user_devices_cumulated", feb(1), 0, 2),
    ]


def test_yearly_run_does_not_rewrite_completed_tables(
    spark, awkward_dir, target_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HistoryLoader, "backfill", stop)
        load_dimension_tables(spark, awkward_dir, target_dir, 1997)
    files_after_crash = list_data_files(target_dir)

    load_dimension_tables(spark, awkward_dir, target_dir, 1997)
    files_after_retry = list_data_files(target_dir)
    assert files_after_crash and files_after_crash < files_after_retry
    table_names = {file.parent.parent.name for file in files_after_retry}
    assert table_names == {"players", "players_scd", "actors", "actors_history_scd"}

    load_dimension_tables(spark, awkward_dir, target_dir, 1997)
    assert list_data_files(target_dir) == files_after_retry


@pytest.mark.parametrize(
    ("run", "period", "broken"),
    [
        (load_activity_tables, jan(1), "devices"),
        (load_dimension_tables, 2021, "actor_films"),
    ],
)
def test_run_validates_all_source_schemas_before_writing(
    spark, tmp_path, run, period, broken
):
    source_dir = write_sources(tmp_path / "source")
    target_dir = tmp_path / "target"
    pq.write_table(
        make_arrow_table("other int", []), Path(source_dir, f"{broken}.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        run(spark, source_dir, str(target_dir), period)
    assert not target_dir.exists()
