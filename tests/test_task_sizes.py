"""Test that per-task sort, read and shuffle sizes stay small regardless of compression ratio."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    make_web_event,
    jan,
    get_physical_plan,
    collect_sorted_rows,
    make_source_df,
    write_sources,
)
from varve.errors import ConstraintViolationError
from varve.jobs.daily import load_activity_tables
from varve.jobs.datelists import DateListLoader
from varve.jobs.dimensions import actors_load, create_players_loader
from varve.jobs.nightly import ingest_batch
from varve.jobs.purge import purge_users
from varve.jobs.yearly import load_dimension_tables, load_players
from varve.operators import fan_out
from varve.plans import tables, traffic
from varve.queries import activity
from varve.reports.stored import compute_season_totals, get_year_changes
from varve.sources import table
from varve.sources.raw import read_source


@pytest.fixture
def careers_dir(tmp_path, monkeypatch):
    """Write synthetic players with long, highly compressible strings and limit tasks to 1 MiB."""
    monkeypatch.setattr(fan_out, "MOST_TASK_BYTES", 1 << 20)
    base_row = {"season": 1996, "college": "x" * 4000}
    seasons = [base_row | {"player_name": f"player {i}"} for i in range(500)]
    return write_sources(tmp_path / "raw", player_seasons=seasons)


def get_max_text_size_per_task(players_df) -> int:
    task_id = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")
    sizes_df = (
        players_df.select(task_id, F.length("college").alias("size"))
        .groupBy("task")
        .sum("size")
    )
    return max(size for _, size in sizes_df.collect())


def test_backfill_sizes_tasks_by_uncompressed_row_size(spark, careers_dir, target_dir):
    loader = create_players_loader(
        read_source(spark, careers_dir, "player_seasons"), target_dir, "backfill"
    )
    loader.backfill(1996, 1998)
    assert loader.table.read().count() == 1500
    assert get_max_text_size_per_task(loader.table.read()) < 2 << 20


@pytest.mark.parametrize("method", ["backfill", "stepwise"])
def test_load_players_limits_task_size_for_both_methods(
    spark, careers_dir, target_dir, method
):
    players_df = load_players(spark, careers_dir, target_dir, method, 1998).read()
    assert get_max_text_size_per_task(players_df) < 2 << 20


def test_large_state_is_partitioned_instead_of_replicated_across_tasks():
    assert fan_out.FanOut.sized(64 << 20, 26, 12) == fan_out.FanOut(12, 1)


def test_initial_yearly_load_splits_players_across_tasks(
    spark, careers_dir, target_dir
):
    load_dimension_tables(spark, careers_dir, target_dir, 1998, method="stepwise")
    assert (
        get_max_text_size_per_task(spark.read.parquet(f"{target_dir}/players"))
        < 2 << 20
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table write as a list of lines, root operator first."""
    plans, original_write = [], table.Table._write

    def capture_plan(target_table, df):
        plans.append(get_physical_plan(df).splitlines())
        original_write(target_table, df)

    monkeypatch.setattr(table.Table, "_write", capture_plan)
    return plans


@pytest.fixture
def no_table_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("most_keys", "join"), [(10, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_repair_shuffles_stored_rows_only_above_broadcast_key_limit(
    spark, target_dir, written_plans, no_table_is_small, monkeypatch, most_keys, join
):
    def make_credits_df(*actor_years):
        rows = [{"actorid": actor_id, "year": year} for actor_id, year in actor_years]
        return make_source_df(spark, "actor_films", rows)

    monkeypatch.setattr(table, "MOST_BROADCAST_KEYS", most_keys, raising=False)
    on_time_df = make_credits_df(("a", 2019), ("b", 2019))
    late_df = make_credits_df(("a", 2021), ("c", 2020))
    actors_load(on_time_df, target_dir).backfill(2019, 2021)
    loader = actors_load(on_time_df.union(late_df), target_dir)
    loader.repair(late_df)
    assert collect_sorted_rows(loader.table.read()) == collect_sorted_rows(
        loader.build(2019, 2021).drop(table.SHARD_COLUMN)
    )
    (anti_join_line,) = (line for line in written_plans[-1] if "LeftAnti" in line)
    assert join in anti_join_line


def count_windows_after_explode(plans: list[list[str]]) -> list[int]:
    """Count the downstream window operators in each write that explodes lists into daily rows."""
    plan_texts = ("\n".join(plan) for plan in plans)
    return [
        text[: text.index("Generate")].count("Window")
        for text in plan_texts
        if "Generate" in text
    ]


def test_ingest_sorts_date_lists_by_key_instead_of_exploded_snapshots(
    spark, target_dir, written_plans
):
    devices_df = make_source_df(spark, "devices", [(1, "A")])
    for event in make_web_event(1, "a", jan(2)), make_web_event(
        1, "a", jan(1), days_late=3
    ):
        ingest_batch(
            make_source_df(spark, "web_events", [event]), devices_df, target_dir, jan(3)
        )
    assert count_windows_after_explode(written_plans) == [0] * 4


@pytest.mark.parametrize(
    ("host", "problem"), [("a", "repeated key"), (None, "null key")]
)
def test_rejects_date_lists_with_duplicate_or_null_keys(
    spark, target_dir, host, problem
):
    schema = "host string, user_id decimal(38,0), host_activity_datelist array<date>"
    date_lists_df = make_df(spark, schema, [("a", 1, [jan(1)]), (host, 1, [jan(3)])])
    target_table = table.Table(spark, target_dir, tables.HOSTS_CUMULATED)
    loader = DateListLoader(
        target_table,
        traffic.HOST_LISTS,
        date_lists_df,
        lambda *_: date_lists_df,
        jan(1),
    )
    with pytest.raises(ConstraintViolationError, match=problem):
        loader.backfill(jan(1), jan(3))
    assert not target_table.partitions()


def test_purge_sorts_date_lists_by_key_instead_of_exploded_snapshots(
    spark, tmp_path, target_dir, written_plans
):
    events = [make_web_event(1, "a", jan(1)), make_web_event(2, "a", jan(1))]
    source_dir = write_sources(tmp_path / "raw", web_events=events, devices=[(1, "A")])
    load_activity_tables(spark, source_dir, target_dir, jan(3))
    written_plans.clear()
    events_df, devices_df = (
        read_source(spark, source_dir, name) for name in ("web_events", "devices")
    )
    purge_users(events_df.filter("user_id = 1"), events_df, devices_df, target_dir)
    assert count_windows_after_explode(written_plans) == [0] * 2


def count_window_tasks(plan: str, key: str) -> int:
    """Return the partition count of the plan's only shuffle on ``key`` alone."""
    (num_partitions,) = re.findall(rf"hashpartitioning\({key}#\d+, (\d+)\)", plan)
    return int(num_partitions)


def test_season_totals_task_count_scales_with_snapshot_size(
    spark, careers_dir, target_dir, monkeypatch
):
    monkeypatch.setattr(fan_out, "GATHER_BYTES", 1 << 20, raising=False)
    totals_df = compute_season_totals(
        load_players(spark, careers_dir, target_dir, "stepwise", 1998)
    )
    assert count_window_tasks(get_physical_plan(totals_df), "player_name") >= 6
    assert [
        (row.snapshot_rows, row.profile_changes) for row in totals_df.collect()
    ] == [(500, 0)] * 3


def test_backfill_sorts_each_player_history_once(spark, careers_dir, target_dir):
    loader = create_players_loader(
        read_source(spark, careers_dir, "player_seasons"), target_dir, "backfill"
    )
    stages = get_physical_plan(loader.build(1996, 1998)).split("Exchange")
    (window_stage,) = (stage for stage in stages if "Window" in stage)
    assert window_stage.count("Sort [") == 1


def test_yearly_load_reads_snapshots_in_small_partitions(
    spark, careers_dir, target_dir, written_plans, monkeypatch
):
    monkeypatch.setattr(fan_out, "GATHER_BYTES", 16 << 10, raising=False)
    load_dimension_tables(spark, careers_dir, target_dir, 1998, method="stepwise")
    (history_plan,) = (
        plan for plan in map("\n".join, written_plans) if "start_season" in plan
    )
    assert count_window_tasks(history_plan, "player_name") >= 10

    changes_df = get_year_changes(spark, target_dir, 1998)
    assert re.search(r"size\(seasons#\d+\.season", get_physical_plan(changes_df))
    assert [(row.history_entries, row.intervals) for row in changes_df.collect()] == [
        (1, 2)
    ] * 500


def test_purge_counts_rows_without_reading_date_list_columns(
    spark, tmp_path, monkeypatch
):
    events = [make_web_event(1, "a", jan(1)), make_web_event(2, "a", jan(2))]
    source_dir = write_sources(
        tmp_path / "raw", web_events=events, devices=[(1, "ABot")]
    )
    plans = []
    original_materialize = activity.materialize

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(activity, "materialize", capture_plan)
    report_df = activity.activity_user_purge(spark, source_dir, jan(2)).orderBy("day")
    assert [(row.host_rows, row.host_rows_removed) for row in report_df.collect()] == [
        (0, 1),
        (0, 2),
    ]
    (pre_purge_plan,) = plans
    assert "activity_datelist" not in pre_purge_plan
