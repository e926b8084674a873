"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    make_web_event,
    jan,
    collect_sorted_rows,
    write_sources,
)
from varve import cli
from varve.jobs.warehouse import DAILY_TABLES, YEARLY_TABLES, Warehouse
from varve.plans import tables
from varve.queries import hosts_sql
from varve.sources.table import Table


@pytest.fixture
def run(awkward_dir, target_dir):
    def run_command(command: str, source_dir: str = awkward_dir) -> int:
        return cli.main(
            [*command.split(), "--source", source_dir, "--target", target_dir]
        )

    return run_command


def test_all_periodic_tables_support_backfill_and_catch_up(
    spark, run, awkward_dir, target_dir
):
    for table in YEARLY_TABLES + DAILY_TABLES:
        first_period, second_period = (
            (jan(1), jan(2)) if table in DAILY_TABLES else (2019, 2020)
        )
        assert run(f"backfill {table} {first_period} {first_period}") == 0
        assert run(f"catch-up {table} {second_period}") == 0
        loader = Warehouse(spark, awkward_dir, target_dir).load_of(table)
        assert loader.finished() == [first_period, second_period]
        assert not loader.table.read().isEmpty()


def test_rejected_load_prints_one_line_error_and_exits_nonzero(run, capsys):
    assert run("backfill actors 2018 2018") == 0
    assert run("load actors 2020") == 1
    assert "varve: actors has no finished year 2019\n" in capsys.readouterr().err


def test_player_load_methods_cannot_be_mixed(run, target_dir, capsys):
    assert run("backfill players 2020 2020 --method backfill") == 0
    files = list_data_files(target_dir)
    assert (
        run("load players 2021 --method stepwise") == run("players stepwise 2021") == 1
    )
    assert "players is filled by backfill, not by stepwise" in capsys.readouterr().err
    assert list_data_files(target_dir) == files
    assert run("load players 2021") == 0


def test_tables_reconcile_after_ingestion_and_purge(run, tmp_path, target_dir, capsys):
    rows = [
        make_web_event(1, "h1", jan(1)),
        make_web_event(2, "h1", jan(1)),
        make_web_event(2, "h2", jan(2)),
    ]
    source_dir = write_sources(tmp_path / "source", web_events=rows, devices=[(1, "A")])
    pq.write_table(
        make_arrow_table("user_id bigint", [(2,)]), tmp_path / "users.parquet"
    )
    assert run("nightly 2023-01-02", source_dir) == 0
    assert run(f"purge {tmp_path}/users.parquet", write_sources(tmp_path / "next")) == 0
    assert (
        cli.main(["reconcile", "2023-01-01", "2023-01-02", "--target", target_dir]) == 0
    )
    report = capsys.readouterr().out
    assert "match|    1|" in report and "short" not in report


def test_repair_loads_late_arriving_events(spark, run, tmp_path, target_dir):
    on_time_event = make_web_event(1, "h1", jan(2))
    late_event = make_web_event(1, "h1", jan(1), days_late=3)
    initial_dir = write_sources(
        tmp_path / "early", web_events=[on_time_event], devices=[(1, "A")]
    )
    updated_dir = write_sources(
        tmp_path / "later", web_events=[on_time_event, late_event], devices=[(1, "A")]
    )
    assert run("daily 2023-01-02", initial_dir) == 0
    assert run("repair 2023-01-01 2023-01-02", updated_dir) == 0

    def read_column(spec, column):
        return [
            row[0]
            for row in collect_sorted_rows(
                Table(spark, target_dir, spec).read().select(column)
            )
        ]

    expected_datelists = [[jan(1)], [jan(1), jan(2)]]
    assert (
        read_column(tables.USER_DEVICES_CUMULATED, "device_activity_datelist")
        == expected_datelists
    )
    assert (
        read_column(tables.HOSTS_CUMULATED, "host_activity_datelist")
        == expected_datelists
    )
    assert read_column(tables.HOST_ACTIVITY_REDUCED, "hit_array") == [[1, 1]]


@pytest.mark.parametrize(
    ("command", "folder"),
    [
        ("land", "web_events_by_day"),
        ("merge-lines --received-from 2023-01-01", "game_details_latest"),
        ("yearly 1996", "actors_history_scd"),
        ("players backfill 1997", "players"),
        ("stream user_devices_current", "user_devices_current"),
        ("stream host_daily_metrics --lateness-hours 1.5", "host_daily_metrics"),
        ("stream actor_states --as-of 2000", "actor_states"),
    ],
)
def test_command_populates_target_table(spark, run, target_dir, command, folder):
    assert run(command) == 0
    assert not spark.read.parquet(f"{target_dir}/{folder}").isEmpty()


def test_query_writes_full_result(spark, awkward_dir, target_dir):
    arguments = [
        "query",
        "host_daily_metrics",
        "--source",
        awkward_dir,
        "--output",
        target_dir,
    ]
    assert cli.main(arguments) == 0
    assert_matches_sql(
        spark.read.parquet(target_dir), hosts_sql.DAILY_METRICS, awkward_dir
    )
