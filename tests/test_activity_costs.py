"""Activity table loads keep file counts low and avoid redundant per-row computation."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    feb,
    make_df,
    make_web_event,
    jan,
    get_physical_plan,
    collect_sorted_rows,
    make_source_df,
)
from varve.functions.periods import period_range
from varve.jobs.datelists import hosts_load, create_user_devices_loader
from varve.jobs.purge import purge_users
from varve.operators import fan_out
from varve.operators.fan_out import FanOut
from varve.operators.reduced import aggregate_daily_metrics, build_monthly_arrays
from varve.plans.traffic import HOST_ARRAYS


def list_partition_files(table, day) -> list[Path]:
    return list(Path(table.partition_path(day)).glob("*.parquet"))


def test_load_and_purge_write_fewer_files_per_partition_than_tasks(
    spark, target_dir, monkeypatch
):
    monkeypatch.setattr(fan_out, "MOST_TASK_BYTES", 56 << 10)
    days = period_range(jan(1), feb(28))
    dates_by_user = {user: days[user :: 9 + user % 4] for user in range(40)}
    events = [
        make_web_event(user, "a", day)
        for user, dates in dates_by_user.items()
        for day in dates
    ]
    hits_df = make_source_df(spark, "web_events", events)
    devices_df = make_source_df(spark, "devices", [(1, "A")])
    hosts_loader = hosts_load(hits_df, target_dir)
    devices_loader = create_user_devices_loader(hits_df, devices_df, target_dir)

    def assert_rows_and_file_counts(users):
        snapshots = [
            (
                user,
                day,
                [
                    active_date
                    for active_date in dates_by_user[user]
                    if active_date <= day
                ],
            )
            for user in users
            for day in days[user:]
        ]
        for table, expected in [
            (
                hosts_loader.table,
                [("a", user, dates, day) for user, day, dates in snapshots],
            ),
            (
                devices_loader.table,
                [(str(user), "A", day, dates) for user, day, dates in snapshots],
            ),
        ]:
            assert sorted(map(tuple, table.read().collect())) == sorted(expected)
            files = [list_partition_files(table, day) for day in days[:-1]]
            task_ids = {
                file.name.split("-")[1]
                for partition_files in files
                for file in partition_files
            }
            assert len(task_ids) >= 8
            assert max(map(len, files)) <= len(task_ids) / 4

    for loader in hosts_loader, devices_loader:
        loader.backfill(days[0], days[-1])
    assert_rows_and_file_counts(dates_by_user)
    purge_users(hits_df.filter("user_id % 10 = 0"), hits_df, devices_df, target_dir)
    assert_rows_and_file_counts(user for user in dates_by_user if user % 10)


@pytest.mark.parametrize(
    ("grid", "periods", "widened"),
    [
        (FanOut(1, 1), 59, FanOut(1, 1)),
        (FanOut(1, 8), 59, FanOut(1, 8)),
        (FanOut(41, 1), 3, FanOut(41, 1)),
        (FanOut(41, 1), 59, FanOut(11, 4)),
        (FanOut(41, 1), 365, FanOut(6, 8)),
    ],
)
def test_widening_fan_out_never_increases_task_size(grid, periods, widened):
    assert grid.widened(periods) == widened


def test_snapshot_host_column_has_statistics_but_no_dictionary_encoding(
    spark, target_dir
):
    events = [make_web_event(user, f"host {user % 5}", jan(1)) for user in range(100)]
    loader = hosts_load(make_source_df(spark, "web_events", events), target_dir)
    loader.backfill(jan(1), jan(2))
    (file,) = list_partition_files(loader.table, jan(2))
    host_meta, user_meta, dates_meta = map(
        pq.read_metadata(file).row_group(0).column, range(3)
    )
    assert not host_meta.has_dictionary_page
    assert (
        host_meta.is_stats_set,
        user_meta.is_stats_set,
        dates_meta.is_stats_set,
    ) == (True, True, False)


def test_monthly_arrays_do_not_rebuild_map_per_element(spark):
    schema = "host string, day date, hits bigint, visitors bigint"
    arrays_df = build_monthly_arrays(
        make_df(spark, schema, [("a", jan(2), 5, 3)]), HOST_ARRAYS, jan(3)
    )
    assert "element_at(map_from_arrays" not in get_physical_plan(arrays_df)
    assert tuple(arrays_df.first()) == ("a", jan(1), [0, 5, 0], [0, 3, 0])


def test_null_user_id_is_not_counted_as_visitor(spark):
    rows = [("a", jan(1), user) for user in (None, 2**70, 2**70, 2**70 + 1)]
    events_df = make_df(spark, "host string, day date, user_id decimal(38,0)", rows)
    assert collect_sorted_rows(
        aggregate_daily_metrics(events_df, ["host"], "user_id")
    ) == [("a", jan(1), 4, 2)]
