"""Date lists and monthly arrays: worked examples and parity of incremental and batch builds."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import feb, make_web_event, jan, collect_sorted_rows, make_source_df
from varve.functions.periods import period_range
from varve.operators import datelist, reduced
from varve.plans import traffic
from varve.plans.traffic import BROWSER_LISTS, HOST_ARRAYS, HOST_LISTS
from varve.sources.raw import read_source


@pytest.fixture(scope="module")
def hits(spark):
    rows = [
        make_web_event(1, "h1", jan(1)),
        make_web_event(1, "h1", jan(1)),
        make_web_event(None, "h1", jan(1)),
        make_web_event(1, "h1", jan(3)),
        make_web_event(2, "h2", jan(3), device=2),
        make_web_event(3, "h2", jan(3), device=9),
        make_web_event(1, "h1", jan(31)),
        make_web_event(1, "h1", feb(2)),
    ]
    return make_source_df(spark, "web_events", rows)


def test_monthly_bitmasks_exclude_unknown_devices_and_other_months(spark, hits):
    devices_df = make_source_df(spark, "devices", [(1, "A"), (2, "B"), (9, None)])
    datelists_df = traffic.build_browser_datelists(hits, devices_df)
    assert (
        datelist.datelist_range(datelists_df, BROWSER_LISTS, jan(1), jan(31)).count()
        == 31 + 29
    )
    snapshot_df = datelists_df.withColumn("date", F.lit(feb(2)))
    assert collect_sorted_rows(
        datelist.datelist_int(snapshot_df, BROWSER_LISTS, jan(15))
    ) == [
        ("1", "A", 2684354562, "10100000000000000000000000000010", feb(2)),
        ("2", "B", 536870912, "00100000000000000000000000000000", feb(2)),
    ]


def test_hits_are_counted_once_per_distinct_device_browser(spark, hits):
    devices_df = make_source_df(spark, "devices", [(1, "A"), (1, "A"), (1, "B")])
    counts_df = traffic.count_daily_browser_hits(hits, devices_df).filter(
        F.col("day") == jan(1)
    )
    assert collect_sorted_rows(counts_df) == [
        ("1", "A", jan(1), 2),
        ("1", "B", jan(1), 2),
    ]


def test_arrays_zero_fill_inactive_days_and_exclude_anonymous_hits(hits):
    assert collect_sorted_rows(
        reduced.build_monthly_arrays(
            traffic.aggregate_host_daily(hits), HOST_ARRAYS, jan(3)
        )
    ) == [
        ("h1", jan(1), [2, 0, 1], [1, 0, 1]),
        ("h2", jan(1), [0, 0, 2], [0, 0, 2]),
    ]


def test_incremental_range_and_rewound_snapshots_match(spark, awkward_dir):
    hits_df = read_source(spark, awkward_dir, "web_events")
    datelists_df = traffic.host_lists(hits_df, jan(30)).checkpoint()
    previous_df = datelists_df.limit(0)
    latest_df = datelist.datelist_range(datelists_df, HOST_LISTS, feb(2), feb(2))
    for day in period_range(jan(30), feb(2)):
        active_df = traffic.host_lists(hits_df, day, day)
        previous_df = datelist.datelist_step(
            previous_df, active_df, HOST_LISTS, day
        ).checkpoint()
        assert collect_sorted_rows(previous_df) == collect_sorted_rows(
            datelist.datelist_range(datelists_df, HOST_LISTS, day, day)
        )
        assert collect_sorted_rows(previous_df) == collect_sorted_rows(
            datelist.rewind_snapshot(latest_df, HOST_LISTS, [day, day])
        )


def test_rewinding_snapshot_to_later_date_raises(hits):
    snapshot_df = datelist.datelist_range(
        traffic.host_lists(hits), HOST_LISTS, jan(2), jan(2)
    )
    with pytest.raises(
        PySparkException, match="cannot rewind to a day after 2023-01-02"
    ):
        datelist.rewind_snapshot(snapshot_df, HOST_LISTS, [jan(1), jan(3)]).collect()


def test_out_of_order_daily_loads_match_backfilled_arrays(spark, awkward_dir):
    daily_df = traffic.aggregate_host_daily(
        read_source(spark, awkward_dir, "web_events"), jan(1)
    ).checkpoint()
    expected_df = reduced.build_monthly_arrays(daily_df, HOST_ARRAYS, jan(4))
    stored_df, array_length = expected_df.limit(0), 0
    for day in (3, 1, 4, 3, 2):
        updated_df = reduced.monthly_arrays_step(
            stored_df, daily_df, HOST_ARRAYS, jan(day), array_length
        )
        stored_df = updated_df.checkpoint()
        array_length = max(array_length, day)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(expected_df)


def test_exploding_arrays_restores_daily_metrics(spark, awkward_dir):
    daily_df = traffic.aggregate_host_daily(
        read_source(spark, awkward_dir, "web_events")
    )
    exploded_df = reduced.explode_monthly_arrays(
        reduced.build_monthly_arrays(daily_df, HOST_ARRAYS), HOST_ARRAYS
    )
    assert collect_sorted_rows(exploded_df.filter("hits > 0")) == collect_sorted_rows(
        daily_df
    )
