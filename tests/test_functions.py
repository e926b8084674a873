"""Test column expressions and period arithmetic."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import feb, make_df, jan, collect_sorted_rows
from varve.functions import bitmask, periods
from varve.functions.tiers import TierScale


def test_boundary_value_gets_lower_tier_and_null_gets_lowest(spark):
    cases = [
        (None, "bad"),
        (10.0, "bad"),
        (15.0, "average"),
        (20.0, "good"),
        (20.5, "star"),
    ]
    points_df = make_df(spark, "pts double", cases)
    assert (
        collect_sorted_rows(
            points_df.select("pts", TierScale((10, 15, 20)).classify(F.col("pts")))
        )
        == cases
    )


@pytest.mark.parametrize("bounds", [(1, 2), (3, 2, 1), (1, 1, 2)])
def test_tier_scale_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        TierScale(bounds)


def test_periods_can_be_years_or_days():
    assert periods.period_range(jan(31), feb(2)) == [jan(31), feb(1), feb(2)]
    assert periods.period_range(2001, 2000) == []
    assert periods.find_contiguous_ranges([5, 1, 2, 2, 7, 6]) == [(1, 2), (5, 7)]
    assert [periods.parse_period(text) for text in ("-3", "2023-01-31")] == [
        -3,
        jan(31),
    ]


def test_empty_range_generates_no_periods(spark):
    ranges_df = make_df(spark, "first int, last int", [(3, 1), (5, 6), (None, 2)])
    assert collect_sorted_rows(
        ranges_df.select(periods.each_period(ranges_df["first"], ranges_df.last))
    ) == [(5,), (6,)]


def test_bitmasks_are_calendar_aligned_and_ignore_other_months(spark):
    date_lists = [([jan(1), jan(3), jan(3), jan(31), feb(2)],), ([date(2022, 1, 5)],)]
    mask = bitmask.pack_month(F.col("dates"), F.lit(jan(1)))
    masks_df = make_df(spark, "dates array<date>", date_lists).select(
        mask, bitmask.to_bit_string(mask)
    )
    assert collect_sorted_rows(masks_df) == [
        (0, "0" * 32),
        (2684354562, "10100000000000000000000000000010"),
    ]


def test_bitmask_metrics_match_date_lists_for_all_month_lengths(spark):
    rng = random.Random(3)
    cases, expected = [], []
    for month in (
        date(year, month_num, 1) for year in (2023, 2024) for month_num in range(1, 13)
    ):
        month_days = periods.period_range(month, periods.month_end(month))
        for density in (0, 0.1, 0.6, 1):
            active_days = [day for day in month_days if rng.random() < density]
            weekend_count = sum(day.weekday() >= 5 for day in active_days)
            streaks = [
                last.day - first.day + 1
                for first, last in periods.find_contiguous_ranges(active_days)
            ]
            last_week_count = len(set(active_days) & set(month_days[-7:]))
            expected.append(
                (
                    len(cases),
                    active_days,
                    weekend_count,
                    max(streaks, default=0),
                    last_week_count,
                )
            )
            cases.append((len(cases), month, active_days))

    month, mask = F.col("month"), F.col("mask")
    metrics_df = (
        make_df(spark, "id int, month date, dates array<date>", cases)
        .withColumn("mask", bitmask.pack_month(F.col("dates"), month))
        .select(
            "id",
            bitmask.unpack_month(mask, month),
            F.bit_count(mask.bitwiseAND(bitmask.weekend_mask(month))),
            bitmask.longest_streak(mask),
            F.bit_count(mask.bitwiseAND(bitmask.last_days_mask(month, 7))),
        )
    )
    assert collect_sorted_rows(metrics_df) == expected
