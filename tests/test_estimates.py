"""Test that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tests.support import assert_matches_sql, jan, collect_sorted_rows, run_sql
from varve.operators import sketches
from varve.queries import estimates, estimates_sql


def assert_counts_are_close(pairs):
    """Assert all estimates are within 15% or 3, 99% are within 5% or 2, and zeros are exact."""
    assert pairs
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
    close_count = sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    )
    assert close_count >= 0.99 * len(pairs)


def pair_with_expected_rows(result_df, sql, source_dir, num_exact_cols):
    """Assert the leading columns match and return the rest as (estimated, exact) pairs."""
    estimated = collect_sorted_rows(result_df)
    exact = collect_sorted_rows(run_sql(sql, source_dir))
    assert [row[:num_exact_cols] for row in estimated] == [
        row[:num_exact_cols] for row in exact
    ]
    return [
        (actual[num_exact_cols:], expected[num_exact_cols:])
        for actual, expected in zip(estimated, exact)
    ]


def test_monthly_arrays_have_exact_hits_and_approximate_visitors(spark, source_dir):
    result_df = estimates.host_activity_reduced_approx(spark, source_dir)
    rows = pair_with_expected_rows(result_df, estimates_sql.EXACT_ARRAYS, source_dir, 3)
    assert_counts_are_close(
        [pair for (estimated,), (exact,) in rows for pair in zip(estimated, exact)]
    )


def test_weekly_and_monthly_sketch_rollups_are_within_tolerance(spark, source_dir):
    result_df = estimates.host_visitors_rollup_approx(spark, source_dir)
    rows = pair_with_expected_rows(
        result_df, estimates_sql.EXACT_PERIOD_VISITORS, source_dir, 4
    )
    assert_counts_are_close([pair for row in rows for pair in zip(*row)])


def test_rolling_visitor_estimates_are_within_tolerance(spark, source_dir):
    result_df = estimates.host_rolling_visitors_approx(spark, source_dir)
    rows = pair_with_expected_rows(
        result_df, estimates_sql.EXACT_ROLLING_VISITORS, source_dir, 2
    )
    assert_counts_are_close([pair for row in rows for pair in zip(*row)])


def test_high_cardinality_sketches_stay_small_and_accurate(spark):
    day_offset = (F.col("id") / 60_000).cast("int")
    events_df = spark.range(300_000).select(
        F.lit("big").alias("host"),
        F.date_add(F.lit(jan(2)), day_offset).alias("day"),
        (F.col("id") - day_offset * 30_000).cast("decimal(38,0)").alias("user_id"),
    )
    daily_df = sketches.build_daily_sketches(
        events_df, ["host"], "user_id"
    ).checkpoint()
    assert daily_df.agg(F.max(F.length("sketch"))).first()[0] < 17 * 1024
    pairs = [
        (row.visitors, 60_000)
        for row in sketches.estimate_daily_visitors(daily_df).collect()
    ]
    weekly_row = sketches.estimate_period_visitors(daily_df, ["host"], ["week"]).first()
    assert_counts_are_close([*pairs, (weekly_row.visitors, 180_000)])


def test_heavy_hitters_are_found_and_counted_exactly(spark, source_dir):
    result_df = estimates.dominant_traffic_approx(spark, source_dir)
    assert_matches_sql(result_df, estimates_sql.DOMINANT_VALUES, source_dir)


def test_heavy_hitter_at_threshold_is_found_despite_long_tail_in_every_partition(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 101 == 1, -2)
        .when(row_id % 3 > 0, row_id)
    )
    values_df = spark.range(0, 50_000, 1, 16).select(value.alias("value"))
    assert collect_sorted_rows(
        sketches.find_heavy_hitters(values_df, ["value"], 0.01)
    ) == [("value", "-1", 500)]


def test_percentiles_are_within_rank_error_bound(spark, source_dir):
    result_df = estimates.class_bounds_quantiles_approx(spark, source_dir)
    rows = pair_with_expected_rows(
        result_df, estimates_sql.SORTED_CLASS_METRICS, source_dir, 2
    )
    for (entity_count, *percentiles), (values,) in rows:
        assert entity_count == len(values)
        assert percentiles == sorted(percentiles)
        for quantile, value in zip(estimates.PERCENTILES.values(), percentiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * entity_count) <= 0.001 * entity_count + 1
                for rank in ranks
            )
