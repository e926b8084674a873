"""Test trained models against a brute-force fit or by their accuracy on held-out days."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    feb,
    make_df,
    make_web_event,
    jan,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    make_source_df,
)
from varve.models.points import forecast_points
from varve.models.returns import predict_return_probability
from varve.models.visitors import forecast_visitors
from varve.operators.regression import fit_least_squares
from varve.plans import players_sql, traffic, traffic_sql
from varve.queries import hosts, players, users
from varve.sources.raw import read_source


def host_visitors(source_dir):
    """Return visitor counts by host and day, defaulting to 0 for days without activity."""
    daily_counts = run_sql(
        f"SELECT host, day, visitors FROM {traffic_sql.host_daily()}", source_dir
    )
    visitors = defaultdict(lambda: defaultdict(int))
    for host, day, count in collect_sorted_rows(daily_counts):
        visitors[host][day] = count
    return visitors


def build_retention_examples(source_dir, cutoff_date):
    """Return the ID, active day count and retention label of each recently active user."""
    offsets = defaultdict(set)
    for user, event_time in collect_sorted_rows(
        run_sql("SELECT user_id, event_time FROM web_events", source_dir)
    ):
        if user is not None and event_time is not None:
            offsets[str(user)].add((event_time.date() - cutoff_date).days)
    examples = [
        (user, sum(-28 < day <= 0 for day in days), any(0 < day <= 14 for day in days))
        for user, days in offsets.items()
    ]
    return sorted(example for example in examples if example[1])


def compute_auc(scores, labels):
    margins = scores[labels][:, None] - scores[~labels]
    return np.mean((margins > 0) + 0.5 * (margins == 0))


def filter_events_through(events_df, end_date):
    return events_df.filter(F.col("event_time").cast("date") <= end_date)


def test_points_forecast_matches_direct_least_squares_fit(spark, source_dir):
    season_stats = collect_sorted_rows(
        run_sql(f"FROM {players_sql.SEASON_STATS}", source_dir)
    )
    points = {(name, season): pts for name, season, _, pts, *_ in season_stats}
    examples = [
        (name, season, [1, *stats], points.get((name, season + 1)))
        for name, season, *stats in season_stats
        if season >= 1996 and None not in stats
    ]
    training_set = [
        (x, y) for _, season, x, y in examples if season <= 2020 and y is not None
    ]
    weights = np.linalg.lstsq(*map(np.array, zip(*training_set)))[0]

    expected = []
    for name, season, features, actual in examples:
        if season == 2021:
            predicted = weights @ features
            label = ["bad", "average", "good", "star"][
                sum(predicted > b for b in (10, 15, 20))
            ]
            expected.append((name, pytest.approx(predicted, abs=1e-9), label, actual))
    assert (
        expected
        and collect_sorted_rows(players.player_points_forecast(spark, source_dir))
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "is_unique"),
    [
        ([], False),
        ([(1, 2, 3), (2, 1, 5), (None, 9, 9)], False),
        ([(x, 0.1, x * x) for x in range(50)], False),
        ([(x / 10, 3 * x / 10 + 1, x % 7) for x in range(50)], False),
        ([(1e6 + x, x % 3 / 1e3, x % 7) for x in range(50)], True),
    ],
    ids=["no case", "too few cases", "constant", "collinear", "badly scaled"],
)
def test_least_squares_reports_whether_solution_is_unique(spark, rows, is_unique):
    training_df = make_df(spark, "a double, b double, y double", rows).repartition(3)
    assert fit_least_squares(training_df, ["a", "b"], "y").is_unique == is_unique


def test_points_forecast_is_null_for_underdetermined_fit(spark):
    base_row = {"player_name": "p1", "gp": 80, "pts": 25, "reb": 1, "ast": 1}
    rows = [{**base_row, "season": season} for season in (2020, 2021)]
    forecast_df = forecast_points(make_source_df(spark, "player_seasons", rows), 2021)
    assert collect_sorted_rows(forecast_df) == [("p1", None, "bad", None)]


def test_return_model_beats_base_rate_and_active_days_baselines(spark):
    source_dir = sample_dir("sf0.01")
    rows = collect_sorted_rows(users.user_return_model(spark, source_dir))
    assert [row[:3] for row in rows] == build_retention_examples(source_dir, feb(14))

    _, active_days, returned, probability = map(np.array, zip(*rows))
    base_rate = np.mean(
        [example[2] for example in build_retention_examples(source_dir, jan(31))]
    )
    assert np.mean((probability - returned) ** 2) <= 0.9 * np.mean(
        (base_rate - returned) ** 2
    )
    assert compute_auc(probability, returned) >= compute_auc(active_days, returned)


def test_return_model_does_not_leak_data_after_cutoff(spark, awkward_dir):
    events_df = read_source(spark, awkward_dir, "web_events")
    rows = collect_sorted_rows(predict_return_probability(events_df, jan(31), feb(14)))
    assert [row[:3] for row in rows] == build_retention_examples(awkward_dir, feb(14))
    point_in_time_rows = collect_sorted_rows(
        predict_return_probability(
            filter_events_through(events_df, feb(14)), jan(31), feb(14)
        )
    )
    assert [row[3] for row in point_in_time_rows] == pytest.approx(
        [row[3] for row in rows], abs=1e-9
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    with pytest.raises(ValueError):
        predict_return_probability(events_df, feb(1), feb(14))


def test_users_are_scored_without_training_examples(spark):
    events_df = make_source_df(spark, "web_events", [make_web_event(1, "h1", feb(10))])
    assert collect_sorted_rows(
        predict_return_probability(events_df, jan(31), feb(14))
    ) == [("1", 1, False, 0.5)]


def test_visitor_forecast_beats_seasonal_naive_baseline(spark):
    rows = collect_sorted_rows(
        hosts.host_visitors_forecast(spark, sample_dir("sf0.01"))
    )
    actual, previous_week, forecast = np.log1p([row[2:] for row in rows]).T
    assert np.sum((forecast - actual) ** 2) <= 0.9 * np.sum(
        (previous_week - actual) ** 2
    )


def test_visitor_forecast_covers_every_host_without_data_leakage(spark, awkward_dir):
    rows = collect_sorted_rows(hosts.host_visitors_forecast(spark, awkward_dir))
    assert [row[:4] for row in rows] == sorted(
        (host, day, visitors[day], visitors[day - timedelta(7)])
        for host, visitors in host_visitors(awkward_dir).items()
        if any(jan(1) <= day <= feb(21) for day in visitors)
        for day in map(feb, range(22, 29))
    )
    events_df = filter_events_through(
        read_source(spark, awkward_dir, "web_events"), feb(21)
    )
    point_in_time_rows = collect_sorted_rows(
        forecast_visitors(
            traffic.aggregate_host_daily(events_df, jan(1)), jan(1), feb(21)
        )
    )
    assert [row[4] for row in point_in_time_rows] == pytest.approx(
        [row[4] for row in rows], abs=1e-9
    )
    assert all(0 <= row[4] < np.inf for row in rows)


def test_visitor_forecast_training_includes_earliest_days(spark):
    daily_df = traffic.aggregate_host_daily(
        read_source(spark, sample_dir("sf0.001"), "web_events"), jan(1)
    )

    def compute_forecast_total(inflated_day):
        factor = F.when(F.col("day") == inflated_day, 1000).otherwise(1)
        inflated_df = daily_df.withColumn("visitors", F.col("visitors") * factor)
        return sum(
            row[4]
            for row in collect_sorted_rows(
                forecast_visitors(inflated_df, jan(1), feb(21))
            )
        )

    baseline_total = compute_forecast_total(feb(22))
    assert all(
        compute_forecast_total(jan(day)) != pytest.approx(baseline_total, rel=1e-3)
        for day in (1, 2, 3)
    )


def test_weekly_profile_clusters_converge_and_explain_variance(spark, source_dir):
    weekday_counts = {}
    for host, visitors in host_visitors(source_dir).items():
        days = [day for day in visitors if jan(4) <= day <= feb(28)]
        if sum(visitors[day] for day in days) >= 20:
            weekday_counts[host] = np.bincount(
                [d.weekday() for d in days], [visitors[d] for d in days], 7
            )
    rows = collect_sorted_rows(hosts.host_rhythm_clusters(spark, source_dir))
    assert [row[:3] for row in rows] == [
        (host, counts.sum(), counts[5:].sum() / counts.sum())
        for host, counts in sorted(weekday_counts.items())
    ]

    profiles = np.array([weekday_counts[row[0]] / row[1] for row in rows])
    clusters = np.array([row[3] for row in rows])
    assert set(clusters) == {0, 1, 2}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.75 * len(
        rows
    ) * profiles.var(0).sum()
