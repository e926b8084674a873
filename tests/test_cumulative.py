"""Cumulative dimensions: worked examples and parity of incremental and batch builds."""

import random

from tests.support import make_df, collect_sorted_rows, make_source_df
from varve.operators.cumulative import (
    Dimension,
    cumulate_at,
    cumulate_range,
    cumulate_step,
)
from varve.plans import actors, players


def make_seasons_df(spark, *rows):
    columns = ("player_name", "season", "pts", "college", "gp")
    return make_source_df(
        spark, "player_seasons", [dict(zip(columns, row)) for row in rows]
    )


def make_actor_films_df(spark, *rows):
    columns = ("actorid", "year", "film", "rating", "actor")
    return make_source_df(
        spark, "actor_films", [dict(zip(columns, row)) for row in rows]
    )


def collect_player_rows(snapshots_df):
    columns = [
        "current_season",
        "seasons.season",
        "scoring_class",
        "years_since_last_active",
    ]
    return collect_sorted_rows(
        snapshots_df.select("player_name", *columns, "is_active")
    )


def test_inactive_players_carry_forward_history_and_scoring_class(spark):
    seasons_df = make_seasons_df(
        spark,
        ("p1", 2000, 20.0),
        ("p1", 2002, 20.5),
        ("p2", 2001, 10.0),
        ("p2", 2002, None),
        ("p2", 2003, 15.0),
        (None, 2001, 30.0),
    )
    assert collect_player_rows(players.snapshots(seasons_df, 2000, 2003)) == [
        ("p1", 2000, [2000], "good", 0, True),
        ("p1", 2001, [2000], "good", 1, False),
        ("p1", 2002, [2000, 2002], "star", 0, True),
        ("p1", 2003, [2000, 2002], "star", 1, False),
        ("p2", 2001, [2001], "bad", 0, True),
        ("p2", 2002, [2001, 2002], "bad", 0, True),
        ("p2", 2003, [2001, 2002, 2003], "average", 0, True),
    ]


def test_backfill_includes_earlier_players_with_empty_history(spark):
    seasons_df = make_seasons_df(
        spark, ("p1", 1990, 30.0), ("p1", 1995, 30.0), ("p1", 1997, 16.0)
    )
    expected_1996 = ("p1", 1996, [], "bad", None, None)
    expected_1997 = ("p1", 1997, [1997], "good", 0, True)
    assert collect_player_rows(players.snapshots(seasons_df, 1996, 1997)) == [
        expected_1996,
        expected_1997,
    ]
    assert collect_player_rows(players.build_backfilled_snapshot(seasons_df, 1996)) == [
        expected_1996
    ]
    assert (
        collect_player_rows(players.build_incremental_snapshot(seasons_df, 1996)) == []
    )


def test_incremental_uses_latest_attribute_and_backfill_uses_max(spark):
    seasons_df = make_seasons_df(
        spark,
        ("p1", 2000, 1.0, "Zeta"),
        ("p1", 2001, 1.0, "Alpha"),
        ("p1", 2002, 1.0, None),
    )
    assert (
        players.build_incremental_snapshot(seasons_df, 2002).first().college == "Alpha"
    )
    assert players.build_backfilled_snapshot(seasons_df, 2002).first().college == "Zeta"


def test_dedupe_seasons_keeps_row_with_most_games(spark):
    seasons_df = make_seasons_df(
        spark,
        ("p1", 2000, 30.0, None, 5.0),
        ("p1", 2000, 12.0, None, 80.0),
        ("p1", 2000, 40.0),
    )
    assert collect_sorted_rows(
        players.dedupe_seasons(seasons_df).select("gp", "pts")
    ) == [(80.0, 12.0)]


def test_films_accumulate_by_year_and_avg_rating_is_rounded_before_classification(
    spark,
):
    credits_df = make_actor_films_df(
        spark,
        ("a1", 2000, "f2", 8.0, "Ann"),
        ("a1", 2000, "f1", 8.0, "Anne"),
        ("a1", 2000, "f3", 8.01),
        ("a1", 2002, "f0", 6.0),
        ("a2", 2001, "f5", 8.5),
    )
    snapshots_df = actors.build_snapshots(credits_df, 2000, 2002)
    result_df = snapshots_df.select(
        "actorid", "year", "actor", "films.film", "quality_class", "is_active"
    )
    assert collect_sorted_rows(result_df) == [
        ("a1", 2000, "Anne", ["f1", "f2", "f3"], "good", True),
        ("a1", 2001, "Anne", ["f1", "f2", "f3"], "good", False),
        ("a1", 2002, "Anne", ["f1", "f2", "f3", "f0"], "bad", True),
        ("a2", 2001, None, ["f5"], "star", True),
        ("a2", 2002, None, ["f5"], "star", False),
    ]


def test_avg_rating_rounds_half_up_to_two_decimals(spark):
    credits_df = make_actor_films_df(
        spark, ("a1", 2000, "f1", 7.0), ("a1", 2000, "f2", 7.25), ("a2", 2000)
    )
    avg_ratings_df = actors.rollup_by_year(credits_df).select("actorid", "avg_rating")
    assert collect_sorted_rows(avg_ratings_df) == [("a1", 7.13), ("a2", None)]


def test_incremental_snapshots_match_batch_snapshots(spark):
    rng = random.Random(7)
    dimension = Dimension(
        ("a", "b"), "year", None, "items", ("name",), ("tier",), ("n",), "idle"
    )
    activity_df = make_df(
        spark,
        "a int, b string, year int, items array<int>, name string, tier string, n bigint",
        [
            (
                a,
                b,
                year,
                [year, a],
                *rng.choices([*"xy", None], k=2),
                rng.choice([2, None]),
            )
            for a in range(8)
            for b in ("k", None)
            for year in range(1, 8)
            if rng.random() < 0.4
        ],
    )

    previous_df = cumulate_at(activity_df, dimension, 0)
    incremental_rows = []
    for year in range(1, 7):
        previous_df = cumulate_step(
            previous_df, activity_df, dimension, year
        ).checkpoint()
        assert collect_sorted_rows(previous_df) == collect_sorted_rows(
            cumulate_at(activity_df, dimension, year)
        )
        incremental_rows += collect_sorted_rows(previous_df)
    batch_rows = collect_sorted_rows(cumulate_range(activity_df, dimension, 1, 6))
    assert sorted(batch_rows, key=repr) == sorted(incremental_rows, key=repr)
