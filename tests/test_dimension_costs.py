"""Test that dimension loads and their reports avoid unnecessary shuffles for any input data."""

import re

import pytest

from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    make_source_df,
    write_sources,
)
from varve.jobs.dimensions import actors_load, create_players_loader
from varve.jobs.yearly import load_dimension_tables
from varve.operators import fan_out
from varve.plans import tables
from varve.reports.stored import compute_season_totals
from varve.sources.raw import read_source
from varve.sources.table import Table


def get_shuffle_keys(df) -> list[str]:
    """Return the keys of each hash shuffle in the physical plan of ``df``, last shuffle first."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return [re.sub(r"#\d+", "", columns) for columns in matches]


@pytest.mark.parametrize("first", [2019, 2021])
@pytest.mark.parametrize("method", ["backfill", "stepwise", None])
def test_single_shuffle_build_matches_two_shuffle_build(
    spark, awkward_dir, target_dir, monkeypatch, method, first
):
    facts_df = read_source(
        spark, awkward_dir, "player_seasons" if method else "actor_films"
    )
    loader = (
        create_players_loader(facts_df, target_dir, method)
        if method
        else actors_load(facts_df, target_dir)
    )
    single_shuffle_df = loader.build(first, 2021)
    assert get_shuffle_keys(single_shuffle_df) == [loader.table.spec.key[0]]

    monkeypatch.setattr(fan_out, "HOT_KEY_BYTES", -1)
    two_shuffle_df = loader.build(first, 2021)
    assert len(get_shuffle_keys(two_shuffle_df)) == 2
    assert collect_sorted_rows(single_shuffle_df) == collect_sorted_rows(two_shuffle_df)


@pytest.mark.parametrize(
    ("name", "first_shuffle"), [("a", "player_name, season"), (None, "player_name")]
)
def test_hot_key_rows_are_pre_aggregated_before_shuffle_by_player(
    spark, target_dir, monkeypatch, name, first_shuffle
):
    monkeypatch.setattr(fan_out, "HOT_KEY_BYTES", 8 << 10, raising=False)
    names = [*map(str, range(800)), *[name] * 200]
    rows = [{"player_name": player, "season": 1996} for player in names]
    loader = create_players_loader(
        make_source_df(spark, "player_seasons", rows), target_dir
    )
    assert get_shuffle_keys(loader.build(1996, 1997))[-1] == first_shuffle


def test_profiles_are_shuffled_as_one_collision_free_string(spark, target_dir):
    profiles = [
        (None, None),
        (None, None),
        ("", None),
        (None, ""),
        ("-", ""),
        ("1:a", ""),
    ]
    profiles += [("1:", "a"), ("1:", "a"), (None, None)]
    inactive_player = {"player_name": "a", "scoring_class": "bad", "is_active": False}
    rows = [
        inactive_player
        | {"height": height, "college": college, "current_season": season}
        for season, (height, college) in enumerate(profiles, 1996)
    ]
    table = Table(spark, target_dir, tables.PLAYERS)
    table.replace(make_df(spark, tables.PLAYERS.columns, rows))
    totals_df = compute_season_totals(table)
    shuffle_input = get_physical_plan(totals_df).split("Exchange")[-1].splitlines()[1]
    assert "AS profile" in shuffle_input
    changes = [
        row.profile_changes for row in totals_df.orderBy("current_season").collect()
    ]
    assert changes == [0, 0, 1, 1, 1, 1, 1, 0, 1]


@pytest.mark.parametrize("method", ["backfill", "stepwise"])
def test_initial_yearly_run_filters_inactive_snapshots_before_history_shuffle(
    spark, awkward_dir, target_dir, monkeypatch, method
):
    plans, original_write = {}, Table._write

    def spy_write(table, df):
        plans[table.spec.name] = get_physical_plan(df)
        original_write(table, df)

    monkeypatch.setattr(Table, "_write", spy_write)
    load_dimension_tables(spark, awkward_dir, target_dir, 2020, method)
    for loader in (
        create_players_loader(
            read_source(spark, awkward_dir, "player_seasons"), target_dir, method
        ),
        actors_load(read_source(spark, awkward_dir, "actor_films"), target_dir),
    ):
        history_loader = loader.history()
        map_side_plan = plans[history_loader.table.spec.name].split("Exchange")[-1]
        assert re.search(r"Filter .*is_active#\d+ OR", map_side_plan)
        expected_df = history_loader.build(2020, 2020).select(
            history_loader.table.schema.names
        )
        assert collect_sorted_rows(history_loader.table.read()) == collect_sorted_rows(
            expected_df
        )


def test_history_tracks_inactive_snapshot_changes_across_separate_loads(
    spark, tmp_path, target_dir
):
    base_row = {"player_name": "a", "season": 1996}
    initial_df = make_source_df(spark, "player_seasons", [base_row | {"pts": 1.0}])
    create_players_loader(initial_df, target_dir, "backfill").backfill(1996, 1997)
    corrected_dir = write_sources(
        tmp_path / "raw", player_seasons=[base_row | {"pts": 30.0}]
    )
    load_dimension_tables(spark, corrected_dir, target_dir, 1998)
    assert collect_sorted_rows(Table(spark, target_dir, tables.PLAYERS_SCD).read()) == [
        ("a", "bad", False, 1997, 1997, 1998),
        ("a", "bad", True, 1996, 1996, 1998),
        ("a", "star", False, 1998, 1998, 1998),
    ]
