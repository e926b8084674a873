"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import jan, get_physical_plan, sample_dir
from varve.jobs.datelists import hosts_load
from varve.jobs.dimensions import actors_load
from varve.jobs.histories import ActorStates
from varve.queries import actors, box_scores, hosts, users
from varve.sources.raw import read_source
from varve.sources.table import Table
from varve.sources.workspace import Scratch

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table write, including constraint checks."""
    plans, original_write = [], Table._write

    def capture_plan(table, df):
        plans.append(get_physical_plan(df))
        original_write(table, df)

    monkeypatch.setattr(Table, "_write", capture_plan)
    return plans


def count_shuffles_after(operator: str, plan: str) -> int:
    """Count the exchanges between the last ``operator`` to run and the plan's root."""
    return plan[: plan.index(operator)].count("Exchange")


@pytest.mark.parametrize(
    ("make_load", "source", "periods", "pushed"),
    [
        (actors_load, "actor_films", (2019, 2020, 2021), "EqualTo(year,2021)"),
        (
            hosts_load,
            "web_events",
            (jan(1), jan(2), jan(3)),
            "LessThan(event_time,2023-01-04",
        ),
    ],
)
def test_snapshots_are_not_shuffled_in_backfill_and_shuffled_once_in_incremental_load(
    spark, awkward_dir, target_dir, written_plans, make_load, source, periods, pushed
):
    loader = make_load(read_source(spark, awkward_dir, source), target_dir)
    loader.backfill(*periods[:2])
    loader.load(periods[2])
    backfill_plan, incremental_plan = written_plans
    assert count_shuffles_after("Generate", backfill_plan) == 0
    assert count_shuffles_after("Union", incremental_plan) == 1
    assert pushed in incremental_plan


def test_scd_prunes_titles_and_incremental_load_skips_raw_facts(
    spark, awkward_dir, written_plans
):
    actors.actors_scd_increment(spark, awkward_dir)
    backfill_plan, incremental_plan = (
        plan for plan in written_plans if "start_date" in plan
    )
    assert not any(
        "collect_list" in plan or "film:string" in plan
        for plan in (backfill_plan, incremental_plan)
    )
    assert "actor_films" in backfill_plan and "actor_films" not in incremental_plan


def test_repairs_filter_actors_before_aggregating_credits(
    spark, awkward_dir, target_dir, monkeypatch
):
    credits_df = read_source(spark, awkward_dir, "actor_films")
    snapshot_loader = actors_load(credits_df, target_dir)
    actor_states = ActorStates(spark, target_dir, 2020)
    snapshot_loader.backfill(2019, 2020)
    actor_states.build(credits_df)
    plans = []
    original_materialize = Scratch.materialize

    def capture_plan(scratch, df):
        plans.append(get_physical_plan(df))
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", capture_plan)
    snapshot_loader.repair(credits_df.filter("rating > 8"))
    actor_states.restate(credits_df, credits_df.filter("rating > 8"))
    assert len(plans) == 2
    assert all(
        plan.index("partial_sum(rating") < plan.index("LeftSemi") for plan in plans
    )


def test_backfill_is_partitioned_by_fan_out(spark, target_dir):
    loader = hosts_load(
        read_source(spark, sample_dir("sf0.01"), "web_events"), target_dir
    )
    partition_ids_df = (
        loader.build(jan(1), jan(31)).select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


def test_audience_overlap_does_not_rescan_web_events(spark, awkward_dir):
    assert "web_events" not in get_physical_plan(
        hosts.host_audience_overlap(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        actors.actor_class_headcount,
        actors.film_cast_class_as_of,
        box_scores.game_details_dedupe,
        box_scores.player_team_scd,
        box_scores.team_points_by_class,
        hosts.host_growth_accounting,
        hosts.host_month_summary,
        users.browser_active_users_rolling,
        users.user_browser_daily_activity,
        users.user_cohort_retention,
    ],
    ids=lambda query: query.__name__,
)
def test_facts_are_reduced_map_side_before_first_shuffle(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    fact_scan_pattern = re.compile(
        r"FileScan.*/(web_events|actor_films|game_details|player_seasons)\."
    )
    map_stages = [
        stage for stage in plan.split("Exchange") if fact_scan_pattern.search(stage)
    ]
    assert map_stages
    assert all(re.search("Aggregate|WindowGroupLimit", stage) for stage in map_stages)
    assert "SinglePartition" not in plan and "Broadcast" not in plan
