"""Compare every deterministic query with its reference SQL in DuckDB."""

import re

import pytest

from tests.support import assert_matches_sql, jan, get_physical_plan
from varve.queries import (
    activity,
    activity_sql,
    actors,
    actors_sql,
    box_scores,
    box_scores_sql,
    hosts,
    hosts_sql,
    intake,
    intake_sql,
    players,
    players_sql,
    streams,
    streams_sql,
    users,
    users_sql,
)

EXPECTED_SQL = {
    players.players_backfill: players_sql.ALL_SNAPSHOTS,
    players.players_season_load: players_sql.INCREMENTAL_SNAPSHOT,
    players.players_scd_backfill: players_sql.CLASS_HISTORY,
    players.players_scd_increment: players_sql.STATE_HISTORY,
    players.players_scd_catch_up: players_sql.STATE_HISTORY_VERSIONS,
    players.player_profile_scd_merge: players_sql.PROFILE_HISTORY,
    players.players_method_reconciliation: players_sql.METHOD_DIFFERENCES,
    players.player_history_unnest: players_sql.CAREER_SEASONS,
    players.player_career_progress: players_sql.CAREER_PROGRESS,
    players.player_status_changes: players_sql.STATUS_CHANGES,
    actors.actor_year_rollup: actors_sql.YEAR_ROLLUP,
    actors.actors_cumulative_load: actors_sql.ALL_SNAPSHOTS,
    actors.actors_year_load: actors_sql.LATEST_SNAPSHOT,
    actors.actors_late_repair: actors_sql.ALL_SNAPSHOTS,
    actors.actors_scd_backfill: actors_sql.HISTORY_WITH_NAME,
    actors.actors_scd_increment: actors_sql.MERGED_HISTORY,
    actors.actors_scd_restatement: actors_sql.RESTATED_INTERVALS,
    actors.actor_class_transitions: actors_sql.CLASS_TRANSITIONS,
    actors.actor_class_headcount: actors_sql.CLASS_HEADCOUNT,
    actors.actor_class_projection: actors_sql.CLASS_PROJECTION,
    actors.actor_longest_star_runs: actors_sql.LONGEST_STAR_RUNS,
    actors.actor_best_films: actors_sql.BEST_FILMS,
    actors.film_cast_class_as_of: actors_sql.CAST_CLASSES,
    box_scores.game_details_dedupe: box_scores_sql.LATEST_LINES,
    box_scores.player_game_facts: box_scores_sql.PLAYER_GAME_FACTS,
    box_scores.game_details_upsert: box_scores_sql.MERGED_LINES,
    box_scores.game_team_totals: box_scores_sql.TEAM_TOTALS,
    box_scores.box_scores_to_player_dimension: box_scores_sql.CAREERS,
    box_scores.player_team_scd: box_scores_sql.TEAM_HISTORY,
    box_scores.team_points_by_class: box_scores_sql.POINTS_BY_CLASS,
    users.user_browser_daily_activity: users_sql.DAILY_ACTIVITY,
    users.user_devices_datelist_load: users_sql.JANUARY_SNAPSHOTS,
    users.user_devices_day_load: users_sql.LATEST_SNAPSHOT,
    users.user_devices_late_repair: users_sql.REPAIRED_SNAPSHOTS,
    users.user_devices_datelist_int: users_sql.JANUARY_MASKS,
    users.user_datelist_map: users_sql.BROWSER_MAPS,
    users.user_devices_snapshot_rewind: users_sql.SUNDAY_SNAPSHOTS,
    users.user_activity_streaks: users_sql.ACTIVITY_RUNS,
    users.user_month_engagement: users_sql.MONTH_ENGAGEMENT,
    users.browser_active_users_rolling: users_sql.ROLLING_ACTIVE_USERS,
    users.user_cohort_retention: users_sql.COHORT_RETENTION,
    users.user_device_groups: users_sql.DEVICE_GROUPS,
    hosts.hosts_cumulated_load: hosts_sql.ALL_SNAPSHOTS,
    hosts.hosts_day_load: hosts_sql.LATEST_SNAPSHOT,
    hosts.hosts_late_repair: hosts_sql.REPAIRED_SNAPSHOTS,
    hosts.host_daily_metrics: hosts_sql.DAILY_METRICS,
    hosts.host_activity_first_load: hosts_sql.FIRST_DAY_ARRAYS,
    hosts.host_activity_day_upsert: hosts_sql.TEN_DAY_ARRAYS,
    hosts.host_activity_backfill: hosts_sql.BACKFILLED_ARRAYS,
    hosts.host_activity_month_rollover: hosts_sql.ROLLOVER_ARRAYS,
    hosts.host_activity_late_restatement: hosts_sql.RESTATED_SLOTS,
    hosts.host_month_summary: hosts_sql.MONTH_SUMMARY,
    hosts.network_daily_from_arrays: hosts_sql.NETWORK_DAILY,
    hosts.host_visit_frequency: hosts_sql.VISIT_FREQUENCY,
    hosts.host_traffic_spikes: hosts_sql.TRAFFIC_SPIKES,
    hosts.host_growth_accounting: hosts_sql.GROWTH_ACCOUNTING,
    hosts.host_audience_overlap: hosts_sql.AUDIENCE_OVERLAP,
    activity.activity_nightly_run: activity_sql.NIGHTLY_TOTALS,
    activity.activity_user_purge: activity_sql.PURGED_TOTALS,
    activity.activity_tables_reconciliation: activity_sql.VISITOR_DIFFERENCES,
    streams.stream_host_daily_metrics: streams_sql.TIMELY_DAILY_METRICS,
    streams.stream_host_closed_days: streams_sql.CLOSED_DAILY_METRICS,
    streams.stream_user_devices_datelist: streams_sql.BROWSER_LISTS,
    streams.stream_host_activity_reduced: streams_sql.MONTHLY_ARRAYS,
    streams.stream_host_user_masks: streams_sql.HOST_USER_MASKS,
    streams.stream_actors_scd: streams_sql.ACTOR_STATES,
    intake.source_key_violations: intake_sql.KEY_VIOLATIONS,
    intake.web_events_dedupe: intake_sql.FIRST_DELIVERIES,
    intake.web_events_arrival_lag: intake_sql.ARRIVAL_LAG,
    intake.web_events_landing: intake_sql.HIT_ACCOUNTING,
    intake.dimension_load_entry: intake_sql.DIMENSION_REPORT,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, source_dir, query):
    result_df = query(spark, source_dir)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, EXPECTED_SQL[query], source_dir)


@pytest.mark.parametrize(
    ("step", "first_period"),
    [
        (players.players_season_load, 1996),
        (actors.actors_year_load, 1970),
        (users.user_devices_day_load, jan(1)),
        (hosts.hosts_day_load, jan(1)),
        (hosts.host_activity_day_upsert, jan(1)),
    ],
)
def test_incremental_load_handles_first_period(spark, awkward_dir, step, first_period):
    assert not step(spark, awkward_dir, first_period).isEmpty()


def test_bitmasks_are_sorted_lexicographically_by_user_id(spark, awkward_dir):
    user_ids = [
        row.user_id
        for row in users.user_devices_datelist_int(spark, awkward_dir).collect()
    ]
    assert user_ids == sorted(user_ids)
    assert user_ids != sorted(user_ids, key=int)
