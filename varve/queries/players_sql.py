"""DuckDB reference SQL for the player queries."""

from varve.plans.common_sql import collapse_runs
from varve.plans.players_sql import (
    MAX_ATTRIBUTES,
    PLAYER_STATES,
    SEASON_STATS,
    get_latest_attributes,
)


def _build_history_version(relation: str, tracked_columns: str, season: int) -> str:
    filtered_relation = f"(SELECT * FROM {relation} WHERE current_season <= {season})"
    validity_columns = "start_season", "end_season"
    intervals = collapse_runs(
        filtered_relation,
        "player_name",
        tracked_columns,
        "current_season",
        *validity_columns,
    )
    return f"SELECT *, {season} AS current_season FROM {intervals}"


_PLAYED_SEASONS = f"(SELECT * FROM {SEASON_STATS} WHERE season BETWEEN 1996 AND 2022)"

_PROFILES = """(
    SELECT player_name, season AS current_season, max(COLUMNS('height|college|country'))
    FROM player_seasons WHERE player_name IS NOT NULL GROUP BY player_name, season)"""

ALL_SNAPSHOTS = (
    f"SELECT * FROM {MAX_ATTRIBUTES} JOIN {PLAYER_STATES} USING (player_name)"
)

INCREMENTAL_SNAPSHOT = f"""
    SELECT * FROM {get_latest_attributes(2021)} JOIN {PLAYER_STATES} USING (player_name)
    WHERE current_season = 2021"""

CLASS_HISTORY = _build_history_version(PLAYER_STATES, "scoring_class", 2020)

STATE_HISTORY = _build_history_version(PLAYER_STATES, "scoring_class, is_active", 2022)

STATE_HISTORY_VERSIONS = " UNION ALL ".join(
    _build_history_version(PLAYER_STATES, "scoring_class, is_active", season)
    for season in range(2018, 2023)
)

PROFILE_HISTORY = _build_history_version(_PROFILES, "height, college, country", 2022)

METHOD_DIFFERENCES = f"""
    WITH stepwise AS {get_latest_attributes(2022)}
    SELECT player_name, column_name, backfill_value, stepwise_value
    FROM (FROM {MAX_ATTRIBUTES}
          UNPIVOT INCLUDE NULLS (backfill_value FOR column_name IN (* EXCLUDE player_name)))
    JOIN (FROM stepwise
          UNPIVOT INCLUDE NULLS (stepwise_value FOR column_name IN (* EXCLUDE player_name)))
         USING (player_name, column_name)
    WHERE backfill_value IS DISTINCT FROM stepwise_value
    UNION ALL
    SELECT DISTINCT player_name, 'player_name', player_name, NULL
    FROM {SEASON_STATS} ANTI JOIN stepwise USING (player_name)
    WHERE season < 1996"""

CAREER_SEASONS = f"""
    SELECT player_name, rank() OVER (PARTITION BY player_name ORDER BY season)::INT AS career_index,
           season, gp, pts, reb, ast,
           count(*) OVER (PARTITION BY player_name)::INT AS career_length
    FROM {_PLAYED_SEASONS}"""

CAREER_PROGRESS = f"""
    SELECT player_name, count(*)::INT AS seasons_played,
           min(season) AS first_season, max(season) AS last_season,
           first(pts ORDER BY season) AS first_pts, last(pts ORDER BY season) AS last_pts,
           first(season ORDER BY pts DESC, season) FILTER (pts IS NOT NULL) AS best_season,
           last_pts::DOUBLE / nullif(first_pts, 0)::DOUBLE AS pts_ratio
    FROM {_PLAYED_SEASONS} GROUP BY player_name"""

STATUS_CHANGES = f"""
    SELECT year::INT AS season,
           CASE WHEN list_min(played) = year THEN 'new'
                WHEN year IN played AND year - 1 IN played THEN 'continued'
                WHEN year IN played THEN 'returned'
                WHEN year - 1 IN played THEN 'retired'
                ELSE 'stayed_retired' END AS status,
           count(*) AS players, avg(year - list_max(played)) AS mean_years_since_last_active
    FROM (SELECT player_name, year, list(season) AS played
          FROM (SELECT *, unnest(range(season, 2023)) AS year FROM {_PLAYED_SEASONS}) GROUP BY ALL)
    GROUP BY ALL"""
