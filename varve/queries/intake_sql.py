"""DuckDB reference SQL for the data quality checks and load reports."""

from varve.plans.actors_sql import build_snapshots
from varve.plans.players_sql import PLAYER_STATES


def _find_key_violations(table: str, *key_columns: str) -> str:
    padded_keys = [*key_columns, "NULL", "NULL"][:3]
    key_exprs = ", ".join(
        f"{column}::VARCHAR AS key_{index}"
        for index, column in enumerate(padded_keys, 1)
    )
    return f"""
        SELECT '{table}' AS table_name, {key_exprs}, count(*) AS row_count,
               count(DISTINCT content) AS variants,
               {" OR ".join(f"{column} IS NULL" for column in key_columns)} AS has_null
        FROM (SELECT COLUMNS(lambda name: name <> 'received_at') FROM {table}) AS content
        GROUP BY {", ".join(key_columns)} HAVING row_count > 1 OR has_null"""


def _build_load_report(
    dimension: str,
    relation: str,
    key_column: str,
    period_column: str,
    history_column: str,
    tracked_columns: str,
) -> str:
    return f"""
        SELECT '{dimension}' AS dimension, {period_column} AS period, count(*) AS snapshot_rows,
               count(*) FILTER (is_active) AS active_rows,
               sum(len({history_column}))::BIGINT AS history_entries,
               count(*) FILTER (opens) AS intervals_opened
        FROM (SELECT *, lag(struct_pack({tracked_columns})) OVER (PARTITION BY {key_column} ORDER BY {period_column})
                        IS DISTINCT FROM struct_pack({tracked_columns}) AS opens
              FROM {relation} WHERE {period_column} <= 2021)
        GROUP BY ALL"""


KEY_VIOLATIONS = " UNION ALL ".join(
    [
        _find_key_violations("player_seasons", "player_name", "season"),
        _find_key_violations("actor_films", "actorid", "filmid"),
        _find_key_violations("game_details", "game_id", "team_id", "player_id"),
        _find_key_violations("devices", "device_id"),
    ]
)

FIRST_DELIVERIES = """
    SELECT *, count(*) OVER hit AS deliveries
    FROM web_events
    WINDOW hit AS (PARTITION BY user_id, device_id, host, event_time)
    QUALIFY row_number() OVER (hit ORDER BY received_at) = 1"""

ARRIVAL_LAG = """
    SELECT DISTINCT day, days_late, count(*) OVER (PARTITION BY day, days_late) AS hits,
           cume_dist() OVER (PARTITION BY day ORDER BY days_late) AS share_arrived
    FROM (SELECT event_time::DATE AS day, greatest(received_at::DATE - day, 0)::INT AS days_late
          FROM web_events WHERE event_time IS NOT NULL)"""

HIT_ACCOUNTING = """
    SELECT event_time::DATE AS day, count(*) AS hits,
           count(*) - count(user_id) AS anonymous_hits, count(*) - count(host) AS no_host_hits,
           count(*) FILTER (NOT EXISTS (FROM devices
                                        WHERE devices.device_id = web_events.device_id
                                          AND browser_type IS NOT NULL)) AS no_browser_hits,
           count(*) FILTER (received_at::DATE > event_time::DATE) AS late_hits
    FROM web_events GROUP BY day"""

DIMENSION_REPORT = " UNION ALL ".join(
    [
        _build_load_report(
            "players",
            PLAYER_STATES,
            "player_name",
            "current_season",
            "seasons",
            "scoring_class, is_active",
        ),
        _build_load_report(
            "actors",
            build_snapshots(),
            "actorid",
            "year",
            "films",
            "actor, quality_class, is_active",
        ),
    ]
)
