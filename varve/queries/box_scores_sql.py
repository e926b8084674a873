"""Expected results of the box score queries, in DuckDB SQL."""

from varve.plans.common_sql import classify_tier
from varve.plans.players_sql import PLAYER_STATES

_OTHER_COLUMNS = """team_abbreviation team_city player_name nickname start_position comment min
    fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb dreb stl blk turnovers pf plus_minus"""


def _select_latest_lines(*tiebreak_columns: str) -> str:
    order_by = ", ".join(
        f'"{name}" DESC NULLS LAST' for name in ("received_at", *tiebreak_columns)
    )
    return f"""(
        SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details ORDER BY {order_by})"""


LATEST_LINES = f"""
    SELECT * EXCLUDE (received_at) FROM {_select_latest_lines("pts", "reb", "ast", *_OTHER_COLUMNS.split())}"""

PLAYER_GAME_FACTS = f"""
    SELECT game_id, team_id, player_id, game_date, season,
           start_position IS NOT NULL AS started, comment IS NOT NULL AS sat_out,
           try(split_part(min, ':', 1)::INT * 60 + split_part(min || ':0', ':', 2)::INT) AS seconds,
           fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, turnovers, pf, pts,
           plus_minus
    FROM ({LATEST_LINES}) LEFT JOIN games USING (game_id)"""

MERGED_LINES = f"""
    SELECT game_id, team_id, player_id, pts, reb, ast, received_at,
           CASE WHEN received_at < TIMESTAMP '2023-01-01' THEN 'kept'
                WHEN EXISTS (FROM game_details AS early
                             WHERE early.received_at < TIMESTAMP '2023-01-01'
                               AND early.game_id = line.game_id
                               AND early.team_id IS NOT DISTINCT FROM line.team_id
                               AND early.player_id IS NOT DISTINCT FROM line.player_id)
                THEN 'updated' ELSE 'inserted' END AS action
    FROM {_select_latest_lines("pts", "reb", "ast")} AS line"""

TEAM_TOTALS = f"""
    SELECT *, CASE WHEN count(*) OVER game = 2 THEN pts > min(pts) OVER game END AS won
    FROM (SELECT game_id, team_id, count(*) AS raw_lines, coalesce(sum(pts), 0) AS raw_pts
          FROM game_details GROUP BY ALL)
    JOIN (SELECT game_id, team_id, count(*) AS kept_lines, coalesce(sum(pts), 0) AS pts
          FROM {_select_latest_lines("pts")} GROUP BY ALL) USING (game_id, team_id)
    WINDOW game AS (PARTITION BY game_id)"""

CAREERS = f"""
    WITH lines AS (
        SELECT player_id, season, pts, unnest(range(season, 2023))::INT AS current_season,
               avg(pts) OVER (PARTITION BY player_id, season) AS season_mean
        FROM {_select_latest_lines("pts")} JOIN games USING (game_id)
        WHERE player_id IS NOT NULL AND pts IS NOT NULL)
    SELECT player_id, current_season,
           count(*) FILTER (season = current_season) AS games_played,
           avg(pts) FILTER (season = current_season) AS pts_per_game,
           count(*) AS career_games, sum(pts) AS career_pts,
           {classify_tier("arg_max(season_mean, season)", 10, 15, 20)} AS scoring_class,
           current_season - max(season) AS years_since_last_active,
           current_season = max(season) AS is_active
    FROM lines GROUP BY player_id, current_season"""

TEAM_HISTORY = """
    WITH game_days AS (
        SELECT player_id, game_date, min(team_id) AS team_id
        FROM game_details JOIN games USING (game_id)
        WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND game_date IS NOT NULL
        GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC) AS overall,
               row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date DESC) AS there
        FROM game_days)
    SELECT player_id, team_id, min(game_date) AS start_date, max(game_date) AS end_date,
           count(*)::INT AS game_days, min(overall) = 1 AS is_current
    FROM ranked GROUP BY player_id, team_id, overall - there"""

POINTS_BY_CLASS = f"""
    SELECT team_id, season, coalesce(scoring_class, 'unknown') AS scoring_class,
           count(*) AS line_count, sum(pts) AS pts
    FROM {_select_latest_lines("pts", "player_name")}
    JOIN games USING (game_id)
    LEFT JOIN (SELECT player_name, current_season AS season, scoring_class FROM {PLAYER_STATES})
         USING (player_name, season)
    WHERE team_id IS NOT NULL AND pts IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL"""
