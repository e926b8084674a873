"""DuckDB SQL subqueries for the player model. Each snapshot is computed from scratch."""

from varve.plans.common_sql import classify_tier

SEASON_STATS = """(
    SELECT DISTINCT ON (player_name, season) player_name, season, gp, pts, reb, ast
    FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    ORDER BY gp DESC NULLS LAST, pts DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST)"""

_DESCRIPTIVE_COLUMNS = "COLUMNS('^(height|college|country|draft_.*)$')"

MAX_ATTRIBUTES = f"""(
    SELECT player_name, max({_DESCRIPTIVE_COLUMNS}) FROM player_seasons GROUP BY player_name)"""


def get_latest_attributes(season: int) -> str:
    """Return a subquery for each player's latest non-null descriptive values as of ``season``."""
    return f"""(
        SELECT player_name, arg_max({_DESCRIPTIVE_COLUMNS}, season)
        FROM (SELECT player_name, season, max({_DESCRIPTIVE_COLUMNS})
              FROM player_seasons
              WHERE season BETWEEN 1996 AND {season}
              GROUP BY player_name, season)
        GROUP BY player_name)"""


PLAYER_STATES = f"""(
    SELECT player_name, seasons,
           {classify_tier("seasons[-1].pts", 10, 15, 20)} AS scoring_class,
           current_season - seasons[-1].season AS years_since_last_active,
           current_season = seasons[-1].season AS is_active,
           current_season
    FROM (
        SELECT player_name, current_season::INT AS current_season,
               coalesce(list(struct_pack(season, gp, pts, reb, ast) ORDER BY season)
                        FILTER (season >= 1996), []) AS seasons
        FROM (SELECT *, unnest(range(greatest(season, 1996), 2023)) AS current_season
              FROM {SEASON_STATS})
        GROUP BY ALL))"""
