"""Exact reference results for the approximate queries, in DuckDB SQL."""

from varve.plans.actors_sql import rollup_by_year
from varve.plans.players_sql import SEASON_STATS
from varve.plans.traffic_sql import HOST_DAYS, build_host_arrays, build_snapshots

EXACT_ARRAYS = build_host_arrays()

EXACT_PERIOD_VISITORS = f"""
    SELECT host, grain, date_trunc(grain, day)::DATE AS period_start,
           count(DISTINCT day)::INT AS active_days, count(DISTINCT user_id) AS visitors
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {HOST_DAYS})
    GROUP BY ALL"""

EXACT_ROLLING_VISITORS = f"""
    SELECT host, date AS day, count(*) FILTER (date - dates[-1] < 7) AS visitors_7d,
           count(*) FILTER (date - dates[-1] < 30) AS visitors_30d
    FROM {build_snapshots(HOST_DAYS, "host, user_id", "2023-02-28", "dates")}
    GROUP BY ALL"""

DOMINANT_VALUES = """
    SELECT column_name, key_value, count(*) AS hits
    FROM (SELECT COLUMNS('user_id|device_id|host')::VARCHAR FROM web_events)
         UNPIVOT (key_value FOR column_name IN (user_id, device_id, host))
    GROUP BY ALL HAVING 200 * hits >= (SELECT count(*) FROM web_events)"""

SORTED_CLASS_METRICS = f"""
    SELECT dimension, period, list(metric ORDER BY metric) AS metrics
    FROM (SELECT 'players' AS dimension, season AS period, pts::DOUBLE AS metric
          FROM {SEASON_STATS}
          UNION ALL
          SELECT 'actors', year, avg_rating FROM {rollup_by_year()})
    WHERE metric IS NOT NULL GROUP BY ALL"""
