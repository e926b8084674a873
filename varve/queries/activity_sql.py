"""Expected results of the queries across all three activity tables, in DuckDB SQL."""

from varve.plans.traffic_sql import (
    HOST_HITS,
    count_daily_browser_hits,
    generate_date_series,
    host_daily,
)

_BOT_USERS = """(
    SELECT user_id FROM web_events JOIN devices USING (device_id)
    WHERE browser_type LIKE '%Bot' AND user_id IS NOT NULL)"""


def _build_daily_totals(end_date: str, condition: str) -> str:
    """Return SQL for a full load's daily totals through ``end_date``, filtered by ``condition``."""
    load_filter = f"{condition} AND day BETWEEN DATE '2023-01-01' AND DATE '{end_date}'"
    return f"""(
        WITH browsers AS MATERIALIZED {count_daily_browser_hits(load_filter)},
        visits AS MATERIALIZED (
            SELECT host, user_id, month, day, count(*) AS hits
            FROM {HOST_HITS} WHERE {load_filter} GROUP BY ALL)
        SELECT held AS day,
               (SELECT count(DISTINCT (user_id, browser_type)) FROM browsers WHERE day <= held)
                   AS browser_rows,
               (SELECT count(*) FROM browsers WHERE day <= held) AS browser_entries,
               (SELECT count(DISTINCT (host, user_id)) FROM visits WHERE day <= held) AS host_rows,
               (SELECT count(*) FROM visits WHERE day <= held) AS host_entries,
               (SELECT coalesce(sum(hits), 0)::BIGINT FROM visits WHERE day = held) AS hits,
               (SELECT count(*) FROM visits WHERE day = held) AS host_visitors,
               (SELECT count(DISTINCT host) FROM visits WHERE month = date_trunc('month', held))
                   AS array_rows
        FROM (SELECT {generate_date_series("DATE '2023-01-01'", f"DATE '{end_date}'")} AS held))"""


NIGHTLY_TOTALS = " UNION ALL ".join(
    f"SELECT {run_number} AS run, * EXCLUDE (array_rows) FROM {_build_daily_totals(end_date, arrival_filter)}"
    for run_number, end_date, arrival_filter in [
        (1, "2023-02-27", "received_at < TIMESTAMP '2023-02-28'"),
        (2, "2023-02-28", "received_at < TIMESTAMP '2023-03-01'"),
        (3, "2023-02-28", "true"),
    ]
)

PURGED_TOTALS = f"""
    SELECT day, kept.browser_rows, whole.browser_rows - kept.browser_rows AS browser_rows_removed,
           kept.host_rows, whole.host_rows - kept.host_rows AS host_rows_removed,
           kept.hits, whole.hits - kept.hits AS hits_removed, kept.host_visitors, kept.array_rows
    FROM {_build_daily_totals("2023-02-28", f"user_id NOT IN {_BOT_USERS}")} AS kept
    JOIN {_build_daily_totals("2023-02-28", "true")} AS whole USING (day)"""

VISITOR_DIFFERENCES = f"""
    SELECT host, day, coalesce(lists.visitors, 0) AS list_visitors,
           coalesce(arrays.visitors, 0) AS array_visitors,
           ['lists_short', 'match', 'arrays_short'][2 + sign(list_visitors - array_visitors)]
               AS status
    FROM {host_daily("received_at::DATE <= day")} AS lists
    FULL JOIN {host_daily("day <> DATE '2023-02-01'")} AS arrays USING (host, day)
    WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'"""
