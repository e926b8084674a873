"""DuckDB SQL subqueries for the traffic model. Each snapshot is computed from scratch."""

HOST_HITS = """(
    SELECT *, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month
    FROM web_events
    WHERE user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL)"""

HOST_DAYS = f"(SELECT DISTINCT host, user_id, month, day FROM {HOST_HITS})"


def generate_date_series(start_expr: str, end_expr: str) -> str:
    """Return SQL that generates one row per date between two SQL expressions, inclusive."""
    return f"unnest(generate_series({start_expr}, {end_expr}, INTERVAL 1 DAY))::DATE"


def count_daily_browser_hits(condition: str = "true") -> str:
    """Return SQL that counts hits per user, browser and day, filtered by ``condition``."""
    return f"""(
        SELECT user_id::VARCHAR AS user_id, browser_type, event_time::DATE AS day,
               count(*) AS num_events
        FROM web_events JOIN (SELECT DISTINCT * FROM devices) USING (device_id)
        WHERE user_id IS NOT NULL AND browser_type IS NOT NULL AND day IS NOT NULL AND {condition}
        GROUP BY ALL)"""


def host_daily(condition: str = "true") -> str:
    """Return SQL that counts hits and visitors per host and day, filtered by ``condition``."""
    return f"""(
        SELECT host, month, day, count(*) AS hits, count(DISTINCT user_id) AS visitors
        FROM {HOST_HITS} WHERE {condition} GROUP BY ALL)"""


def build_host_slots(condition: str = "true", end_date: str = "9999-12-31") -> str:
    """Return ``host_daily`` SQL with each month's missing days zero-filled through ``end_date``."""
    date_series = generate_date_series(
        "month", f"least(last_day(month), DATE '{end_date}')"
    )
    return f"""(
        WITH daily AS {host_daily(condition)}
        SELECT host, month, day, coalesce(hits, 0) AS hits, coalesce(visitors, 0) AS visitors
        FROM (SELECT host, month, {date_series} AS day FROM (SELECT DISTINCT host, month FROM daily))
        LEFT JOIN daily USING (host, month, day))"""


def build_host_arrays(condition: str = "true", end_date: str = "9999-12-31") -> str:
    """Return SQL that aggregates ``build_host_slots`` into arrays, one row per host and month."""
    return f"""
        SELECT host, month, list(hits ORDER BY day) AS hit_array,
               list(visitors ORDER BY day) AS unique_visitors
        FROM {build_host_slots(condition, end_date)} GROUP BY ALL"""


def build_snapshots(
    active_days_sql: str, keys: str, end_date: str, datelist_column: str
) -> str:
    """Return SQL for each key's daily date list snapshots from 2023-01-01 through ``end_date``."""
    return f"""(
        SELECT {keys}, date, list(day ORDER BY day) AS {datelist_column}
        FROM (SELECT *, {generate_date_series("day", f"DATE '{end_date}'")} AS date
              FROM {active_days_sql} WHERE day >= DATE '2023-01-01')
        GROUP BY ALL)"""
