"""DuckDB reference SQL for the user queries."""

from varve.plans.traffic_sql import (
    count_daily_browser_hits,
    generate_date_series,
    build_snapshots,
)

_KEYS = "user_id, browser_type"
_DATELIST_COLUMN = "device_activity_datelist"
_SNAPSHOTS_THROUGH_JANUARY = build_snapshots(
    count_daily_browser_hits(), _KEYS, "2023-01-31", _DATELIST_COLUMN
)
_SNAPSHOTS_THROUGH_FEBRUARY = build_snapshots(
    count_daily_browser_hits(), _KEYS, "2023-02-28", _DATELIST_COLUMN
)
_ON_TIME_SNAPSHOTS = build_snapshots(
    count_daily_browser_hits("received_at::DATE <= day"), _KEYS, "2023-01-31", "stored"
)

DAILY_ACTIVITY = f"SELECT * FROM {count_daily_browser_hits()}"

JANUARY_SNAPSHOTS = f"SELECT * FROM {_SNAPSHOTS_THROUGH_JANUARY}"

LATEST_SNAPSHOT = (
    f"SELECT * FROM {_SNAPSHOTS_THROUGH_FEBRUARY} WHERE date = DATE '2023-02-28'"
)

SUNDAY_SNAPSHOTS = (
    f"SELECT * FROM {_SNAPSHOTS_THROUGH_FEBRUARY} WHERE dayname(date) = 'Sunday'"
)

REPAIRED_SNAPSHOTS = f"""
    SELECT * EXCLUDE (stored), if(stored IS NULL, 'inserted', 'updated') AS action
    FROM {_SNAPSHOTS_THROUGH_JANUARY} LEFT JOIN {_ON_TIME_SNAPSHOTS} USING ({_KEYS}, date)
    WHERE stored IS DISTINCT FROM {_DATELIST_COLUMN}"""

JANUARY_MASKS = f"""
    SELECT {_KEYS}, bit_or(1::BIGINT << (32 - day(day))) AS datelist_int,
           lpad(bin(datelist_int), 32, '0') AS datelist_bit, DATE '2023-01-31' AS date
    FROM {count_daily_browser_hits()}
    WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
    GROUP BY {_KEYS} ORDER BY {_KEYS}"""

BROWSER_MAPS = f"""
    SELECT user_id, date, map_from_entries(list((browser_type, {_DATELIST_COLUMN}))) AS {_DATELIST_COLUMN}
    FROM ({LATEST_SNAPSHOT}) GROUP BY ALL"""

ACTIVITY_RUNS = f"""
    SELECT {_KEYS}, is_active, min(date) AS start_date, max(date) AS end_date,
           count(*)::INT AS spell_days
    FROM (SELECT *, date IN {_DATELIST_COLUMN} AS is_active,
                 date - rank() OVER (PARTITION BY {_KEYS}, is_active ORDER BY date)::INT AS island
          FROM {_SNAPSHOTS_THROUGH_FEBRUARY})
    GROUP BY {_KEYS}, is_active, island"""

MONTH_ENGAGEMENT = f"""
    WITH active AS (SELECT *, date_trunc('month', day)::DATE AS month FROM {count_daily_browser_hits()}),
    days AS (
        SELECT *, day - rank() OVER (PARTITION BY user_id, month ORDER BY day)::INT AS island
        FROM (SELECT DISTINCT user_id, month, day FROM active))
    SELECT user_id, month, browsers, sum(1::BIGINT << (32 - day(day)))::BIGINT AS datelist_int,
           count(*)::INT AS days_active, count(*) FILTER (isodow(day) > 5)::INT AS weekend_days,
           max(streak)::INT AS longest_streak,
           bool_or(last_day(day) - day < 7) AS active_last_week
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, month, island) AS streak FROM days)
    JOIN (SELECT user_id, month, count(DISTINCT browser_type)::INT AS browsers
          FROM active GROUP BY ALL) USING (user_id, month)
    GROUP BY ALL"""

ROLLING_ACTIVE_USERS = f"""
    SELECT browser_type, date AS day,
           count(*) FILTER (date - {_DATELIST_COLUMN}[-1] < 1) AS active_1d,
           count(*) FILTER (date - {_DATELIST_COLUMN}[-1] < 7) AS active_7d,
           count(*) FILTER (date - {_DATELIST_COLUMN}[-1] < 30) AS active_30d,
           count(*) AS known_users
    FROM {_SNAPSHOTS_THROUGH_FEBRUARY} GROUP BY ALL"""

COHORT_RETENTION = f"""
    WITH users AS (
        SELECT user_id, list(event_time::DATE) AS days, list_min(days) AS cohort_day
        FROM web_events
        WHERE user_id IS NOT NULL
          AND event_time::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'
        GROUP BY user_id)
    SELECT cohort_day, (day - cohort_day)::INT AS days_since, count(*) AS cohort_size,
           count(*) FILTER (day IN days) AS active_users, active_users / cohort_size AS retention
    FROM (SELECT *, {generate_date_series("cohort_day", "DATE '2023-02-28'")} AS day FROM users)
    GROUP BY cohort_day, day"""

DEVICE_GROUPS = """
    WITH RECURSIVE
    uses AS (SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL),
    reach AS (
        SELECT user_id, user_id AS other FROM uses
        UNION
        SELECT reach.user_id, far.user_id
        FROM reach JOIN uses AS near ON near.user_id = reach.other
        JOIN uses AS far ON far.device_id = near.device_id)
    SELECT reach.user_id::VARCHAR AS user_id, min(other)::VARCHAR AS group_id,
           count(DISTINCT other) AS group_users, count(DISTINCT device_id) AS group_devices
    FROM reach JOIN uses ON uses.user_id = reach.other
    GROUP BY reach.user_id"""
