"""DuckDB reference SQL for the streaming outputs after all input has been processed."""

from varve.plans.actors_sql import history
from varve.plans.traffic_sql import (
    HOST_DAYS,
    HOST_HITS,
    count_daily_browser_hits,
    build_host_arrays,
    host_daily,
)

_TIMELY_CONDITION = "abs(epoch_us(received_at) - epoch_us(event_time)) <= 86400000000"

TIMELY_DAILY_METRICS = f"""
    SELECT host, day, hits AS daily_hits, visitors AS daily_unique_visitors
    FROM {host_daily(_TIMELY_CONDITION)}"""

MISTIMED_HITS = (
    f"SELECT * EXCLUDE (day, month) FROM {HOST_HITS} WHERE NOT {_TIMELY_CONDITION}"
)

CLOSED_DAILY_METRICS = f"""{TIMELY_DAILY_METRICS}
    WHERE day + 3 <= (SELECT max(day) FROM {HOST_HITS} WHERE {_TIMELY_CONDITION})"""

BROWSER_LISTS = f"""
    SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist
    FROM {count_daily_browser_hits()} GROUP BY ALL"""

MONTHLY_ARRAYS = build_host_arrays()

HOST_USER_MASKS = f"""
    SELECT host, user_id::VARCHAR AS user_id, month,
           sum(1::BIGINT << (32 - day(day)))::BIGINT AS datelist_int,
           lpad(bin(datelist_int), 32, '0') AS datelist_bit
    FROM {HOST_DAYS} GROUP BY host, user_id, month"""

ACTOR_STATES = f"SELECT * FROM {history()}"
