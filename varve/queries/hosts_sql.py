"""DuckDB reference SQL for the host queries."""

from varve.plans.traffic_sql import (
    HOST_DAYS,
    HOST_HITS,
    build_host_arrays,
    host_daily,
    build_host_slots,
    build_snapshots,
)

_SNAPSHOTS = build_snapshots(
    HOST_DAYS, "host, user_id", "2023-02-28", "host_activity_datelist"
)


def _build_ytd_arrays(end_date: str, condition: str = "true") -> str:
    return build_host_arrays(
        f"day BETWEEN DATE '2023-01-01' AND DATE '{end_date}' AND {condition}", end_date
    )


ALL_SNAPSHOTS = f"SELECT host, user_id, host_activity_datelist, date FROM {_SNAPSHOTS}"

LATEST_SNAPSHOT = f"{ALL_SNAPSHOTS} WHERE date = DATE '2023-02-28'"

_ON_TIME_DAYS = f"""(
    SELECT DISTINCT host, user_id, day FROM {HOST_HITS} WHERE received_at::DATE <= day)"""

REPAIRED_SNAPSHOTS = f"""
    SELECT host, user_id, host_activity_datelist, date,
           if(stored IS NULL, 'inserted', 'updated') AS action
    FROM {_SNAPSHOTS}
    LEFT JOIN {build_snapshots(_ON_TIME_DAYS, "host, user_id", "2023-02-28", "stored")}
         USING (host, user_id, date)
    WHERE stored IS DISTINCT FROM host_activity_datelist"""

DAILY_METRICS = f"""
    SELECT host, day, hits AS daily_hits, visitors AS daily_unique_visitors FROM {host_daily()}"""

FIRST_DAY_ARRAYS = _build_ytd_arrays("2023-01-01")

TEN_DAY_ARRAYS = _build_ytd_arrays("2023-01-10")

ROLLOVER_ARRAYS = _build_ytd_arrays("2023-02-02", "day <> DATE '2023-02-01'")

BACKFILLED_ARRAYS = build_host_arrays("day <= DATE '2023-02-28'")

RESTATED_SLOTS = f"""
    SELECT host, day, coalesce(early.hits, 0) AS hits_before, whole.hits AS hits_after,
           coalesce(early.visitors, 0) AS visitors_before, whole.visitors AS visitors_after
    FROM {host_daily("day BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'")} AS whole
    LEFT JOIN {host_daily("received_at::DATE <= day")} AS early USING (host, day)
    SEMI JOIN {host_daily("received_at::DATE > day")} USING (host, day)"""

MONTH_SUMMARY = f"""
    WITH months AS (
        SELECT host, month, sum(hits)::BIGINT AS hits, count(*)::INT AS active_days,
               first(day ORDER BY hits DESC, day) AS peak_day, max(hits) AS peak_hits,
               sum(visitors)::BIGINT AS visitor_days
        FROM {host_daily()} GROUP BY host, month)
    SELECT months.*, monthly_visitors, coalesce(before.hits, 0) AS previous_hits
    FROM months
    JOIN (SELECT host, month, count(DISTINCT user_id) AS monthly_visitors
          FROM {HOST_DAYS} GROUP BY ALL) USING (host, month)
    LEFT JOIN months AS before
         ON before.host = months.host AND before.month = months.month - INTERVAL 1 MONTH"""

NETWORK_DAILY = f"""
    SELECT day, sum(hits)::BIGINT AS hits, sum(visitors)::BIGINT AS host_visitors,
           count(*) FILTER (hits > 0) AS active_hosts, count(*) FILTER (hits = 0) AS idle_hosts,
           first(host ORDER BY hits DESC, host) FILTER (hits > 0) AS top_host
    FROM {build_host_slots()} GROUP BY day"""

VISIT_FREQUENCY = f"""
    SELECT host, month, threshold::INT AS days_active,
           count(*) FILTER (days = threshold) AS users, count(*) AS users_at_least
    FROM (SELECT *, unnest(range(1, days + 1)) AS threshold
          FROM (SELECT host, month, user_id, count(*) AS days FROM {HOST_DAYS} GROUP BY ALL))
    GROUP BY ALL HAVING users > 0"""

TRAFFIC_SPIKES = f"""
    WITH daily AS {host_daily()}
    SELECT host, day, hits, visitors AS unique_visitors, week_hits / 7 AS baseline
    FROM (SELECT *, (SELECT coalesce(sum(hits), 0) FROM daily AS earlier
                     WHERE earlier.host = daily.host
                       AND daily.day - earlier.day BETWEEN 1 AND 7) AS week_hits
          FROM daily WHERE hits >= 20 AND day BETWEEN DATE '2023-01-08' AND DATE '2023-02-28')
    WHERE 7 * hits > 3 * week_hits"""

GROWTH_ACCOUNTING = f"""
    SELECT host, date AS day,
           count(*) FILTER (is_new) AS new_users,
           count(*) FILTER (that_day AND day_before) AS retained_users,
           count(*) FILTER (that_day AND NOT day_before AND NOT is_new) AS resurrected_users,
           count(*) FILTER (NOT that_day AND day_before) AS churned_users,
           count(*) FILTER (NOT that_day AND NOT day_before) AS stale_users
    FROM (SELECT host, date, host_activity_datelist[1] = date AS is_new,
                 date IN host_activity_datelist AS that_day,
                 date - 1 IN host_activity_datelist AS day_before
          FROM {_SNAPSHOTS})
    GROUP BY ALL"""

AUDIENCE_OVERLAP = f"""
    WITH days AS (
        SELECT *, count(DISTINCT user_id) OVER (PARTITION BY host) AS audience FROM {HOST_DAYS})
    SELECT a.host AS host_a, b.host AS host_b, count(DISTINCT user_id) AS shared_users,
           count(DISTINCT user_id) FILTER (a.day = b.day) AS same_day_users,
           shared_users / (a.audience + b.audience - shared_users) AS jaccard
    FROM days AS a JOIN days AS b USING (user_id)
    WHERE a.host < b.host
    GROUP BY a.host, b.host, a.audience, b.audience"""
