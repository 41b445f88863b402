"""Site latency, session and conversion funnel queries."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics import latency, visits
from zoneflow.queries import sql
from zoneflow.queries.inputs import cleansed, raw


def daily_latency_percentiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute exact p50, p95, p99 and maximum response times per day."""
    return latency.compute_daily_percentiles(raw(spark, snapshot_dir, "logs"))


DAILY_LATENCY_PERCENTILES_SQL = f"""
SELECT date, n_requests, len(times) AS n_timed, times[(50 * n_timed + 99) // 100] AS p50,
       times[(95 * n_timed + 99) // 100] AS p95, times[(99 * n_timed + 99) // 100] AS p99, times[-1] AS slowest
FROM (SELECT date, count(*) AS n_requests,
             coalesce(list(seconds ORDER BY seconds) FILTER (seconds IS NOT NULL), []) AS times
      FROM (SELECT DISTINCT nullif(date, '') AS date, content, {sql.RESPONSE_TIME} AS seconds FROM raw_logs)
      GROUP BY date)
"""


def slow_hours(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return hourly mean response times, flagging those above twice the mean of the preceding 24 hours."""
    return latency.flag_slow_hours(raw(spark, snapshot_dir, "logs"))


SLOW_HOURS_SQL = f"""
SELECT hour_start, n_requests, seconds / n_requests AS avg_response_time,
       sum(seconds) OVER day_before / sum(n_requests) OVER day_before AS baseline,
       coalesce(round(avg_response_time - 2 * baseline, 9) > 0, false) AS is_slow
FROM (SELECT date_trunc('hour', request_at) AS hour_start, count(*) AS n_requests, sum(response_time) AS seconds
      FROM {sql.timed_requests()} GROUP BY ALL)
WINDOW day_before AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""


def latency_before_purchase(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each purchase action with the user's latest response time in the preceding 30 minutes (as-of join)."""
    return latency.join_last_request_before_purchase(
        cleansed(spark, snapshot_dir, "user_actions"), raw(spark, snapshot_dir, "logs")
    )


LATENCY_BEFORE_PURCHASE_SQL = f"""
SELECT log_id, actions.user_id, acted_at, request_at, response_time
FROM {sql.actions()} AS actions
LEFT JOIN {sql.timed_requests()} AS requests
ON actions.user_id = requests.user_id AND request_at BETWEEN acted_at - INTERVAL 30 MINUTE AND acted_at
WHERE action = 'purchase' AND actions.user_id <> -1
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY request_at DESC, response_time DESC) = 1
"""


def user_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sessionize user actions, starting a new session after more than 30 minutes of inactivity."""
    return visits.build_sessions(cleansed(spark, snapshot_dir, "user_actions"))


USER_SESSIONS_SQL = f"""
SELECT user_id, min(acted_at) AS session_start, max(acted_at) AS session_end, count(*) AS n_actions,
       count(*) FILTER (action = 'purchase') AS n_purchases
FROM {sql.sessions(sql.actions())} GROUP BY user_id, session
"""


def purchase_funnel(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count daily sessions that reach each funnel stage: product view, add to cart and purchase."""
    return visits.build_purchase_funnel(cleansed(spark, snapshot_dir, "user_actions"))


PURCHASE_FUNNEL_SQL = f"""
WITH viewed AS (SELECT *, min(acted_at) FILTER (action = 'view_product')
                          OVER (PARTITION BY user_id, session) AS viewed_at
                FROM {sql.sessions(sql.actions())}),
carted AS (SELECT *, min(acted_at) FILTER (action = 'add_to_cart' AND acted_at >= viewed_at)
                     OVER (PARTITION BY user_id, session) AS carted_at
           FROM viewed),
visits AS (SELECT min(date) AS date, viewed_at, carted_at,
                  bool_or(action = 'purchase' AND acted_at >= carted_at) AS bought
           FROM carted GROUP BY user_id, session, viewed_at, carted_at)
SELECT date, count(*) AS n_sessions, count(viewed_at) AS n_viewed, count(carted_at) AS n_carted,
       count(*) FILTER (bought) AS n_purchased, n_purchased / nullif(n_viewed, 0) AS conversion
FROM visits GROUP BY date
"""
