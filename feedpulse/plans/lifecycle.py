"""Audience life-cycle jobs and the quality report of the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import lifecycle as ops
from feedpulse.sources.ingest import feed_rule, message_rule
from feedpulse.sources.tables import load_tables


def users_online(spark: SparkSession, folder: str, width: int = 15) -> DataFrame:
    """Users in the app at each minute of the history, over the last minutes."""
    t = load_tables(spark, folder)
    return ops.users_online(t.feed, t.messages, width)


USERS_ONLINE_SQL = """
WITH e AS (SELECT time, user_id, true AS feed FROM feed_actions
           UNION ALL SELECT time, user_id, false FROM message_actions),
s AS (SELECT date_trunc('minute', min(time) + INTERVAL 59 SECOND) AS a,
             date_trunc('minute', max(time) + INTERVAL 59 SECOND) AS b FROM e),
m AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute FROM s),
w AS (SELECT DISTINCT date_trunc('minute', time + INTERVAL 59 SECOND) + to_minutes(k) AS minute, user_id, feed
      FROM e, range(16) r(k)
      WHERE date_trunc('minute', time + INTERVAL 59 SECOND) + to_minutes(k) <= time + INTERVAL 15 MINUTE)
SELECT minute, count(DISTINCT user_id) FILTER (WHERE feed) AS feed_users,
       count(DISTINCT user_id) FILTER (WHERE NOT feed) AS mess_users, count(DISTINCT user_id) AS users
FROM m LEFT JOIN w USING (minute) GROUP BY 1
"""


def weekly_audience_flow(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, returned and gone users of every week."""
    t = load_tables(spark, folder)
    return ops.weekly_audience_flow(t.feed, t.messages)


_USER_WEEKS = """
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week
       FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions))
"""

WEEKLY_AUDIENCE_FLOW_SQL = f"""
WITH {_USER_WEEKS},
first AS (SELECT user_id, min(week) AS first_week FROM uw GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM uw),
now AS (SELECT uw.week, count(*) AS active_users, count(*) FILTER (WHERE first_week = uw.week) AS new_users,
               count(*) FILTER (WHERE p.user_id IS NOT NULL) AS retained,
               count(*) FILTER (WHERE p.user_id IS NULL AND first_week < uw.week) AS returned
        FROM uw JOIN first USING (user_id) LEFT JOIN uw p ON p.user_id = uw.user_id AND p.week = uw.week - 7
        GROUP BY 1),
lost AS (SELECT uw.week + 7 AS week, count(*) AS gone
         FROM uw LEFT JOIN uw n ON n.user_id = uw.user_id AND n.week = uw.week + 7
         WHERE n.user_id IS NULL GROUP BY 1)
SELECT cal.week, coalesce(active_users, 0) AS active_users, coalesce(new_users, 0) AS new_users,
       coalesce(retained, 0) AS retained, coalesce(returned, 0) AS returned, coalesce(gone, 0) AS gone
FROM cal LEFT JOIN now USING (week) LEFT JOIN lost USING (week)
"""


def lifetime_activity_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """What paid and organic users do, by days since their first day."""
    t = load_tables(spark, folder)
    return ops.lifetime_activity(t.feed, t.messages)


LIFETIME_ACTIVITY_BY_SOURCE_SQL = """
WITH e AS (SELECT user_id, time, source, action = 'view' AS v, action = 'like' AS l, false AS m FROM feed_actions
           UNION ALL
           SELECT user_id, time, source, false, false, receiver_id IS NOT NULL FROM message_actions),
b AS (SELECT user_id, min(time) AS t0 FROM e GROUP BY 1),
u AS (SELECT user_id, CAST(t0 AS DATE) AS first_day,
             coalesce(min(source) FILTER (WHERE time = t0), 'unknown') AS source
      FROM e JOIN b USING (user_id) GROUP BY 1, 2),
last AS (SELECT CAST(max(time) AS DATE) AS d FROM e),
pop AS (SELECT source, CAST(n AS INTEGER) AS n, count(*) AS users
        FROM (SELECT source, unnest(generate_series(0, d - first_day)) AS n FROM u, last) GROUP BY 1, 2),
act AS (SELECT u.source, CAST(CAST(time AS DATE) - first_day AS INTEGER) AS n,
               count(DISTINCT user_id) AS active_users, count(*) FILTER (WHERE v) AS views,
               count(*) FILTER (WHERE l) AS likes, count(*) FILTER (WHERE m) AS messages
        FROM e JOIN u USING (user_id) GROUP BY 1, 2)
SELECT source, n, users, coalesce(active_users, 0) AS active_users, coalesce(views, 0) AS views,
       coalesce(likes, 0) AS likes, coalesce(messages, 0) AS messages,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr, coalesce(views, 0) / users AS views_per_user
FROM pop LEFT JOIN act USING (source, n)
"""


def weekly_retention_by_campaign_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly retention of the users that ads campaigns brought in, by channel."""
    t = load_tables(spark, folder)
    return ops.channel_retention(t.feed, t.messages, t.acquisitions, t.campaigns)


WEEKLY_RETENTION_BY_CAMPAIGN_CHANNEL_SQL = f"""
WITH {_USER_WEEKS},
last AS (SELECT CAST(max(time) AS DATE) AS d
         FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)),
a AS (SELECT user_id, time, nullif(lower(trim(channel, ' ')), '') AS channel FROM acquisitions
      WHERE campaign_id IN (SELECT campaign_id FROM campaigns WHERE kind = 'ads')),
mem AS (SELECT user_id, coalesce(min(channel), 'unknown') AS channel
        FROM a WHERE (user_id, time) IN (SELECT (user_id, min(time)) FROM a GROUP BY user_id) GROUP BY 1),
c AS (SELECT user_id, channel, min(week) AS cohort_week FROM uw JOIN mem USING (user_id) GROUP BY 1, 2),
grid AS (SELECT user_id, channel, cohort_week,
                CAST(unnest(generate_series(0, (d - cohort_week) // 7)) AS INTEGER) AS n FROM c, last)
SELECT cohort_week, channel, n, count(*) AS cohort_users, count(uw.user_id) AS retained,
       count(uw.user_id) / count(*) AS share
FROM grid LEFT JOIN uw ON uw.user_id = grid.user_id AND uw.week = cohort_week + 7 * n
GROUP BY 1, 2, 3
"""


def event_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, rejected and incomplete rows and silent hours per log and day."""
    t = load_tables(spark, folder)
    return ops.log_quality({"feed_actions": (t.feed, feed_rule()[0]),
                            "message_actions": (t.messages, message_rule()[0])})


def _log_quality_sql(log: str, rejected: str) -> str:
    return f"""
SELECT '{log}' AS log, cal.date, count(t.time) AS row_count,
       count(t.time) - count(DISTINCT CASE WHEN t.time IS NOT NULL THEN t END) AS repeated,
       count(t.time) FILTER (WHERE {rejected}) AS rejected,
       count(t.time) FILTER (WHERE source IS NULL OR country IS NULL OR city IS NULL OR gender IS NULL
                             OR age IS NULL) AS incomplete,
       CAST(24 - count(DISTINCT hour(t.time)) AS INTEGER) AS silent_hours
FROM cal LEFT JOIN {log} t ON CAST(t.time AS DATE) = cal.date GROUP BY 2
"""


EVENT_LOG_QUALITY_SQL = f"""
WITH s AS (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions),
cal AS (SELECT CAST(unnest(generate_series(CAST(min(time) AS DATE), CAST(max(time) AS DATE), INTERVAL 1 DAY)) AS DATE)
        AS date FROM s)
{_log_quality_sql("feed_actions", "action IS NULL OR action NOT IN ('view', 'like')")}
UNION ALL
{_log_quality_sql("message_actions", "receiver_id IS NULL")}
"""
