"""Jobs about visits, first weeks, answers and the life of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import behaviour as ops
from feedpulse.sources.tables import load_tables


def session_report(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Visits a day, how long they last and how many join feed and messenger."""
    t = load_tables(spark, folder)
    return ops.session_report(t.feed, t.messages, minutes)


SESSION_REPORT_SQL = """
WITH e AS (SELECT user_id, time, bool_or(f) AS f, bool_or(NOT f) AS m
           FROM (SELECT user_id, time, true AS f FROM feed_actions
                 UNION ALL SELECT user_id, time, false FROM message_actions) GROUP BY 1, 2),
p AS (SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS before FROM e),
n AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR time > before + INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY time) AS number FROM p),
s AS (SELECT user_id, CAST(min(time) AS DATE) AS date, CAST(epoch(max(time)) - epoch(min(time)) AS DOUBLE) AS seconds,
             min(time) FILTER (WHERE f) AS fa, min(time) FILTER (WHERE m) AS ma FROM n GROUP BY user_id, number),
cal AS (SELECT CAST(unnest(generate_series(CAST(min(time) AS DATE), CAST(max(time) AS DATE), INTERVAL 1 DAY)) AS DATE)
        AS date FROM e)
SELECT date, count(DISTINCT user_id) AS users, count(user_id) AS sessions,
       count(*) FILTER (WHERE fa IS NOT NULL AND ma IS NULL) AS feed_only,
       count(*) FILTER (WHERE fa IS NULL AND ma IS NOT NULL) AS messenger_only,
       count(*) FILTER (WHERE fa IS NOT NULL AND ma IS NOT NULL) AS both,
       count(*) FILTER (WHERE fa < ma) AS feed_first,
       avg(seconds) AS mean_seconds, quantile_disc(seconds, 0.5) AS median_seconds
FROM cal LEFT JOIN s USING (date) GROUP BY 1
"""


def new_user_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How far new users get in their first week, and who of them stays."""
    t = load_tables(spark, folder)
    return ops.new_user_funnel(t.feed, t.messages)


NEW_USER_FUNNEL_SQL = """
WITH e AS (SELECT user_id, time, source, coalesce(action = 'view', false) AS v, coalesce(action = 'like', false) AS l,
                  false AS m FROM feed_actions
           UNION ALL SELECT user_id, time, source, false, false, receiver_id IS NOT NULL FROM message_actions),
j AS (SELECT user_id, min(time) AS t0 FROM e GROUP BY 1),
a AS (SELECT user_id, t0, coalesce(min(source) FILTER (WHERE time = t0), 'unknown') AS source,
             min(time) FILTER (WHERE v AND time < t0 + INTERVAL 7 DAY) AS tv,
             coalesce(bool_or(time >= t0 + INTERVAL 7 DAY AND time < t0 + INTERVAL 14 DAY), false) AS back
      FROM e JOIN j USING (user_id) GROUP BY 1, 2),
b AS (SELECT a.*, (SELECT min(time) FROM e WHERE e.user_id = a.user_id AND l AND time >= tv
                   AND time < t0 + INTERVAL 7 DAY) AS tl FROM a),
c AS (SELECT b.*, (SELECT min(time) FROM e WHERE e.user_id = b.user_id AND m AND time >= tl
                   AND time < t0 + INTERVAL 7 DAY) AS tm FROM b
      WHERE t0 <= (SELECT max(time) FROM e) - INTERVAL 14 DAY),
s AS (SELECT CAST(date_trunc('week', t0) AS DATE) AS cohort_week, source, step, name, back,
             CASE step WHEN 1 THEN t0 WHEN 2 THEN tv WHEN 3 THEN tl ELSE tm END AS reached
      FROM c, (VALUES (1, 'joined'), (2, 'viewed'), (3, 'liked'), (4, 'messaged')) AS steps(step, name))
SELECT cohort_week, source, step, name, count(reached) AS users, count(reached) / count(*) AS share,
       count(reached) FILTER (WHERE back) / nullif(count(reached), 0) AS stayed
FROM s GROUP BY 1, 2, 3, 4
"""


def message_replies(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Share of messages answered within a day and the time to the answer, by week."""
    return ops.message_replies(load_tables(spark, folder).messages, hours)


MESSAGE_REPLIES_SQL = """
WITH m AS (SELECT time, user_id, receiver_id FROM message_actions WHERE receiver_id <> user_id),
d AS (SELECT DISTINCT time, user_id, receiver_id FROM m),
f AS (SELECT q.time, q.user_id, q.receiver_id, min(epoch(r.time) - epoch(q.time)) AS wait
      FROM d q JOIN d r ON r.user_id = q.receiver_id AND r.receiver_id = q.user_id
           AND r.time > q.time AND r.time <= q.time + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
w AS (SELECT CAST(date_trunc('week', time) AS DATE) AS week, wait FROM m LEFT JOIN f USING (time, user_id, receiver_id)
      WHERE time <= (SELECT max(time) FROM message_actions) - INTERVAL 24 HOUR),
cal AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM w),
g AS (SELECT week, count(*) AS messages, count(wait) AS answered, quantile_disc(CAST(wait AS DOUBLE), 0.5) AS median_seconds
      FROM w GROUP BY 1)
SELECT week, coalesce(messages, 0) AS messages, coalesce(answered, 0) AS answered, answered / messages AS share, median_seconds
FROM cal LEFT JOIN g USING (week)
"""


def post_lifetime_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Views, likes and ctr of posts by days since publication, for each topic."""
    t = load_tables(spark, folder)
    return ops.post_lifetime(t.feed, t.posts)


POST_LIFETIME_BY_TOPIC_SQL = """
WITH s AS (SELECT min(time) AS a, max(time) AS b FROM feed_actions),
p AS (SELECT post_id, topic, created_at, CAST(unnest(generate_series(0, date_diff('day', created_at, b) + 1)) AS INTEGER) AS n, a, b
      FROM posts, s),
c AS (SELECT post_id, topic, n FROM p WHERE created_at + to_hours(24 * n) >= a AND created_at + to_hours(24 * n + 24) <= b),
f AS (SELECT post_id, CAST(greatest(0, floor((epoch(time) - epoch(created_at)) / 86400)) AS INTEGER) AS n,
             count(*) FILTER (WHERE action = 'view') AS v, count(*) FILTER (WHERE action = 'like') AS l
      FROM feed_actions JOIN posts USING (post_id) GROUP BY 1, 2)
SELECT topic, n, count(*) AS posts, count(*) FILTER (WHERE v > 0) AS seen_posts, CAST(coalesce(sum(v), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(l), 0) AS BIGINT) AS likes, CAST(sum(l) AS DOUBLE) / nullif(sum(v), 0) AS ctr,
       coalesce(sum(v), 0) / count(*) AS views_per_post
FROM c LEFT JOIN f USING (post_id, n) GROUP BY 1, 2
"""


def churn_risk(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """The chance of every active user to leave in the next two weeks."""
    t = load_tables(spark, folder)
    return ops.churn_risk(t.feed, t.messages, day)
