"""Product metric jobs: daily KPIs, series and post rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import metrics as ops
from feedpulse.sources.tables import load_tables

# Shared SQL fragments: a view or like is the exact spelling only.
_VIEWS = "count(*) FILTER (WHERE action = 'view')"
_LIKES = "count(*) FILTER (WHERE action = 'like')"


def daily_feed_kpis(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Per day: feed DAU, views, likes and CTR."""
    t = load_tables(spark, folder)
    return ops.daily_feed_kpis(t.feed, start, end).select("date", "dau", "views", "likes", "ctr")


DAILY_FEED_KPIS_SQL = f"""
SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS dau,
       {_VIEWS} AS views, {_LIKES} AS likes,
       CAST({_LIKES} AS DOUBLE) / nullif({_VIEWS}, 0) AS ctr
FROM feed_actions GROUP BY 1
"""


def daily_message_kpis(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Per day: messages sent (non-null receiver) and distinct senders."""
    t = load_tables(spark, folder)
    return ops.daily_message_kpis(t.messages, start, end).select("date", "messages", "senders")


DAILY_MESSAGE_KPIS_SQL = """
SELECT CAST(time AS DATE) AS date, count(receiver_id) AS messages,
       count(DISTINCT user_id) AS senders
FROM message_actions GROUP BY 1
"""


def cross_product_dau(spark: SparkSession, folder: str) -> DataFrame:
    """Per day with feed rows: users who also sent a message that day."""
    t = load_tables(spark, folder)
    return ops.cross_product_dau(t.feed, t.messages)


CROSS_PRODUCT_DAU_SQL = """
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM feed_actions),
     m AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM message_actions)
SELECT f.date, count(m.user_id) AS both_dau
FROM f LEFT JOIN m ON f.date = m.date AND f.user_id = m.user_id
GROUP BY f.date
"""


def feed_dau_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct feed users with source 'ads' and 'organic'."""
    t = load_tables(spark, folder)
    return ops.dau_by_source(t.feed).select("date", "ads", "organic")


def messenger_dau_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct senders with source 'ads' and 'organic'."""
    t = load_tables(spark, folder)
    return ops.dau_by_source(t.messages).select("date", "ads", "organic")


def _by_source_sql(table: str) -> str:
    return f"""
SELECT CAST(time AS DATE) AS date,
       nullif(count(DISTINCT user_id) FILTER (WHERE source = 'ads'), 0) AS ads,
       nullif(count(DISTINCT user_id) FILTER (WHERE source = 'organic'), 0) AS organic
FROM {table} GROUP BY 1
"""


FEED_DAU_BY_SOURCE_SQL = _by_source_sql("feed_actions")
MESSENGER_DAU_BY_SOURCE_SQL = _by_source_sql("message_actions")


def daily_active_users_series(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-filled daily feed DAU with the flashmob 0/1 column."""
    t = load_tables(spark, folder)
    return (ops.daily_active_users(t.feed, t.campaigns, "flashmob")
            .select("date", "users", "flashmob").orderBy("date"))


# Calendar and campaign span as used by several SQL checks.
_FEED_CALENDAR = """
span AS (SELECT CAST(min(time) AS DATE) AS lo, CAST(max(time) AS DATE) AS hi FROM feed_actions),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
"""

DAILY_ACTIVE_USERS_SERIES_SQL = f"""
WITH {_FEED_CALENDAR},
daily AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS users
          FROM feed_actions GROUP BY 1),
flag AS (SELECT DISTINCT cal.date FROM cal, campaigns c, span
         WHERE c.kind = 'flashmob' AND cal.date >= c.start_date
           AND cal.date <= coalesce(c.end_date, span.hi))
SELECT cal.date, coalesce(daily.users, 0) AS users,
       CAST(CASE WHEN flag.date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS flashmob
FROM cal LEFT JOIN daily USING (date) LEFT JOIN flag USING (date)
ORDER BY cal.date
"""


def daily_active_posts(spark: SparkSession, folder: str, end=None) -> DataFrame:
    """Calendar-filled daily count of distinct posts acted on."""
    t = load_tables(spark, folder)
    return ops.daily_active_posts(t.feed, end).select("date", "posts")


DAILY_ACTIVE_POSTS_SQL = f"""
WITH {_FEED_CALENDAR},
daily AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT post_id) AS posts
          FROM feed_actions GROUP BY 1)
SELECT cal.date, coalesce(daily.posts, 0) AS posts FROM cal LEFT JOIN daily USING (date)
"""


def daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-filled daily views and likes."""
    t = load_tables(spark, folder)
    return ops.daily_action_counts(t.feed).select("date", "views", "likes")


DAILY_ACTION_COUNTS_SQL = f"""
WITH {_FEED_CALENDAR},
daily AS (SELECT CAST(time AS DATE) AS date, {_VIEWS} AS views, {_LIKES} AS likes
          FROM feed_actions GROUP BY 1)
SELECT cal.date, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes
FROM cal LEFT JOIN daily USING (date)
"""


def daily_mean_post_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-filled daily unweighted mean of per-post CTR."""
    t = load_tables(spark, folder)
    return ops.daily_mean_post_ctr(t.feed).select("date", "mean_ctr", "posts_used")


DAILY_MEAN_POST_CTR_SQL = f"""
WITH {_FEED_CALENDAR},
pp AS (SELECT CAST(time AS DATE) AS date, post_id,
              CAST({_LIKES} AS DOUBLE) / nullif({_VIEWS}, 0) AS post_ctr
       FROM feed_actions GROUP BY 1, 2),
daily AS (SELECT date, avg(post_ctr) AS mean_ctr, count(post_ctr) AS posts_used
          FROM pp GROUP BY 1)
SELECT cal.date, mean_ctr, coalesce(posts_used, 0) AS posts_used
FROM cal LEFT JOIN daily USING (date)
"""


def user_day_feed(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Views and likes per user and day."""
    t = load_tables(spark, folder)
    return ops.user_day_feed(t.feed, start, end).select("event_date", "user_id", "views", "likes")


USER_DAY_FEED_SQL = f"""
SELECT CAST(time AS DATE) AS event_date, user_id, {_VIEWS} AS views, {_LIKES} AS likes
FROM feed_actions GROUP BY 1, 2
"""


def user_day_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day: messages and distinct counterparts, both directions."""
    t = load_tables(spark, folder)
    return ops.user_day_messages(t.messages).select(
        "event_date", "user_id", "messages_sent", "users_sent",
        "messages_received", "users_received")


USER_DAY_MESSAGES_SQL = """
WITH m AS (SELECT CAST(time AS DATE) AS event_date, user_id, receiver_id FROM message_actions),
s AS (SELECT event_date, user_id, count(receiver_id) AS messages_sent,
             count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1, 2),
r AS (SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
             count(DISTINCT user_id) AS users_received
      FROM m WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.event_date, r.event_date) AS event_date,
       coalesce(s.user_id, r.user_id) AS user_id,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received,
       coalesce(users_received, 0) AS users_received
FROM s FULL JOIN r ON s.event_date = r.event_date AND s.user_id = r.user_id
"""


def user_day_messages_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy per-user message measures split by sender attributes."""
    t = load_tables(spark, folder)
    return ops.user_day_messages_compat(t.messages)


USER_DAY_MESSAGES_COMPAT_SQL = """
WITH m AS (SELECT CAST(time AS DATE) AS event_date, * FROM message_actions),
s AS (SELECT event_date, user_id, os, gender, age, count(receiver_id) AS messages_sent,
             count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1, 2, 3, 4, 5),
r AS (SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
             count(DISTINCT user_id) AS users_received
      FROM m WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
SELECT s.event_date, s.user_id, os, gender, age, messages_sent, users_sent,
       messages_received, users_received
FROM s JOIN r ON s.event_date = r.event_date AND s.user_id = r.user_id
"""


def segment_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed KPIs for every (os, source, country) as stored."""
    t = load_tables(spark, folder)
    return ops.segment_daily_kpis(t.feed).select(
        "date", "os", "source", "country", "dau", "views", "likes", "ctr")


SEGMENT_DAILY_KPIS_SQL = f"""
SELECT CAST(time AS DATE) AS date, os, source, country, count(DISTINCT user_id) AS dau,
       {_VIEWS} AS views, {_LIKES} AS likes,
       CAST({_LIKES} AS DOUBLE) / nullif({_VIEWS}, 0) AS ctr
FROM feed_actions GROUP BY 1, 2, 3, 4
"""


def product_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: feed-only, messenger-only and two-product users."""
    t = load_tables(spark, folder)
    return ops.product_overlap(t.feed, t.messages).select(
        "date", "feed_only", "messenger_only", "both", "total")


PRODUCT_OVERLAP_SQL = """
WITH a AS (SELECT CAST(time AS DATE) AS date, user_id, 1 AS f, 0 AS m FROM feed_actions
           UNION ALL
           SELECT CAST(time AS DATE), user_id, 0, 1 FROM message_actions),
u AS (SELECT date, user_id, max(f) AS f, max(m) AS m FROM a GROUP BY 1, 2)
SELECT date, count(*) FILTER (WHERE f = 1 AND m = 0) AS feed_only,
       count(*) FILTER (WHERE f = 0 AND m = 1) AS messenger_only,
       count(*) FILTER (WHERE f = 1 AND m = 1) AS both,
       count(*) AS total
FROM u GROUP BY 1
"""


def top_posts(spark: SparkSession, folder: str, start=None, end=None, k: int = 10) -> DataFrame:
    """The k most viewed posts with likes, CTR and topic."""
    t = load_tables(spark, folder)
    return ops.top_posts(t.feed, t.posts, start, end, k)


TOP_POSTS_SQL = f"""
WITH p AS (SELECT post_id, {_VIEWS} AS views, {_LIKES} AS likes FROM feed_actions GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY views DESC, post_id) AS INTEGER) AS rank, *
      FROM p)
SELECT rank, r.post_id, views, likes, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr, topic
FROM r LEFT JOIN posts USING (post_id) WHERE rank <= 10
"""


def campaign_top_posts(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three most liked flashmob posts during the flashmob's days."""
    t = load_tables(spark, folder)
    return ops.campaign_top_posts(t.feed, t.posts, t.campaigns, "flashmob", k)


CAMPAIGN_TOP_POSTS_SQL = f"""
WITH c AS (SELECT * FROM campaigns WHERE kind = 'flashmob'),
made AS (SELECT p.post_id, p.author_id FROM posts p JOIN c USING (campaign_id)),
acts AS (SELECT f.post_id, {_LIKES} AS likes, {_VIEWS} AS views
         FROM feed_actions f JOIN made USING (post_id)
         WHERE EXISTS (SELECT 1 FROM c WHERE CAST(f.time AS DATE) BETWEEN c.start_date AND c.end_date)
         GROUP BY 1),
s AS (SELECT made.post_id, author_id, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views
      FROM made LEFT JOIN acts USING (post_id)),
r AS (SELECT CAST(row_number() OVER (ORDER BY likes DESC, post_id) AS INTEGER) AS rank, * FROM s)
SELECT rank, post_id, author_id, likes, views FROM r WHERE rank <= 3
"""
