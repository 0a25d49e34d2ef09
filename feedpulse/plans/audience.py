"""Audience jobs: active users, attribute audiences, drill-down, retention
and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import audience as ops
from feedpulse.operators.audience_bitmaps import period_users, trailing_users
from feedpulse.operators.calendar import last_event_day
from feedpulse.session import job_dir
from feedpulse.sources.audience_table import read_bitmaps, refresh_bitmaps
from feedpulse.sources.tables import load_tables

AUDIENCE_DIMENSIONS = ("os", "source", "country", "city", "gender", "age", "exp_group")
DRILLDOWN_DIMENSIONS = ("os", "source", "country", "exp_group", "age")
STORED_DIMENSIONS = ("os", "source", "country", "exp_group")


def active_users_dau_wau_mau(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct users active that day, over 7 days and over 30 days."""
    t = load_tables(spark, folder)
    return ops.active_users(t.feed, t.messages)


def audience_by_dimension(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Distinct feed users per value of each user attribute."""
    t = load_tables(spark, folder)
    return ops.audience(t.feed, AUDIENCE_DIMENSIONS, start, end)


def anomaly_drilldown(spark: SparkSession, folder: str, day=None, baseline=None) -> DataFrame:
    """Segments ranked by the change in active users against a baseline day."""
    t = load_tables(spark, folder)
    d = day or last_event_day(t.feed)
    return (ops.anomaly_drilldown(t.feed, d, baseline, DRILLDOWN_DIMENSIONS)
            .select("dimension", "value", "users_day", "users_base", "change",
                    "rel_change", "rank"))


def retention_by_source(spark: SparkSession, folder: str, max_n: int = 30) -> DataFrame:
    """Retention of each first-seen cohort, by acquisition source."""
    t = load_tables(spark, folder)
    return ops.retention(t.feed, t.messages, max_n)


def campaign_cohort_retention(spark: SparkSession, folder: str, campaign_id: int = 2,
                              max_n: int = 14) -> DataFrame:
    """Retention of an ads campaign's cohort against organic users."""
    t = load_tables(spark, folder)
    return ops.campaign_cohort_retention(t.feed, t.messages, t.campaigns, campaign_id, max_n)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based daily distinct feed users and senders."""
    t = load_tables(spark, folder)
    return ops.approx_daily_active_users(t.feed, t.messages)


def approx_rolling_mau(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based trailing 30-day active users per day."""
    t = load_tables(spark, folder)
    return ops.approx_rolling_active(t.feed, t.messages, 30)


def approx_views_quantiles(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Approximate quantiles of views per user for each experiment group."""
    t = load_tables(spark, folder)
    return ops.approx_views_quantiles(t.feed, start, end)


def _stored_users(spark: SparkSession, folder: str, path: str | None) -> DataFrame:
    """The user bitmaps of a data folder, after taking in days that changed."""
    t = load_tables(spark, folder)
    base = path or job_dir(spark, "user_bitmaps", [t.location("feed_actions"), t.location("message_actions")],
                           by_content=False)
    refresh_bitmaps(spark, t.feed, t.messages, base, STORED_DIMENSIONS)
    return read_bitmaps(spark, base)


def audience_by_week_and_month(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """How many different people used the app in each calendar week and month,
    in all and by OS, source, country and experiment group."""
    return period_users(_stored_users(spark, folder, path))


def segment_active_users(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """DAU, WAU and MAU of every segment and day, to see which audiences grow
    and how often they come back."""
    return trailing_users(_stored_users(spark, folder, path), {"dau": 1, "wau": 7, "mau": 30})


_ACTIVE = """
ud AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM feed_actions
       UNION SELECT DISTINCT CAST(time AS DATE), user_id FROM message_actions),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM ud),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
"""

ACTIVE_USERS_DAU_WAU_MAU_SQL = f"""
WITH {_ACTIVE}
SELECT cal.date,
       count(DISTINCT user_id) FILTER (WHERE ud.date = cal.date) AS dau,
       count(DISTINCT user_id) FILTER (WHERE ud.date > cal.date - 7) AS wau,
       count(DISTINCT user_id) AS mau
FROM cal JOIN ud ON ud.date <= cal.date AND ud.date > cal.date - 30
GROUP BY cal.date
"""

_SEGMENT_DAYS = "sd AS (" + "\nUNION ".join(
    f"SELECT CAST(time AS DATE) AS date, user_id, '{d}' AS dimension, {v} AS value FROM {log}"
    " WHERE user_id IS NOT NULL AND time IS NOT NULL"
    for log in ("feed_actions", "message_actions")
    for d, v in [("all", "'all'"), *((d, f"coalesce(CAST({d} AS VARCHAR), 'unknown')") for d in STORED_DIMENSIONS)]) + ")"

AUDIENCE_BY_WEEK_AND_MONTH_SQL = f"WITH {_SEGMENT_DAYS}" + "\nUNION ALL".join(f"""
SELECT '{p}' AS period, CAST(date_trunc('{p}', date) AS DATE) AS start, dimension, value,
       count(DISTINCT user_id) AS users FROM sd GROUP BY ALL""" for p in ("week", "month"))

SEGMENT_ACTIVE_USERS_SQL = f"""
WITH {_SEGMENT_DAYS},
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM sd)
SELECT cal.date, dimension, value,
       count(DISTINCT user_id) FILTER (WHERE sd.date = cal.date) AS dau,
       count(DISTINCT user_id) FILTER (WHERE sd.date > cal.date - 7) AS wau,
       count(DISTINCT user_id) AS mau
FROM cal JOIN sd ON sd.date <= cal.date AND sd.date > cal.date - 30
GROUP BY ALL
"""

AUDIENCE_BY_DIMENSION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, coalesce(CAST({d} AS VARCHAR), 'unknown') AS value,"
    f" count(DISTINCT user_id) AS users FROM feed_actions GROUP BY 2"
    for d in AUDIENCE_DIMENSIONS)

ANOMALY_DRILLDOWN_SQL = """
WITH p AS (SELECT CAST(max(time) AS DATE) AS d FROM feed_actions),
r AS (SELECT CASE WHEN CAST(time AS DATE) = p.d THEN 'day' ELSE 'base' END AS per, f.*
      FROM feed_actions f, p
      WHERE CAST(time AS DATE) = p.d OR CAST(time AS DATE) = p.d - 7),
l AS (""" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT per, user_id, '{d}' AS dimension,"
    f" coalesce(CAST({d} AS VARCHAR), 'unknown') AS value FROM r"
    for d in DRILLDOWN_DIMENSIONS) + """),
c AS (SELECT dimension, value, count(*) FILTER (WHERE per = 'day') AS users_day,
             count(*) FILTER (WHERE per = 'base') AS users_base FROM l GROUP BY 1, 2)
SELECT dimension, value, users_day, users_base, users_day - users_base AS change,
       CASE WHEN users_base <> 0 THEN CAST(users_day - users_base AS DOUBLE) / users_base END
         AS rel_change,
       CAST(row_number() OVER (ORDER BY abs(users_day - users_base) DESC, dimension, value)
            AS INTEGER) AS rank
FROM c
"""

_FIRST = """
rows AS (SELECT user_id, time, source FROM feed_actions
         UNION ALL SELECT user_id, time, source FROM message_actions),
ft AS (SELECT user_id, min(time) AS t FROM rows GROUP BY 1),
first AS (SELECT ft.user_id, CAST(ft.t AS DATE) AS cohort_date,
                 coalesce(min(rows.source), 'unknown') AS source
          FROM ft JOIN rows ON rows.user_id = ft.user_id AND rows.time = ft.t
          GROUP BY 1, 2)
"""

RETENTION_BY_SOURCE_SQL = f"""
WITH {_ACTIVE}, {_FIRST},
sizes AS (SELECT cohort_date, source, count(*) AS cohort_users FROM first GROUP BY 1, 2),
grid AS (SELECT sizes.*, CAST(n AS INTEGER) AS n
         FROM sizes, span, range(0, 31) AS g(n)
         WHERE cohort_date + CAST(n AS INTEGER) <= span.hi),
ret AS (SELECT cohort_date, source, CAST(ud.date - cohort_date AS INTEGER) AS n,
               count(*) AS retained
        FROM ud JOIN first USING (user_id) WHERE ud.date - cohort_date <= 30 GROUP BY 1, 2, 3)
SELECT grid.cohort_date, grid.source, grid.n, cohort_users, coalesce(retained, 0) AS retained,
       coalesce(retained, 0) / cohort_users AS share
FROM grid LEFT JOIN ret USING (cohort_date, source, n)
"""

CAMPAIGN_COHORT_RETENTION_SQL = f"""
WITH {_ACTIVE}, {_FIRST},
camp AS (SELECT start_date, coalesce(end_date, span.hi) AS end_date, span.hi
         FROM campaigns, span WHERE campaign_id = 2),
mem AS (SELECT user_id, cohort_date,
               CASE WHEN source = 'ads' THEN 'campaign' ELSE 'organic' END AS grp, camp.hi
        FROM first, camp
        WHERE cohort_date BETWEEN camp.start_date AND camp.end_date
          AND source IN ('ads', 'organic')),
el AS (SELECT mem.*, CAST(n AS INTEGER) AS n FROM mem, range(0, 15) AS g(n)
       WHERE cohort_date + CAST(n AS INTEGER) <= hi),
per AS (SELECT grp, n, count(*) AS users, count(ud.user_id) AS retained
        FROM el LEFT JOIN ud ON ud.user_id = el.user_id AND ud.date = el.cohort_date + el.n
        GROUP BY 1, 2),
grid AS (SELECT grp, CAST(n AS INTEGER) AS n
         FROM (VALUES ('campaign'), ('organic')) AS v(grp), range(0, 15) AS g(n))
SELECT grid.grp, grid.n, coalesce(users, 0) AS users, coalesce(retained, 0) AS retained,
       CASE WHEN coalesce(users, 0) > 0 THEN retained / users END AS share
FROM grid LEFT JOIN per USING (grp, n)
"""
