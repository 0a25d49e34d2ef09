"""Monitoring jobs: window metrics, sigma alerts and intraday comparison.

The evaluation time defaults to the latest event in the data, standing in
for "now" when the job runs on its 15-minute schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import monitoring as ops
from feedpulse.operators.calendar import last_event_time
from feedpulse.session import job_dir
from feedpulse.sources.outbox import deliver
from feedpulse.sources.tables import load_tables


def _setup(spark: SparkSession, folder: str, as_of):
    t = load_tables(spark, folder)
    return t, as_of or last_event_time(t.feed, t.messages)


def window_metrics(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per second and OS: six metrics now and a day earlier (15 minutes)."""
    t, at = _setup(spark, folder, as_of)
    return ops.window_metrics(t.feed, t.messages, at)


def metric_alerts(spark: SparkSession, folder: str, as_of=None, alpha: float = 1.0,
                  outbox: str | None = None) -> DataFrame:
    """Sigma alerts per OS and metric: the mean a day earlier outside the
    current mean +/- alpha sample deviations; each alert with its text is
    delivered to the outbox."""
    t, at = _setup(spark, folder, as_of)
    alerts = ops.metric_alerts(ops.window_metrics(t.feed, t.messages, at), alpha)
    return deliver(alerts, outbox or job_dir(
        spark, "outbox", [t.location("feed_actions"), t.location("message_actions")]), "metric_alerts", at)


def alerts_previous_baseline(spark: SparkSession, folder: str, as_of=None,
                             alpha: float = 1.0) -> DataFrame:
    """Sigma alerts with the band from the previous day's window."""
    t, at = _setup(spark, folder, as_of)
    return ops.alerts_previous_baseline(ops.window_metrics(t.feed, t.messages, at), alpha)


def segment_alerts(spark: SparkSession, folder: str, as_of=None, alpha: float = 1.0) -> DataFrame:
    """Sigma alerts for every (country, os) segment at once."""
    t, at = _setup(spark, folder, as_of)
    wm = ops.window_metrics(t.feed, t.messages, at, by=("country", "os"))
    return ops.segment_alerts(wm, alpha, by=("country", "os"))


def alert_digest(spark: SparkSession, folder: str, alpha: float = 1.0,
                 minutes: int = 15) -> DataFrame:
    """Per day, OS and metric over the whole history: fixed windows where
    the sigma rule could be tested, how many alerted and the share, for
    choosing alpha."""
    t = load_tables(spark, folder)
    seconds = ops.second_metrics(ops.second_activity(t.feed, t.messages))
    return ops.alert_digest(seconds, alpha, minutes)


def intraday_comparison(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Activity so far today against a day and a week earlier."""
    t, at = _setup(spark, folder, as_of)
    return ops.intraday_comparison(t.feed, t.messages, at)


_VIEWS = "count(*) FILTER (WHERE action = 'view')"
_LIKES = "count(*) FILTER (WHERE action = 'like')"


def _window_sql(by: str) -> str:
    return f"""
p AS (SELECT max(time) AS t
      FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)),
b AS (SELECT t - INTERVAL 15 MINUTE AS clo, t AS chi,
             t - INTERVAL 1 DAY - INTERVAL 15 MINUTE AS plo, t - INTERVAL 1 DAY AS phi FROM p),
f AS (SELECT CASE WHEN time BETWEEN clo AND chi THEN 'current' ELSE 'previous' END AS period,
             time, {by}, user_id, {_VIEWS} AS views, {_LIKES} AS likes, 0 AS send_mess,
             1 AS f, 0 AS m
      FROM feed_actions, b WHERE time BETWEEN clo AND chi OR time BETWEEN plo AND phi
      GROUP BY ALL),
m AS (SELECT CASE WHEN time BETWEEN clo AND chi THEN 'current' ELSE 'previous' END AS period,
             time, {by}, user_id, 0 AS views, 0 AS likes, count(receiver_id) AS send_mess,
             0 AS f, 1 AS m
      FROM message_actions, b WHERE time BETWEEN clo AND chi OR time BETWEEN plo AND phi
      GROUP BY ALL),
wm AS (SELECT period, time, {by}, count(*) FILTER (WHERE f = 1) AS dau_feed,
              count(*) FILTER (WHERE m = 1) AS dau_mess,
              CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
              CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS ctr,
              CAST(sum(send_mess) AS BIGINT) AS send_mess
       FROM (SELECT * FROM f UNION ALL SELECT * FROM m) GROUP BY ALL)
"""


WINDOW_METRICS_SQL = f"WITH {_window_sql('os')}\nSELECT * FROM wm"


def _stats_sql(by: str) -> str:
    metrics = ["dau_feed", "dau_mess", "views", "likes", "ctr", "send_mess"]
    longs = "\nUNION ALL\n".join(
        f"SELECT period, time, {by}, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM wm"
        for m in metrics)
    return f"""
lg AS ({longs}),
st AS (SELECT {by}, metric,
              avg(value) FILTER (WHERE period = 'current') AS current_mean,
              stddev_samp(value) FILTER (WHERE period = 'current') AS current_sd,
              count(value) FILTER (WHERE period = 'current') AS nc,
              avg(value) FILTER (WHERE period = 'previous') AS previous_mean,
              stddev_samp(value) FILTER (WHERE period = 'previous') AS previous_sd,
              count(value) FILTER (WHERE period = 'previous') AS np
       FROM lg GROUP BY ALL)
"""


_SHOWN = "coalesce(printf('%.3f', round_even({0} * 1000, 0) / 1000), 'n/a')"

METRIC_ALERTS_SQL = f"""
WITH {_window_sql('os')}, {_stats_sql('os')},
tot AS (SELECT os,
               {', '.join(f"sum({c}) FILTER (WHERE period = '{p}') AS {p}_{c}"
                          for p in ('current', 'previous')
                          for c in ('dau_feed', 'dau_mess', 'views', 'likes', 'send_mess'))}
        FROM wm GROUP BY os),
vals AS ({' UNION ALL '.join(
    f"SELECT os, '{m}' AS metric, "
    + (f"round_even(CAST(current_likes AS DOUBLE) / nullif(current_views, 0) * 1000, 0) / 1000"
       if m == 'ctr' else f"CAST(coalesce(current_{m}, 0) AS DOUBLE)")
    + " AS current_value, "
    + (f"round_even(CAST(previous_likes AS DOUBLE) / nullif(previous_views, 0) * 1000, 0) / 1000"
       if m == 'ctr' else f"CAST(coalesce(previous_{m}, 0) AS DOUBLE)")
    + " AS previous_value FROM tot"
    for m in ('dau_feed', 'dau_mess', 'views', 'likes', 'ctr', 'send_mess'))}),
al AS (SELECT st.*, current_value, previous_value FROM st JOIN vals USING (os, metric)
       WHERE os IN ('iOS', 'Android') AND nc >= 2 AND np >= 1 AND current_sd IS NOT NULL
         AND (previous_mean < current_mean - 1.0 * current_sd
              OR previous_mean > current_mean + 1.0 * current_sd))
SELECT os, metric, current_mean, current_sd, previous_mean, current_value, previous_value,
       'Alert: ' || metric || ' on ' || os || ' is ' || {_SHOWN.format('current_value')}
       || ' now against ' || {_SHOWN.format('previous_value')} || ' a day earlier; the earlier mean '
       || {_SHOWN.format('previous_mean')} || ' lies outside the current mean '
       || {_SHOWN.format('current_mean')} || ' +/- 1.0 sample deviations of '
       || {_SHOWN.format('current_sd')} AS text
FROM al
"""

ALERTS_PREVIOUS_BASELINE_SQL = f"""
WITH {_window_sql('os')}, {_stats_sql('os')}
SELECT os, metric, previous_mean, previous_sd, current_mean FROM st
WHERE os IN ('iOS', 'Android') AND np >= 2 AND nc >= 1 AND previous_sd IS NOT NULL
  AND (current_mean < previous_mean - 1.0 * previous_sd
       OR current_mean > previous_mean + 1.0 * previous_sd)
"""

SEGMENT_ALERTS_SQL = f"""
WITH {_window_sql('country, os')}, {_stats_sql('country, os')}
SELECT country, os, metric, current_mean, current_sd, previous_mean FROM st
WHERE nc >= 2 AND np >= 1 AND current_sd IS NOT NULL
  AND (previous_mean < current_mean - 1.0 * current_sd
       OR previous_mean > current_mean + 1.0 * current_sd)
"""

INTRADAY_COMPARISON_SQL = f"""
WITH p AS (SELECT max(time) AS t
           FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)),
s AS (SELECT 'today' AS period, date_trunc('day', t) AS lo, t AS hi FROM p
      UNION ALL SELECT 'day_before', date_trunc('day', t - INTERVAL 1 DAY), t - INTERVAL 1 DAY FROM p
      UNION ALL SELECT 'week_before', date_trunc('day', t - INTERVAL 7 DAY), t - INTERVAL 7 DAY FROM p),
f AS (SELECT period, count(DISTINCT user_id) AS feed_users, {_VIEWS} AS views, {_LIKES} AS likes
      FROM feed_actions JOIN s ON time BETWEEN lo AND hi GROUP BY 1),
m AS (SELECT period, count(DISTINCT user_id) AS senders, count(receiver_id) AS messages
      FROM message_actions JOIN s ON time BETWEEN lo AND hi GROUP BY 1)
SELECT s.period, coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views,
       coalesce(likes, 0) AS likes,
       CAST(coalesce(likes, 0) AS DOUBLE) / nullif(coalesce(views, 0), 0) AS ctr,
       coalesce(senders, 0) AS senders, coalesce(messages, 0) AS messages
FROM s LEFT JOIN f USING (period) LEFT JOIN m USING (period)
"""


def _digest_long() -> str:
    parts = [f"SELECT time, os, '{m}' AS metric, CAST({e} AS DOUBLE) AS value FROM s"
             for m, e in (("dau_feed", "dau_feed"), ("dau_mess", "dau_mess"),
                          ("views", "views"), ("likes", "likes"),
                          ("ctr", "CASE WHEN views <> 0 THEN likes / views END"),
                          ("send_mess", "send_mess"))]
    return "\nUNION ALL\n".join(parts)


# The digest in SQL. At a window whose tested mean lies exactly on a band
# edge the outcome depends on rounding, so this states the result up to
# such ties.
WINDOW_ALERT_COUNTS_SQL = f"""
WITH f AS (SELECT time, os, user_id, {_VIEWS} AS views, {_LIKES} AS likes
           FROM feed_actions WHERE os IN ('iOS', 'Android') GROUP BY 1, 2, 3),
fs AS (SELECT time, os, count(*) AS dau_feed, sum(views) AS views, sum(likes) AS likes
       FROM f GROUP BY 1, 2),
m AS (SELECT time, os, user_id, count(receiver_id) AS sends
      FROM message_actions WHERE os IN ('iOS', 'Android') GROUP BY 1, 2, 3),
ms AS (SELECT time, os, count(*) AS dau_mess, sum(sends) AS send_mess FROM m GROUP BY 1, 2),
s AS (SELECT coalesce(fs.time, ms.time) AS time, coalesce(fs.os, ms.os) AS os,
             coalesce(dau_feed, 0) AS dau_feed, coalesce(dau_mess, 0) AS dau_mess,
             coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
             coalesce(send_mess, 0) AS send_mess
      FROM fs FULL JOIN ms ON fs.time = ms.time AND fs.os = ms.os),
l AS ({_digest_long()}),
t AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ws, os, metric, value, 'c' AS p FROM l
      UNION ALL
      SELECT time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 1 DAY, os, metric, value, 'p'
      FROM l),
st AS (SELECT ws, os, metric,
              count(value) FILTER (WHERE p = 'c') AS nc, avg(value) FILTER (WHERE p = 'c') AS mc,
              stddev_samp(value) FILTER (WHERE p = 'c') AS sc,
              count(value) FILTER (WHERE p = 'p') AS np, avg(value) FILTER (WHERE p = 'p') AS mp
       FROM t GROUP BY 1, 2, 3),
g AS (SELECT CAST(ws AS DATE) AS date, os, metric,
             count(*) FILTER (WHERE nc >= 2 AND np >= 1 AND sc IS NOT NULL) AS windows,
             count(*) FILTER (WHERE nc >= 2 AND np >= 1 AND sc IS NOT NULL
                                AND (mp < mc - sc OR mp > mc + sc)) AS alerts
      FROM st WHERE nc > 0 GROUP BY 1, 2, 3)
SELECT date, os, metric, windows, alerts,
       CASE WHEN windows <> 0 THEN CAST(alerts AS DOUBLE) / windows END AS alert_share
FROM g
"""
