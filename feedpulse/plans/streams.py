"""Streaming jobs over the event tables of a folder, run to completion.

Each job reads the tables as file streams, processes everything available
(``availableNow``), and returns the table it maintains. Run again with the
same ``work_dir`` it resumes from its checkpoints and processes only new
files: all of them in one batch, or up to ``max_files`` of each table at a
time, so that a long backlog is checkpointed on the way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import scratch_dir
from feedpulse.sources import ingest as ing
from feedpulse.sources.sinks import is_folder, read_partitioned
from feedpulse.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, check_schema, table_path
from feedpulse.streaming import jobs


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of table ``name`` in ``folder``: its own directory of
    files, or a single file picked out of the folder by name. A batch takes
    all waiting files, or up to ``max_files`` of them."""
    path = table_path(folder, name)
    check_schema(spark.read.parquet(path).schema, schema, name)
    if is_folder(spark, path):
        return jobs.file_stream(spark, path, schema, max_files=max_files)
    return jobs.file_stream(spark, folder, schema, glob=os.path.basename(path))


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or scratch_dir(spark, name)


def streaming_ingest_feed(spark: SparkSession, folder: str, work_dir: str | None = None, max_files: int | None = None
                          ) -> DataFrame:
    """Ingest feed files as they arrive into the day-partitioned table."""
    base = _work(spark, work_dir, "stream_ingest_feed")
    table = os.path.join(base, "feed_actions")
    jobs.ingest_stream(table_stream(spark, folder, "feed_actions", FEED_ACTIONS, max_files),
                       ing.feed_rule(), table, os.path.join(base, "feed_actions_quarantine"),
                       os.path.join(base, "_checkpoint"))
    return read_partitioned(spark, table, ing.FEED_TABLE)


def streaming_daily_feed_kpis(spark: SparkSession, folder: str, work_dir: str | None = None, max_files: int | None = None
                              ) -> DataFrame:
    """Daily feed KPIs kept current as rows stream in, late rows included."""
    base = _work(spark, work_dir, "stream_daily_kpis")
    table = os.path.join(base, "daily_feed_kpis")
    jobs.daily_kpis_stream(table_stream(spark, folder, "feed_actions", FEED_ACTIONS, max_files),
                           os.path.join(base, "_state"), table, os.path.join(base, "_checkpoint"))
    return (read_partitioned(spark, table, jobs.KPI_SCHEMA)
            .select(F.col("event_date").alias("date"), "dau", "views", "likes", "ctr"))


def _events(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return jobs.tagged_union(table_stream(spark, folder, "feed_actions", FEED_ACTIONS, max_files),
                             table_stream(spark, folder, "message_actions", MESSAGE_ACTIONS, max_files))


def streaming_window_metrics(spark: SparkSession, folder: str, work_dir: str | None = None, max_files: int | None = None
                             ) -> DataFrame:
    """Per 15-minute window and OS, feed and messenger metrics from both streams."""
    base = _work(spark, work_dir, "stream_window_metrics")
    table = os.path.join(base, "window_metrics")
    jobs.window_metrics_stream(_events(spark, folder, max_files), os.path.join(base, "_state"), table,
                               os.path.join(base, "_checkpoint"))
    return (read_partitioned(spark, table, jobs.WINDOW_METRICS_SCHEMA)
            .select("window_start", "os", "feed_users", "mess_users", "views", "likes", "ctr",
                    "messages"))


def alert_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                 alpha: float = 1.0, max_files: int | None = None) -> DataFrame:
    """Sigma alerts on every closed 15-minute window of both streams."""
    base = _work(spark, work_dir, "alert_stream")
    table = os.path.join(base, "alerts")
    jobs.alert_stream(_events(spark, folder, max_files), os.path.join(base, "_state"), table,
                      os.path.join(base, "_checkpoint"), alpha)
    return (read_partitioned(spark, table, jobs.ALERT_SCHEMA)
            .where(F.col("metric").isNotNull())
            .select("window_start", "os", "metric", "current_mean", "current_sd",
                    "previous_mean", "current_value", "previous_value"))


STREAMING_WINDOW_METRICS_SQL = """
WITH f AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS window_start, os, user_id,
                  count(*) FILTER (WHERE action = 'view') AS views,
                  count(*) FILTER (WHERE action = 'like') AS likes, 0 AS sends, 1 AS f, 0 AS m
           FROM feed_actions GROUP BY ALL),
m AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS window_start, os, user_id, 0 AS views,
             0 AS likes, count(receiver_id) AS sends, 0 AS f, 1 AS m
      FROM message_actions GROUP BY ALL),
u AS (SELECT window_start, os, user_id, sum(views) AS views, sum(likes) AS likes,
             sum(sends) AS sends, max(f) AS f, max(m) AS m
      FROM (SELECT * FROM f UNION ALL SELECT * FROM m) GROUP BY ALL)
SELECT window_start, os, count(*) FILTER (WHERE f = 1) AS feed_users,
       count(*) FILTER (WHERE m = 1) AS mess_users, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS ctr,
       CAST(sum(sends) AS BIGINT) AS messages
FROM u GROUP BY ALL
"""
