"""Structured Streaming jobs over the event logs.

Two patterns are used:

* **File sink** (ingestion): valid and rejected rows go to day-partitioned
  Parquet sinks whose commit log makes the output exactly-once across
  restarts from the checkpoint.
* **State table + recomputation** (KPIs, window metrics, alerts): distinct
  users cannot be merged from partial counts, and rows may arrive days late,
  so each micro-batch writes its per-user aggregates into a state table by
  day and batch id (a replayed batch overwrites its own folders, never
  adding twice), then recomputes the result partitions it touched from the
  state of their days and replaces them. The streaming checkpoint records which files
  are done; the state table is the shared, durable state, not executor
  memory, so it grows with the data without pressure on any task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import event_date, is_like, is_view, ratio
from feedpulse.operators import monitoring as mon
from feedpulse.sources import ingest as ing
from feedpulse.sources.sinks import overwrite_partitions, path_exists
from feedpulse.streaming.state import DayState


def file_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` in arrival order.

    A micro-batch takes all files that are waiting, or up to ``max_files`` of
    them. Every batch has a fixed cost and reads the state of the days it
    touches again, so a backlog taken file by file costs far more than its size.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


# ----------------------------------------------------------- ingestion ----

def ingest_stream(stream: DataFrame, rule, table: str, quarantine: str, checkpoint: str,
                  available_now: bool = True) -> list:
    """Append valid rows to ``table`` and rejected rows to ``quarantine``,
    both partitioned by event_date, exactly once per input row."""
    valid, bad = ing.split(stream, rule)
    queries = []
    for df, path, name in ((valid, table, "valid"), (bad, quarantine, "quarantine")):
        w = (df.writeStream.format("parquet").option("path", path)
               .option("checkpointLocation", os.path.join(checkpoint, name))
               .partitionBy("event_date").outputMode("append"))
        queries.append(_run(w, available_now))
    return queries


# ------------------------------------------------------- daily KPIs ----

_DAY_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("event_date", T.DateType())])

KPI_SCHEMA = T.StructType([
    T.StructField("dau", T.LongType()), T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("ctr", T.DoubleType()),
    T.StructField("event_date", T.DateType())])


def daily_kpis_stream(stream: DataFrame, state: str, table: str, checkpoint: str,
                      available_now: bool = True):
    """Keep per-day feed KPIs current as rows stream in, late rows included:
    each touched day is recomputed from the user-day state and upserted."""

    def per_user(rows: DataFrame) -> DataFrame:
        return rows.groupBy("event_date", "user_id").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))

    held = DayState(stream.sparkSession, state, _DAY_STATE, "event_date", per_user)

    def process(batch: DataFrame, batch_id: int) -> None:
        ud = (batch.groupBy(event_date().alias("event_date"), "user_id")
                   .agg(F.count_if(is_view()).alias("views"),
                        F.count_if(is_like()).alias("likes"))).persist()
        days = held.add(ud, batch_id)
        ud.unpersist()
        kpis = (per_user(held.read(days, batch_id)).groupBy("event_date")
                        .agg(F.count(F.lit(1)).alias("dau"),
                             F.sum("views").cast("bigint").alias("views"),
                             F.sum("likes").cast("bigint").alias("likes"))
                        .withColumn("ctr", ratio("likes", "views")))
        overwrite_partitions(kpis.select("dau", "views", "likes", "ctr", "event_date"), table)

    w = (stream.writeStream.foreachBatch(process)
               .option("checkpointLocation", checkpoint))
    return _run(w, available_now)


# --------------------------------------------------- window metrics ----

_WINDOW_STATE = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("os", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("sends", T.LongType()),
    T.StructField("in_feed", T.BooleanType()), T.StructField("in_mess", T.BooleanType()),
    T.StructField("window_day", T.DateType())])

WINDOW_METRICS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("os", T.StringType()),
    T.StructField("feed_users", T.LongType()), T.StructField("mess_users", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("likes", T.LongType()),
    T.StructField("ctr", T.DoubleType()), T.StructField("messages", T.LongType()),
    T.StructField("window_day", T.DateType())])


def tagged_union(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both event streams as one stream of (time, os, user_id, views, likes,
    sends, in_feed, in_mess) rows."""
    return mon.second_activity(feed, messages)


def window_metrics_stream(events: DataFrame, state: str, table: str, checkpoint: str,
                          minutes: int = 15, available_now: bool = True):
    """Per (15-minute window, os) metrics from both streams; every row counts
    however late, by recomputing the touched windows' days from state."""
    held = DayState(events.sparkSession, state, _WINDOW_STATE, "window_day",
                    lambda rows: mon.merge_activity(rows, ["window_day", "window_start", "os", "user_id"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        act = mon.merge_activity(
            batch.withColumn("window_start", mon.window_start("time", minutes)),
            ["window_start", "os", "user_id"]).withColumn("window_day", F.to_date("window_start")).persist()
        days = held.add(act, batch_id)
        act.unpersist()
        out = mon.window_activity_metrics(held.read(days, batch_id).drop("window_day"), minutes)
        overwrite_partitions(out.withColumn("window_day", F.to_date("window_start")), table,
                             "window_day")

    w = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


# ------------------------------------------------------------- alerts ----

_SECOND_STATE = T.StructType([
    T.StructField("time", T.TimestampType()), T.StructField("os", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("sends", T.LongType()),
    T.StructField("in_feed", T.BooleanType()), T.StructField("in_mess", T.BooleanType()),
    T.StructField("day", T.DateType())])

_PROGRESS = T.StructType([T.StructField("max_time", T.TimestampType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("os", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("current_mean", T.DoubleType()),
    T.StructField("current_sd", T.DoubleType()), T.StructField("previous_mean", T.DoubleType()),
    T.StructField("current_value", T.DoubleType()),
    T.StructField("previous_value", T.DoubleType()),
    T.StructField("window_day", T.DateType())])


def alert_stream(events: DataFrame, state: str, alerts: str, checkpoint: str,
                 alpha: float = 1.0, minutes: int = 15, available_now: bool = True):
    """Sigma alerts per closed window of both streams, kept in an alert table.

    Per-second user activity is kept as state (the previous day's seconds
    are the history each window is compared with). A batch recomputes the
    windows it touched, those a day later (whose history it changed) and
    those that closed because event time advanced, and reads the state of
    their days only. A window is closed once an event in its last second or
    later has been seen; rows that come after that change its alerts. Each
    day's alerts replace that day's partition, so a replay or restart never
    duplicates an alert.
    """
    spark = events.sparkSession
    progress = os.path.join(state, "_progress")
    seconds = DayState(spark, os.path.join(state, "seconds"), _SECOND_STATE, "day",
                       lambda rows: mon.merge_activity(rows, ["day", "time", "os", "user_id"]))

    def seen_before(batch_id: int):
        """The latest event time of all earlier batches; each keeps that of those before it."""
        path = os.path.join(progress, f"batch_id={batch_id - 1}")
        return spark.read.schema(_PROGRESS).parquet(path).first()["max_time"] if path_exists(spark, path) else None

    def process(batch: DataFrame, batch_id: int) -> None:
        mine = (mon.merge_activity(batch, ["time", "os", "user_id"])
                .withColumn("day", F.to_date("time"))).persist()
        seconds.add(mine, batch_id)
        before = seen_before(batch_id)
        now = max(filter(None, (before, mine.agg(F.max("time")).first()[0])), default=None)
        (spark.createDataFrame([(now,)], _PROGRESS)
              .write.mode("overwrite").parquet(os.path.join(progress, f"batch_id={batch_id}")))
        if now is None:
            mine.unpersist()
            return
        length, day = F.expr(f"INTERVAL {minutes} MINUTES"), F.expr("INTERVAL 1 DAY")
        window = mon.window_start("time", minutes)
        own = mine.select(window.alias("window_start")).distinct()
        since = F.lit(before if before is not None else now)
        closing = spark.range(1).select(F.explode(F.sequence(
            mon.window_start(since, minutes), mon.window_start(F.lit(now), minutes), length)).alias("window_start"))
        # at most the windows that one batch spans, and those since the batch before
        touched = own.unionByName(own.select((F.col("window_start") + day).alias("window_start"))) \
            .unionByName(closing).distinct().persist()
        needed = touched.unionByName(touched.select((F.col("window_start") - day).alias("window_start"))).distinct()
        days, read = ([r[0] for r in w.select(F.to_date("window_start")).distinct().collect()] for w in (touched, needed))
        mine.unpersist()
        st = (seconds.read(read, batch_id).withColumn("window_start", window).join(F.broadcast(needed), "window_start", "left_semi"))
        # the per-second metrics feed both the band and the shown totals
        secs = mon.second_metrics(st.drop("day", "window_start")).persist()
        closed = F.col("window_start") + length <= F.lit(now) + F.expr("INTERVAL 1 SECOND")
        names = [f.name for f in ALERT_SCHEMA.fields]
        out = (mon.window_alerts(secs, alpha, minutes).where(closed).join(F.broadcast(touched), "window_start", "left_semi")
               .withColumn("window_day", F.to_date("window_start")).select(*names))
        if path_exists(spark, alerts):
            # the days' other alerts stay: a few for each window, os and metric
            held = (spark.read.schema(ALERT_SCHEMA).parquet(alerts).where(F.col("window_day").isin(days) & F.col("metric").isNotNull())
                    .join(F.broadcast(touched), "window_start", "left_anti").select(*names))
            out = out.unionByName(spark.createDataFrame(held.collect(), ALERT_SCHEMA))
        # one marker row (metric null) per touched day, so that a day whose
        # alerts disappeared still has its partition replaced
        markers = spark.createDataFrame([(*[None] * (len(names) - 1), d) for d in days], ALERT_SCHEMA)
        overwrite_partitions(out.unionByName(markers), alerts, "window_day")
        touched.unpersist()
        secs.unpersist()

    w = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(w, available_now)
