"""Grouping long logs: the number of tasks follows the number of rows, so a task's share stays the same."""

import re

from pyspark.sql import functions as F

from feedpulse.operators import behaviour, lifecycle, metrics

ROWS, TASKS = 1_600_000, 4


def made_up_log(spark, *columns):
    """Made-up rows, all different, on one day."""
    rows = spark.range(ROWS).select(
        F.timestamp_seconds(F.lit(1709337600) + F.col("id") % 86400).alias("time"), (F.col("id") % 9973).alias("user_id"),
        F.col("id").alias("receiver_id"))
    return rows.select("time", "user_id", *columns)


def shuffled_to(df, key):
    """The numbers of tasks over which rows are dealt by ``key`` and others."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [int(n) for keys, n in re.findall(r"RepartitionByExpression \[([^\]]*)\], (\d+)", plan) if f"{key}#" in keys]


def test_visits(spark):
    log = made_up_log(spark)
    found = shuffled_to(behaviour.sessions(log, log.limit(0)), "user_id")
    assert found == [TASKS, TASKS]


def test_log_quality(spark):
    log = made_up_log(spark, "receiver_id", *[F.lit(1).alias(c) for c in ("source", "country", "city", "gender", "age")])
    found = shuffled_to(lifecycle.log_quality({"messages": (log, F.col("receiver_id").isNotNull())}), "receiver_id")
    assert found == [TASKS]


def test_user_days_of_messages(spark):
    days = metrics.user_day_messages(made_up_log(spark, "receiver_id"))
    assert shuffled_to(days, "user_id") == [TASKS, TASKS]
    assert days.selectExpr("sum(messages_sent)", "sum(users_received)").first()[:] == (ROWS, ROWS)
