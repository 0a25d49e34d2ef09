"""Batch ingestion of raw event files into day-partitioned tables.

Raw files are read under the declared schema (a file missing a declared
column fails the job); rows that break a rule go to a quarantine table with
the reason, the rest to the table partitioned by the day of ``time``. Both
writes replace every day of the input and no other, so after a rerun valid
and rejected rows add up to the input, also on days that one side has left.
Repeated rows are kept: identical actions in one second cannot be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import event_date
from feedpulse.sources.sinks import overwrite_partitions
from feedpulse.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS


def feed_rule() -> tuple[Column, str]:
    """A feed row is valid when its action is exactly 'view' or 'like' and
    its keys are present."""
    ok = (F.col("action").isin("view", "like") & F.col("time").isNotNull()
          & F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    return F.coalesce(ok, F.lit(False)), "bad_action"


def message_rule() -> tuple[Column, str]:
    """A message row is valid when it has a receiver."""
    ok = F.col("receiver_id").isNotNull() & F.col("time").isNotNull() & F.col("user_id").isNotNull()
    return F.coalesce(ok, F.lit(False)), "no_receiver"


def split(rows: DataFrame, rule: tuple[Column, str]) -> tuple[DataFrame, DataFrame]:
    """Valid rows with event_date, and rejected rows with event_date and reason."""
    ok, reason = rule
    valid = rows.where(ok).withColumn("event_date", event_date())
    bad = (rows.where(~ok).withColumn("event_date", event_date())
               .withColumn("reason", F.lit(reason)))
    return valid, bad


def ingest(rows: DataFrame, rule: tuple[Column, str], table: str, quarantine: str) -> None:
    """Write valid rows to ``table`` and rejected rows to ``quarantine``."""
    valid, bad = split(rows, rule)
    days = [r[0] for r in rows.where("time is not null").select(event_date()).distinct().collect()]
    overwrite_partitions(valid, table, days=days)
    overwrite_partitions(bad, quarantine, days=days)


def table_schema(raw: T.StructType) -> T.StructType:
    return T.StructType([*raw.fields, T.StructField("event_date", T.DateType())])


def quarantine_schema(raw: T.StructType) -> T.StructType:
    return T.StructType([*raw.fields, T.StructField("reason", T.StringType()),
                         T.StructField("event_date", T.DateType())])


FEED_TABLE = table_schema(FEED_ACTIONS)
MESSAGE_TABLE = table_schema(MESSAGE_ACTIONS)
FEED_QUARANTINE = quarantine_schema(FEED_ACTIONS)
MESSAGE_QUARANTINE = quarantine_schema(MESSAGE_ACTIONS)
