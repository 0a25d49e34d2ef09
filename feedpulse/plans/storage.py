"""Ingestion jobs: raw event files into day-partitioned tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import scratch_dir
from feedpulse.sources import ingest as ing
from feedpulse.sources.sinks import read_partitioned
from feedpulse.sources.tables import load_tables


def _targets(spark: SparkSession, out_dir: str | None, name: str) -> tuple[str, str]:
    base = out_dir or scratch_dir(spark, f"ingest_{name}")
    return os.path.join(base, name), os.path.join(base, f"{name}_quarantine")


def ingest_feed_actions(spark: SparkSession, folder: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Validate feed action files, quarantine bad actions and write the valid
    rows partitioned by day; returns the written table."""
    t = load_tables(spark, folder)
    table, quarantine = _targets(spark, out_dir, "feed_actions")
    ing.ingest(t.feed, ing.feed_rule(), table, quarantine)
    return read_partitioned(spark, table, ing.FEED_TABLE)


def ingest_message_actions(spark: SparkSession, folder: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Write message files partitioned by day, quarantining rows without a
    receiver; returns the written table."""
    t = load_tables(spark, folder)
    table, quarantine = _targets(spark, out_dir, "message_actions")
    ing.ingest(t.messages, ing.message_rule(), table, quarantine)
    return read_partitioned(spark, table, ing.MESSAGE_TABLE)


INGEST_FEED_ACTIONS_SQL = """
SELECT *, CAST(time AS DATE) AS event_date FROM feed_actions WHERE action IN ('view', 'like')
"""

INGEST_MESSAGE_ACTIONS_SQL = """
SELECT *, CAST(time AS DATE) AS event_date FROM message_actions WHERE receiver_id IS NOT NULL
"""
