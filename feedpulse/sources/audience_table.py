"""The stored table of daily user bitmaps, kept in step with the event logs."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.operators.audience_bitmaps import daily_bitmaps
from feedpulse.sources.cube_table import backfill, day_inputs
from feedpulse.sources.sinks import ensure_table, overwrite_partitions, read_partitioned

BITMAP_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("users", T.BinaryType()),
    T.StructField("event_date", T.DateType()),
])


def load_bitmap_days(spark: SparkSession, bitmaps: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replace the stored bitmaps of ``days``; a day without rows ends up empty."""
    ensure_table(spark, path, BITMAP_SCHEMA)
    overwrite_partitions(bitmaps.select(*BITMAP_SCHEMA.fieldNames()), path, days=days)


def refresh_bitmaps(spark: SparkSession, feed: DataFrame, messages: DataFrame, path: str,
                    dimensions: Sequence[str], chunk_days: int = 16) -> list[dt.date]:
    """Bring the table under ``path`` up to date and return the days written.

    Only days whose events are new or have changed since, as by late rows, are
    read and written. A path belongs to one list of dimensions.
    """
    inputs = day_inputs(feed, messages)
    target = os.path.join(path, "bitmaps")
    ensure_table(spark, target, BITMAP_SCHEMA)
    if not inputs:
        return []
    return backfill(spark, lambda first, last: daily_bitmaps(feed, messages, dimensions, first, last),
                    target, os.path.join(path, "_progress"), min(inputs), max(inputs), inputs, chunk_days,
                    load=load_bitmap_days)


def read_bitmaps(spark: SparkSession, path: str) -> DataFrame:
    """The stored bitmaps; a filter on event_date reads only those days."""
    return read_partitioned(spark, os.path.join(path, "bitmaps"), BITMAP_SCHEMA)
