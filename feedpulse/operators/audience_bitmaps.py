"""Exact user counts of any days and segments from stored bitmaps.

A bitmap holds one bit for each of 32768 neighbouring user ids, so the users of
a day and segment take one row for every such range of ids. Bitmaps of several
days or segments combine by a bitwise or, which counts every user once without
reading events again. They suit ids handed out in sequence and attributes with
few values: a row takes 4 KB before compression, however few users it holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_text, event_date, in_period


def daily_bitmaps(feed: DataFrame, messages: DataFrame, dimensions: Sequence[str], start=None, end=None) -> DataFrame:
    """(event_date, dimension, value, bucket, users): who was active, per day and segment.

    A user is active with a feed row or a sent message, and belongs to every
    attribute value on such rows of the day, and to the segment 'all'. Rows
    without a user or time are left out.
    """
    days = [in_period(log, start, end).where("user_id is not null and time is not null")
            .select(event_date().alias("event_date"), "user_id", *dimensions) for log in (feed, messages)]
    segments = [F.struct(F.lit(d).alias("dimension"), v.alias("value"))
                for d, v in [("all", F.lit("all")), *((d, as_text(d)) for d in dimensions)]]
    return (days[0].unionByName(days[1]).distinct()
            .select("event_date", "user_id", F.explode(F.array(*segments)).alias("s"))
            .groupBy("event_date", "s.dimension", "s.value", F.bitmap_bucket_number("user_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")))


def count_users(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., users): different users in all bitmaps of each group."""
    return (bitmaps.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("users"))
            .groupBy(*by).agg(F.sum("users").alias("users")))


def period_users(bitmaps: DataFrame, periods: Sequence[str] = ("week", "month")) -> DataFrame:
    """(period, start, dimension, value, users) for every calendar week (from Monday) and month."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("event_date", p).alias("start")) for p in periods])
    spread = bitmaps.select(F.explode(starts).alias("p"), "dimension", "value", "bucket", "users").select("p.*", "*").drop("p")
    return count_users(spread, ["period", "start", "dimension", "value"])


def trailing_users(bitmaps: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """(date, dimension, value, a column per window): users active in the days up to each date.

    ``windows`` maps column names to lengths in days. A segment has a row for
    every day, up to the table's last one, with any user in the longest window.
    Each range of ids is one partition of at most one row a day; its bitmaps
    are combined in place and only counts are shuffled again.
    """
    segment = ["dimension", "value", "bucket"]
    following = F.lead("event_date").over(Window.partitionBy(*segment).orderBy("event_date"))
    last = bitmaps.agg(F.max("event_date").alias("last"))
    until = F.least(F.date_add("event_date", max(windows.values()) - 1), F.date_sub("following", 1), "last")
    # a day without users of the range still looks back on earlier ones
    days = (bitmaps.withColumn("following", following).crossJoin(F.broadcast(last))
            .select(*segment, "event_date", "users", F.explode(F.sequence("event_date", until)).alias("date"))
            .withColumn("users", F.when(F.col("date") == F.col("event_date"), F.col("users"))))
    order = Window.partitionBy(*segment).orderBy(F.unix_date("date"))
    counts = days.select("date", *segment, *[
        F.bitmap_count(F.bitmap_or_agg("users").over(order.rangeBetween(1 - width, 0))).alias(name)
        for name, width in windows.items()])
    return counts.groupBy("date", "dimension", "value").agg(*[F.sum(name).alias(name) for name in windows])
