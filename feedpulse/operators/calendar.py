"""Day spans and calendar frames derived from the event tables.

Daily series are filled to a full calendar so that a day without rows shows
up as a zero (or a null ratio) instead of silently disappearing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.common import with_row


def end_days(events: DataFrame) -> DataFrame:
    """The rows of the first and last day that have any, if the table is
    partitioned by ``event_date``; else the whole table.

    The days come from the names of the files, so that no other day is read.
    """
    if "event_date" not in events.columns:
        return events
    days = sorted(set(re.findall(r"/event_date=(\d{4}-\d\d-\d\d)/", "\n".join(events.inputFiles()))))
    on = lambda *which: F.col("event_date").isin([F.lit(day).cast("date") for day in which])
    held = lambda day: not events.where(on(day)).isEmpty()
    ends = [next(filter(held, order), None) for order in (days, reversed(days))]
    return events.where(on(*ends)) if ends[0] else events.limit(0)


def day_span(*events: DataFrame) -> DataFrame:
    """One row ``(first_day, last_day)`` over the ``time`` column of tables.

    Of a table partitioned by day only the first and last day are read, of
    others the ``time`` column.
    """
    parts = [e.agg(F.min("time").alias("lo"), F.max("time").alias("hi")) for e in map(end_days, events)]
    span = parts[0]
    for p in parts[1:]:
        span = span.unionByName(p)
    return span.agg(F.to_date(F.min("lo")).alias("first_day"),
                    F.to_date(F.max("hi")).alias("last_day"))


def calendar(span: DataFrame, first: str = "first_day", last: str = "last_day",
             name: str = "date") -> DataFrame:
    """One row per day from ``first`` to ``last`` of a one-row span frame."""
    return span.select(F.explode(F.sequence(F.col(first), F.col(last))).alias(name))


def fill_days(daily: DataFrame, span: DataFrame, counts: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(date, by..., values...): every day of a one-row span for every segment of ``daily``.

    Days without a row have 0 in the columns ``counts`` and null in others. A
    segment's days are gathered in one row, at most one entry per day.
    """
    values = [c for c in daily.columns if c not in ("date", *by)]
    held = daily.where("date is not null").groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("date", F.struct(*values).alias("v")))).alias("_days"))
    every = with_row(held, span).select(*by, "_days", F.explode(F.sequence("first_day", "last_day")).alias("date")) \
        .select("date", *by, F.try_element_at("_days", "date").alias("_v"))
    return every.select("date", *by, *[
        F.coalesce(F.col("_v")[c], F.lit(0)).alias(c) if c in counts else F.col("_v")[c].alias(c) for c in values])


def calendar_between(spark, start, end, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (literal days)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"),
                             F.lit(str(end)).cast("date"))).alias(name))


def last_event_day(*events: DataFrame):
    """The last calendar day with any row, as a ``datetime.date``.

    Used only to default a report day when the caller passes none; it is one
    scalar, computed by a distributed min/max.
    """
    return day_span(*events).first()["last_day"]


def campaign_days(campaigns: DataFrame, kind: str | None, last_day: F.Column | None = None,
                  ids=None) -> DataFrame:
    """``(campaign_id, date)`` for every day each campaign covers.

    A campaign without an end runs to ``last_day``; one that ends before it
    starts covers no day.
    """
    c = campaigns
    if kind is not None:
        c = c.where(F.col("kind") == F.lit(kind))
    if ids is not None:
        c = c.where(F.col("campaign_id").isin(list(ids)))
    end = F.col("end_date") if last_day is None else F.coalesce(F.col("end_date"), last_day)
    days = F.when(end >= F.col("start_date"), F.sequence(F.col("start_date"), end))
    return c.select("campaign_id", F.explode(F.coalesce(days, F.array().cast("array<date>")))
                    .alias("date"))


def last_event_time(*events: DataFrame):
    """The latest event timestamp over tables (one distributed max), as
    'yyyy-MM-dd HH:mm:ss' text in the session time zone."""
    parts = [e.agg(F.max("time").alias("t")) for e in map(end_days, events)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.date_format(F.max("t"), "yyyy-MM-dd HH:mm:ss").alias("t")).first()["t"]
