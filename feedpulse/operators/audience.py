"""Audience operators: active users over trailing windows, attribute
audiences, segment drill-down, retention, and approximate counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_text, event_date, in_period, on_days
from feedpulse.operators.calendar import calendar, day_span
from feedpulse.operators.common import with_row


def active_user_days(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct ``(date, user_id)`` with a feed row or a sent message."""
    f = in_period(feed, start, end).select(event_date().alias("date"), "user_id")
    m = in_period(messages, start, end).select(event_date().alias("date"), "user_id")
    return f.unionByName(m).distinct()


def active_users(feed: DataFrame, messages: DataFrame,
                 windows: Sequence[int] = (1, 7, 30),
                 names: Sequence[str] = ("dau", "wau", "mau")) -> DataFrame:
    """Per calendar day: distinct users active on any day of each trailing
    window ending that day.

    Each active day of a user covers the target days up to the window width
    ahead, cut at the user's next active day; the cut pieces are disjoint, so
    a +1/-1 marker per piece and a running sum over the (small) calendar
    counts every user once per day. Work is linear in user-days: nothing is
    multiplied by the window width.
    """
    ud = active_user_days(feed, messages)
    nxt = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    ud = ud.withColumn("_next", nxt)
    items = []
    for w, name in zip(windows, names):
        end = F.date_add("date", w)
        end = F.when(F.col("_next").isNotNull(), F.least(end, F.col("_next"))).otherwise(end)
        items.append(F.struct(F.lit(name).alias("_w"), F.col("date").alias("_d"),
                              F.lit(1).alias("_delta")))
        items.append(F.struct(F.lit(name).alias("_w"), end.alias("_d"),
                              F.lit(-1).alias("_delta")))
    allm = ud.select(F.explode(F.array(*items)).alias("_m")).select("_m.*")
    per_day = (allm.groupBy("_d").pivot("_w", list(names)).agg(F.sum("_delta"))
                   .withColumnRenamed("_d", "date"))
    days = calendar(day_span(feed, messages))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = days.join(per_day, "date", "left").fillna(0, subset=list(names))
    return out.select("date", *[F.sum(n).over(running).cast("bigint").alias(n) for n in names])


def audience(feed: DataFrame, dimensions: Sequence[str], start=None, end=None) -> DataFrame:
    """Distinct feed users per (dimension, value as text) over a period.

    Rows are first reduced to distinct attribute combinations per user, so
    repeated activity does not inflate the expansion into dimensions.
    """
    base = in_period(feed, start, end).select("user_id", *dimensions).distinct()
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), as_text(d).alias("value")) for d in dimensions]))
    long = base.select("user_id", pairs.alias("_p"))
    return (long.select(F.col("_p.dimension").alias("dimension"),
                        F.col("_p.value").alias("value"), "user_id")
                .distinct()
                .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("users")))


def anomaly_drilldown(feed: DataFrame, day, baseline=None,
                      dimensions: Sequence[str] = ("os", "source", "country", "exp_group", "age")
                      ) -> DataFrame:
    """Segments ranked by the change in distinct feed users between ``day``
    and ``baseline`` (default a week earlier)."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    b = baseline or (d - dt.timedelta(days=7))
    b = b if isinstance(b, dt.date) else dt.date.fromisoformat(str(b))
    rows = feed.where(on_days(feed, [d, b]))
    period = F.when(event_date() == F.lit(str(d)).cast("date"), "day").otherwise("base")
    base = rows.select(period.alias("_p"), "user_id", *dimensions).distinct()
    pairs = F.explode(F.array(*[
        F.struct(F.lit(x).alias("dimension"), as_text(x).alias("value")) for x in dimensions]))
    long = (base.select("_p", "user_id", pairs.alias("_x"))
                .select("_p", "user_id", F.col("_x.dimension").alias("dimension"),
                        F.col("_x.value").alias("value"))
                .distinct())
    counts = long.groupBy("dimension", "value").agg(
        F.count_if(F.col("_p") == "day").alias("users_day"),
        F.count_if(F.col("_p") == "base").alias("users_base"))
    change = F.col("users_day") - F.col("users_base")
    out = counts.withColumn("change", change).withColumn(
        "rel_change", F.when(F.col("users_base") != 0,
                             F.col("change").cast("double") / F.col("users_base")))
    # one row per segment value seen on either day: a small table
    order = Window.orderBy(F.desc(F.abs(F.col("change"))), "dimension", "value")
    return out.withColumn("rank", F.row_number().over(order).cast("int"))


def first_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per user: cohort_date (first active day) and the source on the
    earliest row (ties: smallest value; null as 'unknown')."""
    cols = ["user_id", "time", "source"]
    rows = feed.select(*cols).unionByName(messages.select(*cols))
    key = F.struct(F.unix_micros("time").alias("t"), F.col("source").isNull().alias("n"),
                   F.col("source").alias("v"))
    return (rows.groupBy("user_id")
                .agg(F.min(key).alias("_k"))
                .select("user_id",
                        F.to_date(F.timestamp_micros(F.col("_k.t"))).alias("cohort_date"),
                        F.coalesce(F.col("_k.v"), F.lit("unknown")).alias("source")))


def retention(feed: DataFrame, messages: DataFrame, max_n: int = 30) -> DataFrame:
    """Per (cohort_date, source, n): cohort users, those active n days after
    their first day, and the share, for n up to ``max_n`` within the data.

    Each log is read once: events become user days, these one row per user
    with all active days, and the rest works on a row per cohort.
    """
    cols = ["user_id", event_date().alias("date"), F.struct(
        F.unix_micros("time").alias("t"), F.col("source").isNull().alias("n"), F.col("source").alias("v")).alias("_k")]
    users = (feed.select(*cols).unionByName(messages.select(*cols))
                 .groupBy("user_id", "date").agg(F.min("_k").alias("_k"))
                 .groupBy("user_id").agg(F.min("_k").alias("_k"), F.collect_set("date").alias("days")))
    first = F.to_date(F.timestamp_micros(F.col("_k.t")))
    counts = (users.select(first.alias("cohort_date"), F.coalesce(F.col("_k.v"), F.lit("unknown")).alias("source"),
                           F.array_max("days").alias("last"), F.explode("days").alias("date"))
                   .groupBy("cohort_date", "source", F.datediff("date", "cohort_date").alias("n"))
                   .agg(F.count(F.lit(1)).alias("retained"), F.max("last").alias("last")))
    cohorts = counts.groupBy("cohort_date", "source").agg(
        F.map_from_entries(F.collect_list(F.struct("n", "retained"))).alias("_at"), F.max("last").alias("last"))
    # a row per first day and source: one task can hold them all
    days = F.datediff(F.max("last").over(Window.partitionBy()), "cohort_date")
    at = lambda n: F.coalesce(F.try_element_at("_at", n), F.lit(0))
    return (cohorts.withColumn("_days", F.least(days, F.lit(max_n)))
                   .select("*", F.explode(F.sequence(F.lit(0), F.col("_days"))).alias("n"))
                   .select("cohort_date", "source", "n", at(F.lit(0)).alias("cohort_users"), at(F.col("n")).alias("retained"))
                   .withColumn("share", F.col("retained") / F.col("cohort_users")))


def campaign_cohort_retention(feed: DataFrame, messages: DataFrame, campaigns: DataFrame,
                              campaign_id: int = 2, max_n: int = 14) -> DataFrame:
    """Retention of users first active during a campaign with source 'ads'
    ('campaign') against users first active on the same days with source
    'organic' ('organic'), for n = 0..``max_n``."""
    span = day_span(feed, messages)
    camp = (campaigns.where(F.col("campaign_id") == F.lit(campaign_id))
                     .transform(lambda c: with_row(c, span))
                     .select("start_date",
                             F.coalesce("end_date", "last_day").alias("end_date"), "last_day"))
    first = first_activity(feed, messages)
    grp = (F.when(F.col("source") == "ads", "campaign")
            .when(F.col("source") == "organic", "organic"))
    members = (with_row(first, camp)
                    .where(F.col("cohort_date").between(F.col("start_date"), F.col("end_date")))
                    .withColumn("grp", grp).where(F.col("grp").isNotNull())
                    .select("user_id", "grp", "cohort_date", "last_day"))
    offsets = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_n))).alias("n"))
    eligible = offsets.where(F.date_add("cohort_date", F.col("n")) <= F.col("last_day"))
    ud = active_user_days(feed, messages).withColumn("_active", F.lit(True))
    joined = eligible.join(
        ud, (eligible.user_id == ud.user_id)
        & (F.date_add(eligible.cohort_date, eligible.n) == ud.date), "left")
    per = joined.groupBy("grp", "n").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("_active")).alias("retained"))
    grid = (members.sparkSession.createDataFrame([("campaign",), ("organic",)], "grp string")
            .select("grp", F.explode(F.sequence(F.lit(0), F.lit(max_n))).alias("n")))
    return (grid.join(per, ["grp", "n"], "left").fillna(0, subset=["users", "retained"])
                .select("grp", F.col("n").cast("int").alias("n"), "users", "retained",
                        F.when(F.col("users") > 0, F.col("retained") / F.col("users"))
                        .alias("share")))


def approx_daily_active_users(feed: DataFrame, messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day with any row: HyperLogLog estimates of distinct feed users and
    distinct senders (0 when none). Sketches merge map-side, so the cost is
    one pass and a few kilobytes per day and task."""
    f = feed.select(event_date().alias("date"), F.col("user_id").alias("_f"),
                    F.lit(None).cast("bigint").alias("_m"))
    m = messages.select(event_date().alias("date"), F.lit(None).cast("bigint").alias("_f"),
                        F.col("user_id").alias("_m"))
    return (f.unionByName(m).groupBy("date")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_f", lg_k)).alias("feed_users_approx"),
                  F.hll_sketch_estimate(F.hll_sketch_agg("_m", lg_k)).alias("mess_users_approx"))
             .fillna(0, subset=["feed_users_approx", "mess_users_approx"]))


def daily_user_sketches(feed: DataFrame, messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: a mergeable HLL sketch of the users active that day."""
    ud = feed.select(event_date().alias("date"), "user_id").unionByName(
        messages.select(event_date().alias("date"), "user_id"))
    return ud.groupBy("date").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def approx_rolling_active(feed: DataFrame, messages: DataFrame, window: int = 30,
                          lg_k: int = 14, name: str = "mau_approx") -> DataFrame:
    """Per calendar day: estimated distinct users over the trailing window,
    from the union of daily sketches. Only the small per-day sketch table is
    expanded by the window width, never user rows."""
    sketches = daily_user_sketches(feed, messages, lg_k)
    spread = sketches.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", window - 1))).alias("target"),
        "sketch")
    merged = spread.groupBy("target").agg(F.hll_union_agg("sketch", True).alias("u"))
    days = calendar(day_span(feed, messages))
    return (days.join(merged, days.date == merged.target, "left")
                .select("date", F.coalesce(F.hll_sketch_estimate("u"), F.lit(0))
                        .cast("bigint").alias(name)))


def approx_views_quantiles(feed: DataFrame, start=None, end=None,
                           probs: Sequence[float] = (0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Per experiment group: approximate quantiles of views per user (rank
    error at most n / ``accuracy``) and the exact number of users."""
    from feedpulse.functions.columns import is_view
    units = (in_period(feed, start, end)
                 .groupBy("exp_group", "user_id")
                 .agg(F.count_if(is_view()).alias("views")))
    q = units.groupBy("exp_group").agg(
        F.percentile_approx("views", list(probs), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("users"))
    return (q.select("exp_group", "users",
                     F.posexplode("_v").alias("_i", "value"))
             .withColumn("q", F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                                           F.col("_i") + 1))
             .select("exp_group", "q", F.col("value").cast("bigint").alias("value"), "users"))
