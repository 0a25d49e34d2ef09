"""How an audience lives: users online, weekly flow, activity by age and the
retention of acquired users. A user is active with a feed row or a sent message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_date, is_like, is_view, ratio
from feedpulse.operators.calendar import calendar, day_span
from feedpulse.operators.common import tasks_for, with_row


def week_of(time: str | Column = "time") -> Column:
    """The Monday of the week of a timestamp or date."""
    return F.to_date(F.date_trunc("week", time))


def user_weeks(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct ``(user_id, week)`` with activity."""
    rows = [e.select("user_id", week_of().alias("week")) for e in (feed, messages)]
    return rows[0].unionByName(rows[1]).distinct()


def users_online(feed: DataFrame, messages: DataFrame, width: int = 15) -> DataFrame:
    """Per whole minute: distinct feed users, senders and users of either log
    over the last ``width`` minutes, both ends included.

    A row keeps its user online for a span of minutes. Spans of a user are cut
    where the next one starts, so one +1 and one -1 per span and a running sum
    count everyone once; nothing is multiplied by the window's width. The
    running sum restarts each day from that day's opening count.
    """
    minute, day = F.expr("INTERVAL 1 MINUTE"), F.to_date("minute")
    first_whole = lambda t: F.date_trunc("minute", t + F.expr("INTERVAL 59.999999 SECOND"))
    end = F.date_trunc("minute", F.col("time") + F.expr(f"INTERVAL {int(width)} MINUTE")) + minute
    names = ["feed_users", "mess_users", "users"]
    spans = [e.select("user_id", F.lit(name).alias("log"), first_whole(F.col("time")).alias("start"), end.alias("end"))
             for e, name in ((feed, "feed_users"), (messages, "mess_users"))]
    spans = (spans[0].unionByName(spans[1]).groupBy("user_id", "log", "start").agg(F.max("end").alias("end"))
             .select("user_id", "start", "end", F.explode(F.array("log", F.lit("users"))).alias("who")))
    following = F.lead("start").over(Window.partitionBy("user_id", "who").orderBy("start", "end"))
    marks = spans.withColumn("next", following).select("who", F.explode(F.array(
        F.struct(F.col("start").alias("minute"), F.lit(1).alias("change")),
        F.struct(F.least("end", "next").alias("minute"), F.lit(-1).alias("change")))).alias("m"))
    changes = marks.groupBy("m.minute").pivot("who", names).agg(F.sum("m.change"))

    both = feed.select("time").unionByName(messages.select("time"))
    minutes = both.agg(F.min("time").alias("a"), F.max("time").alias("b")).select(
        F.explode(F.sequence(first_whole(F.col("a")), first_whole(F.col("b")), minute)).alias("minute"))
    filled = minutes.join(changes, "minute", "left").fillna(0, names).withColumn("day", day)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = filled.groupBy("day").agg(*[F.sum(n).alias(f"_{n}") for n in names]).select(
        "day", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in names])
    so_far = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return filled.join(opening, "day").select(
        "minute", *[(F.col(f"_{n}") + F.sum(n).over(so_far)).cast("bigint").alias(n) for n in names])


def weekly_audience_flow(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per week: active users, split into new, retained and returned ones, and
    those gone since the week before. Weeks without rows have zeros."""
    weeks = user_weeks(feed, messages)
    before = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    counts = weeks.select("week", before.alias("before")).groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(F.col("before") == F.date_sub("week", 7)).alias("retained"),
        F.count_if(F.col("before") < F.date_sub("week", 7)).alias("returned"))
    every = counts.agg(F.min("week").alias("a"), F.max("week").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAY"))).alias("week"))
    last_week = F.lag("active_users", 1, 0).over(Window.orderBy("week"))
    return every.join(counts, "week", "left").fillna(0).withColumn("gone", last_week - F.col("retained"))


def lifetime_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per source and number of days since a user's first day: users old
    enough, those active on that day and what they did.

    Rows shrink to user-days in one shuffle, then to one row per source, first
    day and age; all totals come from that small table.
    """
    seen = F.struct("time", F.col("source").isNull().alias("unknown"), "source").alias("seen")
    f = feed.select("user_id", event_date().alias("date"), seen, is_view().cast("long").alias("views"),
                    is_like().cast("long").alias("likes"), F.lit(0).cast("long").alias("messages"))
    m = messages.select("user_id", event_date().alias("date"), seen, F.lit(0).cast("long").alias("views"),
                        F.lit(0).cast("long").alias("likes"), F.col("receiver_id").isNotNull().cast("long")
                        .alias("messages"))
    totals = [F.sum(c).alias(c) for c in ("views", "likes", "messages")]
    days = f.unionByName(m).groupBy("user_id", "date").agg(F.min("seen").alias("seen"), *totals)
    user = Window.partitionBy("user_id")
    cohorts = (days.withColumn("seen", F.min("seen").over(user)).withColumn("first_day", F.min("date").over(user))
               .groupBy(F.coalesce("seen.source", F.lit("unknown")).alias("source"), "first_day",
                        F.date_diff("date", "first_day").alias("n"))
               .agg(F.count(F.lit(1)).alias("active_users"), *totals))
    last = cohorts.agg(F.max(F.date_add("first_day", F.col("n"))).alias("last_day"))
    users = (with_row(cohorts.where("n = 0"), last)
             .select("source", "active_users",
                     F.explode(F.sequence(F.lit(0), F.date_diff("last_day", "first_day"))).alias("n"))
             .groupBy("source", "n").agg(F.sum("active_users").alias("users")))
    done = cohorts.groupBy("source", "n").agg(F.sum("active_users").alias("active_users"), *totals)
    return users.join(done, ["source", "n"], "left").fillna(0).select(
        "source", "n", "users", "active_users", "views", "likes", "messages",
        ratio("likes", "views").alias("ctr"), ratio("views", "users").alias("views_per_user"))


def channel_retention(feed: DataFrame, messages: DataFrame, acquisitions: DataFrame,
                      campaigns: DataFrame) -> DataFrame:
    """Weekly retention of users whom ads campaigns brought in, by the week of
    their first activity and the channel first credited with them."""
    channel = F.lower(F.trim("channel"))
    channel = F.when(channel != "", channel)
    ads = campaigns.where("kind = 'ads'").select("campaign_id")
    members = (acquisitions.join(ads, "campaign_id", "left_semi")
               .select("user_id", F.struct("time", channel.isNull().alias("unknown"), channel.alias("name")).alias("c"))
               .groupBy("user_id").agg(F.coalesce(F.min("c")["name"], F.lit("unknown")).alias("channel")))
    weeks = user_weeks(feed, messages).join(members, "user_id")
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    active = (weeks.withColumn("cohort_week", cohort)
              .groupBy("cohort_week", "channel", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("n"))
              .agg(F.count(F.lit(1)).alias("retained")))
    ages = F.sequence(F.lit(0), F.floor(F.date_diff("last_day", "cohort_week") / 7).cast("int"))
    grid = with_row(active.where("n = 0"), day_span(feed, messages)).select(
        "cohort_week", "channel", F.explode(ages).alias("n"), F.col("retained").alias("cohort_users"))
    return grid.join(active, ["cohort_week", "channel", "n"], "left").fillna(0, ["retained"]).select(
        "cohort_week", "channel", "n", "cohort_users", "retained", ratio("retained", "cohort_users").alias("share"))


def log_quality(logs: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Per log and day: rows, repeated, rejected and incomplete ones, and clock
    hours without any. ``logs`` maps a name to the rows and the condition that
    valid ones meet. A day without rows has zeros and 24 silent hours."""
    details = ("source", "country", "city", "gender", "age")
    counts = ["row_count", "repeated", "rejected", "incomplete"]
    incomplete = F.lit(False)
    for c in details:
        incomplete = incomplete | F.col(c).isNull()
    span = day_span(*[rows for rows, _ in logs.values()])
    found = None
    for name, (rows, valid) in logs.items():
        copies = rows.repartition(tasks_for(rows), *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
        one = copies.groupBy(event_date().alias("date")).agg(
            F.sum("_n").alias("row_count"), F.sum(F.col("_n") - 1).alias("repeated"),
            F.sum(F.when(~valid, F.col("_n"))).alias("rejected"),
            F.sum(F.when(incomplete, F.col("_n"))).alias("incomplete"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(time))"))).alias("_hours"))
        one = calendar(span).join(one, "date", "left").fillna(0).select(
            F.lit(name).alias("log"), "date", *counts, (24 - F.col("_hours")).cast("int").alias("silent_hours"))
        found = one if found is None else found.unionByName(one)
    return found
