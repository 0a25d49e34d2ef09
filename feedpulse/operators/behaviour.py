"""What people do in the app: visits, first weeks, answers and the life of posts.

Events are first reduced to what happened in each second, so that neither a
user who never stops nor a post that everybody sees brings more rows to a task
than the period has seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import in_period, is_like, is_view, ratio
from feedpulse.operators.calendar import day_span, end_days, fill_days
from feedpulse.operators.common import tasks_for, with_row
from feedpulse.operators.lifecycle import week_of

DAY = 86400


def days(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} DAYS")


def sessions(feed: DataFrame, messages: DataFrame, minutes: int = 30) -> DataFrame:
    """Per visit: (user_id, start, end, feed_at, message_at), the last two being
    the first action in each log. A visit ends when its user does nothing in
    either log for more than ``minutes``."""
    rows = feed.select("user_id", "time", F.lit(True).alias("f")).unionByName(
        messages.select("user_id", "time", F.lit(False).alias("f")))
    tasks = tasks_for(rows)
    acts = rows.repartition(tasks, "user_id", "time").groupBy("user_id", "time").agg(
        F.bool_or("f").alias("feed"), F.bool_or(~F.col("f")).alias("sent")).repartition(tasks, "user_id")
    own = Window.partitionBy("user_id").orderBy("time")
    starts = F.coalesce(F.col("time") > F.lag("time").over(own) + F.expr(f"INTERVAL {int(minutes)} MINUTES"), F.lit(True))
    return (acts.withColumn("starts", starts.cast("int"))
                .withColumn("number", F.sum("starts").over(own.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("user_id", "number").agg(
                    F.min("time").alias("start"), F.max("time").alias("end"),
                    F.min(F.when(F.col("feed"), F.col("time"))).alias("feed_at"),
                    F.min(F.when(F.col("sent"), F.col("time"))).alias("message_at")).drop("number"))


def session_report(feed: DataFrame, messages: DataFrame, minutes: int = 30) -> DataFrame:
    """Per calendar day: users, visits by the logs they touch, and how long they last.

    A visit belongs to the day it starts on. Days without one have zeros and no times.
    """
    before = F.lag("date").over(Window.partitionBy("user_id").orderBy("start"))
    seconds = (F.unix_micros("end") - F.unix_micros("start")) / 1e6
    visits = sessions(feed, messages, minutes).withColumns({"date": F.to_date("start"), "seconds": seconds}) \
        .withColumn("first", F.coalesce(before < F.col("date"), F.lit(True)))
    in_feed, in_mess = F.col("feed_at").isNotNull(), F.col("message_at").isNotNull()
    counted = {"users": F.col("first"), "sessions": F.lit(True), "feed_only": ~in_mess, "messenger_only": ~in_feed,
               "both": in_feed & in_mess, "feed_first": F.col("feed_at") < F.col("message_at")}
    # one row for each day and length, from which means and medians follow
    lengths = visits.groupBy("date", "seconds").agg(*[F.count_if(c).alias(n) for n, c in counted.items()])
    group = Window.partitionBy("date")
    so_far = F.sum("sessions").over(group.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0))
    daily = lengths.withColumn("half", 2 * so_far >= F.sum("sessions").over(group)).groupBy("date").agg(
        *[F.sum(n).alias(n) for n in counted],
        (F.sum(F.col("seconds") * F.col("sessions")) / F.sum("sessions")).alias("mean_seconds"),
        F.min(F.when(F.col("half"), F.col("seconds"))).alias("median_seconds"))
    return fill_days(daily, day_span(feed, messages), list(counted))


def new_user_funnel(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per week of joining, source and step: users who got that far in their
    first 7 days, their share of all who joined, and how many of them were
    back in the week after.

    The steps are joining, a view, a like after it and a message after that.
    Who joined less than 14 days before the latest event is left out.
    """
    names = ("joined", "viewed", "liked", "messaged")
    kinds = [feed.select("user_id", "time", "source", is_view().alias("view"), is_like().alias("like"), F.lit(False).alias("sent")),
             messages.select("user_id", "time", "source", F.lit(False).alias("view"), F.lit(False).alias("like"),
                             F.col("receiver_id").isNotNull().alias("sent"))]
    # a null source comes after any other
    acts = kinds[0].unionByName(kinds[1]).groupBy("user_id", "time").agg(
        F.min("source").alias("source"), *[F.bool_or(k).alias(k) for k in ("view", "like", "sent")])
    own, at = Window.partitionBy("user_id"), F.col("time")
    first = lambda found: F.min(F.when(found & (at < F.col("joined") + days(7)), at))
    users = (acts.withColumn("joined", F.min("time").over(own))
                 .withColumn("viewed", first(F.col("view")).over(own))
                 .withColumn("liked", first(F.col("like") & (at >= F.col("viewed"))).over(own))
                 .groupBy("user_id", "joined", "viewed", "liked").agg(
                     first(F.col("sent") & (at >= F.col("liked"))).alias("messaged"),
                     F.max(F.when(at == F.col("joined"), F.col("source"))).alias("source"),
                     F.bool_or((at >= F.col("joined") + days(7)) & (at < F.col("joined") + days(14))).alias("back")))
    last = end_days(feed).select("time").unionByName(end_days(messages).select("time")).agg(F.max("time").alias("last"))
    reached = [F.struct(F.lit(k).alias("step"), F.lit(n).alias("name"), F.count(n).alias("users"),
                        F.count_if(F.col(n).isNotNull() & F.col("back")).alias("back")) for k, n in enumerate(names, 1)]
    steps = (with_row(users, last).where(F.col("joined") <= F.col("last") - days(14))
             .groupBy(week_of("joined").alias("cohort_week"), F.coalesce("source", F.lit("unknown")).alias("source"))
             .agg(F.count("joined").alias("all"), F.array(*reached).alias("steps")))
    return steps.select("cohort_week", "source", "all", F.inline("steps")).select(
        "cohort_week", "source", "step", "name", "users", (F.col("users") / F.col("all")).alias("share"),
        ratio("back", "users").alias("stayed"))


def message_replies(messages: DataFrame, hours: int = 24) -> DataFrame:
    """Per week of sending: messages, those that the receiver answered within
    ``hours``, and the median time to the first answer.

    An answer is a later message the other way. Messages to oneself or nobody
    don't count, nor do those whose time to be answered is not over yet.
    """
    limit = int(hours) * 3600 * 10**6
    last = end_days(messages).agg(F.unix_micros(F.max("time")).alias("last"))
    sent = (messages.where("receiver_id != user_id")
                    .groupBy("user_id", "receiver_id", F.unix_micros("time").alias("at")).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.least("user_id", "receiver_id").alias("a"), F.greatest("user_id", "receiver_id").alias("b"),
                            (F.col("user_id") < F.col("receiver_id")).alias("from_a"), "at", "rows"))
    later = Window.partitionBy("a", "b").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    following = F.when(F.col("from_a"), F.min(F.when(~F.col("from_a"), F.col("at"))).over(later)) \
        .otherwise(F.min(F.when(F.col("from_a"), F.col("at"))).over(later))
    waited = with_row(sent.withColumn("wait", following - F.col("at")), last).where(F.col("at") <= F.col("last") - limit)
    times = waited.groupBy(week_of(F.timestamp_micros("at")).alias("week"),
                           F.when(F.col("wait") <= limit, F.col("wait") / 1e6).alias("wait")).agg(F.sum("rows").alias("rows"))
    group, answered = Window.partitionBy("week"), F.when(F.col("wait").isNotNull(), F.col("rows"))
    so_far = F.sum(answered).over(group.orderBy(F.asc_nulls_last("wait")).rowsBetween(Window.unboundedPreceding, 0))
    weekly = times.withColumn("half", 2 * so_far >= F.sum(answered).over(group)).groupBy("week").agg(
        F.sum("rows").alias("messages"), F.coalesce(F.sum(answered), F.lit(0)).alias("answered"),
        F.min(F.when(F.col("half"), F.col("wait"))).alias("median_seconds"))
    weeks = weekly.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return weeks.join(weekly, "week", "left").fillna(0, ["messages", "answered"]).select(
        "week", "messages", "answered", ratio("answered", "messages").alias("share"), "median_seconds")


def post_lifetime(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Per topic and days since publication: posts, those seen, views, likes and ctr.

    A post's days are 24 hours from its publication on; only those that the
    feed log covers whole count. Rows from before the publication belong to
    the first day. Posts that nobody saw count, too.
    """
    span = end_days(feed).agg(F.unix_micros(F.min("time")).alias("from"), F.unix_micros(F.max("time")).alias("to"))
    since, day = F.unix_micros("created_at"), DAY * 10**6
    covered = with_row(posts.select("post_id", "topic", since.alias("born")), span).select(
        "post_id", "topic", "born", F.greatest(F.lit(0), F.ceil((F.col("from") - F.col("born")) / day)).cast("int").alias("lo"),
        (F.floor((F.col("to") - F.col("born")) / day) - 1).cast("int").alias("hi")).where("lo <= hi")
    counts = (covered.groupBy("topic", "lo", "hi").agg(F.count(F.lit(1)).alias("posts"))
                     .select("topic", F.explode(F.sequence("lo", "hi")).alias("n"), "posts")
                     .groupBy("topic", "n").agg(F.sum("posts").alias("posts")))
    seconds = feed.groupBy("post_id", F.unix_micros("time").alias("at")).agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    n = F.greatest(F.lit(0), F.floor((F.col("at") - F.col("born")) / day)).cast("int")
    seen = (seconds.join(covered, "post_id").withColumn("n", n).where("n between lo and hi")
                   .groupBy("topic", "n", "post_id").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
                   .groupBy("topic", "n").agg(F.count_if(F.col("views") > 0).alias("seen_posts"),
                                              F.sum("views").alias("views"), F.sum("likes").alias("likes")))
    return counts.join(seen, ["topic", "n"], "left").fillna(0, ["seen_posts", "views", "likes"]).select(
        "topic", "n", "posts", "seen_posts", "views", "likes", ratio("likes", "views").alias("ctr"),
        (F.col("views") / F.col("posts")).alias("views_per_post"))


#: Days that make a user active, days in which they can leave, and the earlier days that risks are learned from.
ACTIVE_DAYS, LEAVE_DAYS, LEARNED_WEEKS = 28, 14, (2, 3, 4)
#: Weight, in users, of what is known about wider groups of users.
PRIOR = 20.0


def churn_risk(feed: DataFrame, messages: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Per user active in the 28 days up to ``day``: last active day, active
    days, the chance that they do nothing in the 14 days after it, and whether
    that came true (null while it is open).

    The chance is how many users with the same days since their last activity
    and as many active days left some weeks earlier, drawn towards the share
    among all with the same last activity where these are few. Nothing after
    ``day`` is used for it. ``day`` is by default 14 days before the last one.
    """
    last = day_span(feed, messages).first()["last_day"] or dt.date(1970, 1, 1)
    day = dt.date.fromisoformat(str(day)) if day is not None else last - dt.timedelta(days=LEAVE_DAYS)
    learned = [day - dt.timedelta(days=7 * w) for w in LEARNED_WEEKS]
    span = min(learned) - dt.timedelta(days=ACTIVE_DAYS - 1), day + dt.timedelta(days=LEAVE_DAYS)
    rows = [in_period(e, *span).select("user_id", F.to_date("time").alias("date")) for e in (feed, messages)]
    users = rows[0].unionByName(rows[1]).distinct().groupBy("user_id").agg(F.collect_set("date").alias("days"))

    def seen_from(users: DataFrame) -> DataFrame:
        """Users at their column ``at``: what was known then, and whether they left."""
        recent = F.filter("days", lambda d: (d <= F.col("at")) & (d > F.date_sub("at", ACTIVE_DAYS)))
        later = F.exists("days", lambda d: (d > F.col("at")) & (d <= F.date_add("at", LEAVE_DAYS)))
        return users.withColumn("recent", recent).where(F.size("recent") > 0).select(
            "user_id", "at", F.array_max("recent").alias("last_active"), F.size("recent").alias("active_days"),
            (~later).alias("left")).withColumn("away", F.datediff("at", "last_active"))

    past = seen_from(users.select("*", F.explode(F.lit(learned)).alias("at")))
    groups = past.groupBy("away", "active_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("gone"))
    # at most a row for each pair of days away and active days
    every, alike = Window.partitionBy(), Window.partitionBy("away")
    total = lambda c, w: F.sum(c).over(w)
    overall = total("gone", every) / total("n", every)
    wider = (total("gone", alike) + PRIOR * overall) / (total("n", alike) + PRIOR)
    risks = groups.select("away", "active_days", ((F.col("gone") + PRIOR * wider) / (F.col("n") + PRIOR)).alias("own"))
    away = groups.select("away", wider.alias("wider")).distinct()
    now = seen_from(users.withColumn("at", F.lit(day)))
    came_true = F.when(F.lit(last >= day + dt.timedelta(days=LEAVE_DAYS)), F.col("left"))
    return (now.join(F.broadcast(risks), ["away", "active_days"], "left").join(F.broadcast(away), "away", "left")
               .select("user_id", "last_active", "active_days", F.coalesce("own", "wider", F.lit(0.5)).alias("risk"),
                       came_true.alias("left")))
