"""Daily product metrics of the feed and the messenger.

Conventions shared by every operator here:

* a view or a like is a row whose ``action`` is exactly ``view`` or ``like``;
* repeated rows count each time in row counts and once in distinct counts;
* a row counts on the calendar day of its ``time``, however late it arrived;
* a ratio is null when its denominator is 0;
* aggregation happens before any join, so counts are never multiplied by
  the rows of another table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_date, in_period, is_like, is_view, ratio
from feedpulse.operators.calendar import campaign_days, day_span, fill_days
from feedpulse.operators.common import tasks_for, with_row


def daily_feed_kpis(feed: DataFrame, start=None, end=None,
                    by: Sequence[str] = ()) -> DataFrame:
    """Per day (and ``by`` segment): dau, views, likes and ctr."""
    return (in_period(feed, start, end)
                .groupBy(event_date().alias("date"), *by)
                .agg(F.count_distinct("user_id").alias("dau"),
                     F.count_if(is_view()).alias("views"),
                     F.count_if(is_like()).alias("likes"))
                .withColumn("ctr", ratio("likes", "views")))


def daily_message_kpis(messages: DataFrame, start=None, end=None,
                       by: Sequence[str] = ()) -> DataFrame:
    """Per day (and ``by`` segment) with message rows: messages (non-null receiver) and senders."""
    return (in_period(messages, start, end)
                    .groupBy(event_date().alias("date"), *by)
                    .agg(F.count("receiver_id").alias("messages"),
                         F.count_distinct("user_id").alias("senders")))


def _activity(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct ``(date, user_id)`` with flags for feed use and sending."""
    f = in_period(feed, start, end).select(
        event_date().alias("date"), "user_id", F.lit(True).alias("_f"), F.lit(False).alias("_m"))
    m = in_period(messages, start, end).select(
        event_date().alias("date"), "user_id", F.lit(False).alias("_f"), F.lit(True).alias("_m"))
    return (f.unionByName(m).groupBy("date", "user_id")
             .agg(F.bool_or("_f").alias("in_feed"), F.bool_or("_m").alias("in_mess")))


def cross_product_dau(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """Per day with feed rows: users who also sent a message that day."""
    return (_activity(feed, messages, start, end)
            .groupBy("date")
            .agg(F.count_if("in_feed").alias("_feed_users"),
                 F.count_if(F.col("in_feed") & F.col("in_mess")).alias("both_dau"))
            .where(F.col("_feed_users") > 0)
            .select("date", "both_dau"))


def product_overlap(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """Per day: users of the feed only, the messenger only (as senders), both."""
    a = _activity(feed, messages, start, end)
    return (a.groupBy("date")
             .agg(F.count_if(F.col("in_feed") & ~F.col("in_mess")).alias("feed_only"),
                  F.count_if(~F.col("in_feed") & F.col("in_mess")).alias("messenger_only"),
                  F.count_if(F.col("in_feed") & F.col("in_mess")).alias("both"))
             .withColumn("total", F.col("feed_only") + F.col("messenger_only") + F.col("both")))


def dau_by_source(events: DataFrame, start=None, end=None,
                  sources: Sequence[str] = ("ads", "organic")) -> DataFrame:
    """Per day with rows: distinct users per exact ``source`` value, one column
    each, null (not 0) when a source has no user that day.

    Users are de-duplicated per (day, source) before counting, so the only
    shuffle is keyed by user and cannot be skewed by a large source.
    """
    e = in_period(events, start, end).select(
        event_date().alias("date"), "source", "user_id")
    per_user = e.select("date", "user_id", "source").distinct()
    aggs = [F.nullif(F.count_if(F.col("source") == F.lit(s)), F.lit(0)).alias(s)
            for s in sources]
    return per_user.groupBy("date").agg(*aggs)


def daily_active_users(feed: DataFrame, campaigns: DataFrame | None = None,
                       campaign_kind: str = "flashmob", end=None,
                       by: Sequence[str] = ()) -> DataFrame:
    """Calendar-filled daily distinct feed users (of each ``by`` segment), sorted by date, with an
    optional 0/1 column (named after the campaign kind) for days inside a
    campaign of that kind."""
    span = day_span(feed)
    if end is not None:
        span = span.select("first_day", F.lit(str(end)).cast("date").alias("last_day"))
    daily = (in_period(feed, None, end)
                 .groupBy(event_date().alias("date"), *by)
                 .agg(F.count_distinct("user_id").alias("users")))
    out = fill_days(daily, span, ["users"], by)
    if campaigns is not None:
        out = with_campaign_flag(out, campaigns, campaign_kind, span)
    return out.orderBy("date", *by)


def with_campaign_flag(series: DataFrame, campaigns: DataFrame, kind: str, span: DataFrame) -> DataFrame:
    """Adds a 0/1 column, named after the campaign kind, for dates inside a campaign of that kind."""
    # campaigns x the one-row span: every campaign learns the last day
    with_last = with_row(campaigns, span.select("last_day"))
    marks = (campaign_days(with_last, kind, last_day=F.col("last_day"))
             .select("date").distinct().withColumn("_in", F.lit(1)))
    return (series.join(marks, "date", "left")
                  .withColumn(kind, F.coalesce(F.col("_in"), F.lit(0)).cast("int")).drop("_in"))


SERIES_METRICS = ["users", "posts", "views", "likes", "ctr", "messages", "senders"]


def segment_series(feed: DataFrame, messages: DataFrame, segments: Sequence[str] = ("os", "source")) -> DataFrame:
    """(segments..., metric, date, y): daily series of seven metrics for every segment of either log.

    ctr is the unweighted mean over posts with views. Days without rows are 0,
    for ctr null. Each log is first reduced to a row per user or post and day,
    so that no segment, user or post has its events in one task.
    """
    keys = [*segments, "date"]
    events = feed.select(*segments, event_date().alias("date"), "user_id", "post_id", "action")
    users = events.select(*keys, "user_id").distinct().groupBy(*keys).agg(F.count("user_id").alias("users"))
    posts = (events.groupBy(*keys, "post_id")
             .agg(F.count_if(is_view()).alias("v"), F.count_if(is_like()).alias("l"))
             .groupBy(*keys).agg(
                 F.count("post_id").alias("posts"), F.sum("v").alias("views"), F.sum("l").alias("likes"),
                 F.avg(ratio("l", "v")).alias("ctr")))
    sent = (messages.groupBy(*segments, event_date().alias("date"), "user_id").agg(F.count("receiver_id").alias("m"))
            .groupBy(*keys).agg(F.sum("m").alias("messages"), F.count("user_id").alias("senders")))
    found = None
    for part in (users, posts, sent):
        names = [c for c in part.columns if c not in keys]
        long = part.select(*keys, *[F.col(c).cast("double").alias(c) for c in names]).unpivot(keys, names, "metric", "y")
        found = long if found is None else found.unionByName(long)
    # One row per segment holds at most a value for each metric and day of the span.
    values = found.where("date is not null").groupBy(*segments).agg(F.map_from_entries(F.collect_list(
        F.struct(F.concat_ws(" ", "metric", "date"), "y"))).alias("values"))
    metric = F.explode(F.array(*map(F.lit, SERIES_METRICS)))
    filled = with_row(values, day_span(feed, messages)).withColumn("metric", metric).select(
        *segments, "metric", "values", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    y = F.try_element_at("values", F.concat_ws(" ", "metric", "date"))
    return filled.select(*segments, "metric", "date", F.when(F.col("metric") == "ctr", y).otherwise(
        F.coalesce(y, F.lit(0.0))).alias("y"))


def daily_active_posts(feed: DataFrame, end=None, by: Sequence[str] = ()) -> DataFrame:
    """Calendar-filled daily count of distinct posts with any feed action (in each ``by`` segment)."""
    span = day_span(feed)
    if end is not None:
        span = span.select("first_day", F.lit(str(end)).cast("date").alias("last_day"))
    daily = (in_period(feed, None, end)
                 .groupBy(event_date().alias("date"), *by)
                 .agg(F.count_distinct("post_id").alias("posts")))
    return fill_days(daily, span, ["posts"], by)


def daily_action_counts(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Calendar-filled daily views and likes (0 on days without them), of each ``by`` segment."""
    daily = (feed.groupBy(event_date().alias("date"), *by)
                 .agg(F.count_if(is_view()).alias("views"),
                      F.count_if(is_like()).alias("likes")))
    return fill_days(daily, day_span(feed), ["views", "likes"], by)


def daily_mean_post_ctr(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Calendar-filled unweighted mean of per-post CTR per day (and ``by`` segment).

    Posts are reduced per (day, post) with map-side combining, so even a post
    that takes a tenth of all rows costs one row per task and day.
    """
    per_post = (feed.groupBy(event_date().alias("date"), *by, "post_id")
                    .agg(F.count_if(is_view()).alias("views"),
                         F.count_if(is_like()).alias("likes"))
                    .withColumn("post_ctr", ratio("likes", "views")))
    daily = per_post.groupBy("date", *by).agg(F.avg("post_ctr").alias("mean_ctr"),
                                              F.count("post_ctr").alias("posts_used"))
    return fill_days(daily, day_span(feed), ["posts_used"], by)


def user_day_feed(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Views and likes per user and day with any feed row."""
    return (in_period(feed, start, end)
                .groupBy(event_date().alias("event_date"), "user_id")
                .agg(F.count_if(is_view()).alias("views"),
                     F.count_if(is_like()).alias("likes")))


def user_day_messages(messages: DataFrame, start=None, end=None) -> DataFrame:
    """Per user and day, for senders and receivers alike: messages_sent,
    users_sent (distinct receivers), messages_received, users_received
    (distinct senders). Missing sides are 0; a self-message counts twice.

    Rows are first reduced to one per day, sender and receiver, so distinct
    counterparts become plain counts and nobody brings more rows to a task
    than they have counterparts. Each pair then counts for both its ends.
    """
    rows = in_period(messages, start, end).select(event_date().alias("event_date"), "user_id", "receiver_id")
    tasks, pair = tasks_for(rows), ["event_date", "user_id", "receiver_id"]
    pairs = rows.repartition(tasks, *pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("_rows"))
    measures = ["messages_sent", "users_sent", "messages_received", "users_received"]
    known, none = F.col("receiver_id").isNotNull(), F.lit(0).cast("bigint")

    def side(user: str, counts: list) -> Column:
        return F.struct(F.col(user).alias("user_id"), *[c.alias(m) for c, m in zip(counts, measures)])

    count, one = F.when(known, F.col("_rows")).otherwise(none), known.cast("bigint")
    sender, receiver = side("user_id", [count, one, none, none]), side("receiver_id", [none, none, count, one])
    # a message without a receiver has its sender's side only
    ends = pairs.select("event_date", F.explode(F.when(known, F.array(sender, receiver)).otherwise(F.array(sender))).alias("_end"))
    return (ends.select("event_date", "_end.*").repartition(tasks, "event_date", "user_id")
                .groupBy("event_date", "user_id")
                .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))


def user_day_messages_compat(messages: DataFrame, start=None, end=None) -> DataFrame:
    """The legacy per-user message measures: sent side grouped by the sender
    and its attributes, received side by receiver, inner-joined, so only
    users who both sent and received that day appear."""
    m = in_period(messages, start, end).withColumn("event_date", event_date())
    sent = m.groupBy("event_date", "user_id", "os", "gender", "age").agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"))
    received = (m.where(F.col("receiver_id").isNotNull())
                 .groupBy("event_date", F.col("receiver_id").alias("user_id"))
                 .agg(F.count(F.lit(1)).alias("messages_received"),
                      F.count_distinct("user_id").alias("users_received")))
    return (sent.join(received, ["event_date", "user_id"], "inner")
                .select("event_date", "user_id", "os", "gender", "age", "messages_sent",
                        "users_sent", "messages_received", "users_received"))


def top_posts(feed: DataFrame, posts: DataFrame, start=None, end=None, k: int = 10) -> DataFrame:
    """The k most viewed posts (ties by post id) with likes, ctr and topic.

    Per-post counts are combined map-side, so even the pinned post costs one
    row per task; ``orderBy().limit(k)`` plans as a top-k per task without a
    full sort. The posts table is only probed for the k winners through a
    broadcast semi-join, never shuffled.
    """
    per_post = (in_period(feed, start, end)
                    .groupBy("post_id")
                    .agg(F.count_if(is_view()).alias("views"),
                         F.count_if(is_like()).alias("likes")))
    top = per_post.orderBy(F.desc("views"), F.asc("post_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("views"), F.asc("post_id"))).cast("int"))
    topics = (posts.select("post_id", "topic")
                   .join(F.broadcast(top.select("post_id")), "post_id", "left_semi"))
    return (ranked.join(topics, "post_id", "left")
                  .select("rank", "post_id", "views", "likes",
                          ratio("likes", "views").alias("ctr"), "topic"))


def campaign_top_posts(feed: DataFrame, posts: DataFrame, campaigns: DataFrame,
                       kind: str = "flashmob", k: int = 3) -> DataFrame:
    """The k most liked posts made for the campaign of ``kind``, counting
    feed actions on the campaign's days only; ties by post id.

    The campaign's first and last day (one small aggregate of the campaign
    table) bound the feed scan; actions are counted per (post, day) before
    meeting the campaign's posts, so no post's rows are ever shuffled raw.
    """
    camp = campaigns.where(F.col("kind") == F.lit(kind))
    lo, hi = camp.agg(F.min("start_date"), F.max("end_date")).first()
    days = campaign_days(camp, None).select(F.col("date").alias("_day")).distinct()
    made = posts.join(camp.select("campaign_id"), "campaign_id").select("post_id", "author_id")
    per_day = (in_period(feed, lo, hi)
                   .groupBy("post_id", event_date().alias("_day"))
                   .agg(F.count_if(is_like()).alias("likes"),
                        F.count_if(is_view()).alias("views")))
    actions = (per_day.join(F.broadcast(days), "_day")
                      .join(made.select("post_id"), "post_id")
                      .groupBy("post_id")
                      .agg(F.sum("likes").cast("bigint").alias("likes"),
                           F.sum("views").cast("bigint").alias("views")))
    scored = (made.join(actions, "post_id", "left")
                  .fillna(0, subset=["likes", "views"]))
    top = scored.orderBy(F.desc("likes"), F.asc("post_id")).limit(k)
    return (top.withColumn("rank", F.row_number().over(
                Window.orderBy(F.desc("likes"), F.asc("post_id"))).cast("int"))
               .select("rank", "post_id", "author_id", "likes", "views"))


def segment_daily_kpis(feed: DataFrame, segments: Sequence[str] = ("os", "source", "country"),
                       start=None, end=None) -> DataFrame:
    """Daily KPIs for every combination of segment values as stored."""
    return daily_feed_kpis(feed, start, end, by=list(segments))
