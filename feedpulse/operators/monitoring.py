"""Metric monitoring: per-second window metrics and sigma alerts.

The alert rule: within a window, each metric has one value per second; the
mean and sample deviation of one window define a band of mean +/- alpha
deviations, and the mean of the other window is tested strictly against
it. By default the band comes from the current window and the mean of the
same window a day earlier is tested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import in_time_range, is_like, is_view, ratio, round_half_even

METRICS = ["dau_feed", "dau_mess", "views", "likes", "ctr", "send_mess"]
COUNT_METRICS = ["dau_feed", "dau_mess", "views", "likes", "send_mess"]


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp")


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def window_bounds(as_of, width: str = "15 minutes", offset: str = "1 day"):
    """Inclusive ``(lo, hi)`` bounds of the current and the previous window."""
    t = _ts(as_of)
    cur = (t - _interval(width), t)
    prev = (t - _interval(offset) - _interval(width), t - _interval(offset))
    return cur, prev


def window_metrics(feed: DataFrame, messages: DataFrame, as_of, width: str = "15 minutes",
                   offset: str = "1 day", by: Sequence[str] = ("os",)) -> DataFrame:
    """Per (period, second, ``by``) in the current window [T - width, T] and
    the previous one shifted by ``offset`` (both inclusive): dau_feed,
    dau_mess, views, likes, ctr and send_mess.

    Both tables are reduced per (period, second, segment, user) and then
    unioned: one aggregate, no join of raw rows, so no count is multiplied by
    the other table's rows. Bounds are literals, pushed to the scan.
    """
    by = list(by)
    (clo, chi), (plo, phi) = window_bounds(as_of, width, offset)
    t = F.col("time")
    in_cur = t.between(clo, chi)
    in_prev = t.between(plo, phi)
    period = F.when(in_cur, "current").when(in_prev, "previous")
    keys = [period.alias("period"), "time", *by, "user_id"]

    def rows(df: DataFrame) -> DataFrame:
        return df.where(in_time_range(df, clo, chi) | in_time_range(df, plo, phi))

    f = (rows(feed)
             .groupBy(*keys)
             .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
                  F.lit(0).cast("bigint").alias("send_mess"),
                  F.lit(True).alias("_f"), F.lit(False).alias("_m")))
    m = (rows(messages)
                 .groupBy(*keys)
                 .agg(F.lit(0).cast("bigint").alias("views"),
                      F.lit(0).cast("bigint").alias("likes"),
                      F.count("receiver_id").alias("send_mess"),
                      F.lit(False).alias("_f"), F.lit(True).alias("_m")))
    per_user = f.unionByName(m)
    return (per_user.groupBy("period", "time", *by)
                    .agg(F.count_if("_f").alias("dau_feed"), F.count_if("_m").alias("dau_mess"),
                         F.sum("views").cast("bigint").alias("views"),
                         F.sum("likes").cast("bigint").alias("likes"),
                         F.sum("send_mess").cast("bigint").alias("send_mess"))
                    .withColumn("ctr", ratio("likes", "views"))
                    .select("period", "time", *by, *METRICS))


def _long(wm: DataFrame, by: Sequence[str]) -> DataFrame:
    wide = wm.select("period", "time", *by, *[F.col(m).cast("double").alias(m) for m in METRICS])
    return wide.unpivot(["period", "time", *by], METRICS, "metric", "value")


def window_stats(wm: DataFrame, by: Sequence[str] = ("os",)) -> DataFrame:
    """Per (``by``, metric): mean, sample deviation and count of non-null
    per-second values in each window."""
    by = list(by)
    v = F.col("value")
    cur = F.when(F.col("period") == "current", v)
    prev = F.when(F.col("period") == "previous", v)
    return (_long(wm, by).groupBy(*by, "metric")
            .agg(F.avg(cur).alias("current_mean"), F.stddev_samp(cur).alias("current_sd"),
                 F.count(cur).alias("_n_current"),
                 F.avg(prev).alias("previous_mean"), F.stddev_samp(prev).alias("previous_sd"),
                 F.count(prev).alias("_n_previous")))


def sigma_flags(alpha: float = 1.0, baseline: str = "current") -> tuple[Column, Column]:
    """Columns over window stats: whether the rule can be tested (at least
    two band values, one tested value and a deviation) and whether the
    tested mean lies strictly outside mean +/- alpha deviations."""
    a = F.lit(float(alpha))
    if baseline == "current":
        m, s, x = F.col("current_mean"), F.col("current_sd"), F.col("previous_mean")
        enough = (F.col("_n_current") >= 2) & (F.col("_n_previous") >= 1)
    else:
        m, s, x = F.col("previous_mean"), F.col("previous_sd"), F.col("current_mean")
        enough = (F.col("_n_previous") >= 2) & (F.col("_n_current") >= 1)
    return enough & s.isNotNull(), (x < m - a * s) | (x > m + a * s)


def sigma_rule(stats: DataFrame, alpha: float = 1.0, baseline: str = "current") -> DataFrame:
    """Keep the rows that breach the band.

    ``baseline='current'``: the band comes from the current window and the
    previous mean is tested; at least two current values and one previous
    value are required. ``baseline='previous'`` swaps the roles.
    """
    testable, breach = sigma_flags(alpha, baseline)
    return stats.where(testable & breach)


def window_totals(wm: DataFrame, by: Sequence[str] = ("os",), places: int = 3) -> DataFrame:
    """Per (``by``, metric): the shown values of each window, sums of the
    per-second counts or likes/views for ctr, rounded half to even."""
    by = list(by)
    aggs = []
    for p in ("current", "previous"):
        for c in COUNT_METRICS:
            aggs.append(F.sum(F.when(F.col("period") == p, F.col(c))).alias(f"{p}_{c}"))
    tot = wm.groupBy(*by).agg(*aggs)
    items = []
    for metric in METRICS:
        vals = []
        for p in ("current", "previous"):
            if metric == "ctr":
                val = ratio(f"{p}_likes", f"{p}_views")
            else:
                val = F.coalesce(F.col(f"{p}_{metric}"), F.lit(0)).cast("double")
            vals.append(round_half_even(val, places).alias(f"{p}_value"))
        items.append(F.struct(F.lit(metric).alias("metric"), *vals))
    # one pass over the totals: each row expands into its six metrics
    return tot.select(*by, F.explode(F.array(*items)).alias("_m")).select(*by, "_m.*")


def metric_alerts(wm: DataFrame, alpha: float = 1.0, by: Sequence[str] = ("os",),
                  segments: Sequence[str] | None = ("iOS", "Android")) -> DataFrame:
    """Alert rows per (``by``, metric) with the tested means, both shown
    values (3 places) and the message text."""
    by = list(by)
    stats = window_stats(wm, by)
    if segments is not None:
        stats = stats.where(F.col(by[-1]).isin(list(segments)))
    alerts = sigma_rule(stats, alpha, "current")
    totals = window_totals(wm, by)
    joined = alerts.join(totals, [*by, "metric"], "left")
    seg = F.concat_ws("/", *[F.coalesce(F.col(b).cast("string"), F.lit("null")) for b in by])

    def shown(c: str) -> Column:
        return F.coalesce(F.format_string("%.3f", round_half_even(F.col(c), 3)), F.lit("n/a"))

    text = F.format_string(
        "Alert: %s on %s is %s now against %s a day earlier; the earlier mean %s lies"
        " outside the current mean %s +/- %s sample deviations of %s",
        F.col("metric"), seg, shown("current_value"), shown("previous_value"),
        shown("previous_mean"), shown("current_mean"), F.lit(str(float(alpha))),
        shown("current_sd"))
    return joined.select(*by, "metric", "current_mean", "current_sd", "previous_mean",
                         "current_value", "previous_value", text.alias("text"))


def alerts_previous_baseline(wm: DataFrame, alpha: float = 1.0, by: Sequence[str] = ("os",),
                             segments: Sequence[str] | None = ("iOS", "Android")) -> DataFrame:
    """Band from the previous window, current mean tested against it."""
    by = list(by)
    stats = window_stats(wm, by)
    if segments is not None:
        stats = stats.where(F.col(by[-1]).isin(list(segments)))
    return (sigma_rule(stats, alpha, "previous")
            .select(*by, "metric", "previous_mean", "previous_sd", "current_mean"))


def segment_alerts(wm: DataFrame, alpha: float = 1.0,
                   by: Sequence[str] = ("country", "os")) -> DataFrame:
    """The alert rule for every segment at once, values as stored."""
    by = list(by)
    return (sigma_rule(window_stats(wm, by), alpha, "current")
            .select(*by, "metric", "current_mean", "current_sd", "previous_mean"))


def intraday_comparison(feed: DataFrame, messages: DataFrame, as_of,
                        offsets: Sequence[tuple[str, int]] = (("today", 0), ("day_before", 1),
                                                              ("week_before", 7))) -> DataFrame:
    """Activity from the start of ``as_of``'s day to ``as_of`` (inclusive),
    and the same span shifted back by each offset in days."""
    t = _ts(as_of)
    spans = []
    for name, days in offsets:
        hi = t - _interval(f"{days} days")
        lo = F.date_trunc("day", hi)
        spans.append((name, lo, hi))
    period = None
    for name, lo, hi in spans:
        c = F.col("time").between(lo, hi)
        period = F.when(c, name) if period is None else period.when(c, name)

    def rows(df: DataFrame) -> DataFrame:
        cond = None
        for _, lo, hi in spans:
            c = in_time_range(df, lo, hi)
            cond = c if cond is None else cond | c
        return df.where(cond)

    f = (rows(feed).groupBy(period.alias("period"))
             .agg(F.count_distinct("user_id").alias("feed_users"),
                  F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")))
    m = (rows(messages).groupBy(period.alias("period"))
                 .agg(F.count_distinct("user_id").alias("senders"),
                      F.count("receiver_id").alias("messages")))
    names = feed.sparkSession.createDataFrame([(n,) for n, _ in offsets], "period string")
    counts = ["feed_users", "views", "likes", "senders", "messages"]
    return (names.join(f, "period", "left").join(m, "period", "left")
                 .fillna(0, subset=counts)
                 .select("period", "feed_users", "views", "likes",
                         ratio("likes", "views").alias("ctr"), "senders", "messages"))


# ------------------------------------------------ fixed windows ------------

def window_start(time: str | Column = "time", minutes: int = 15) -> Column:
    """Start of the half-open window of ``minutes`` aligned to the hour."""
    t = F.col(time) if isinstance(time, str) else time
    secs = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / secs) * secs)


def second_activity(feed: DataFrame, messages: DataFrame, by: Sequence[str] = ("os",)
                    ) -> DataFrame:
    """One activity row per event of either table: (time, ``by``, user_id,
    views, likes, sends with a receiver, in_feed, in_mess).

    Rows are not combined here: ``merge_activity`` does that once over both
    tables, so the per-user grouping costs a single shuffle, with partial
    sums taken map-side."""
    by = list(by)
    zero = F.lit(0).cast("bigint")
    f = feed.select("time", *by, "user_id",
                    is_view().cast("bigint").alias("views"), is_like().cast("bigint").alias("likes"),
                    zero.alias("sends"), F.lit(True).alias("in_feed"),
                    F.lit(False).alias("in_mess"))
    m = messages.select("time", *by, "user_id", zero.alias("views"), zero.alias("likes"),
                        F.col("receiver_id").isNotNull().cast("bigint").alias("sends"),
                        F.lit(False).alias("in_feed"), F.lit(True).alias("in_mess"))
    return f.unionByName(m)


def merge_activity(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine activity rows of the same keys (for example from several
    micro-batches) by summing counts and or-ing flags."""
    return activity.groupBy(*keys).agg(
        F.sum("views").cast("bigint").alias("views"), F.sum("likes").cast("bigint").alias("likes"),
        F.sum("sends").cast("bigint").alias("sends"),
        F.bool_or("in_feed").alias("in_feed"), F.bool_or("in_mess").alias("in_mess"))


def second_metrics(activity: DataFrame, by: Sequence[str] = ("os",)) -> DataFrame:
    """Per (time, ``by``): the six alert metrics from per-user activity."""
    by = list(by)
    per_user = merge_activity(activity, ["time", *by, "user_id"])
    return (per_user.groupBy("time", *by)
                    .agg(F.count_if("in_feed").alias("dau_feed"),
                         F.count_if("in_mess").alias("dau_mess"),
                         F.sum("views").cast("bigint").alias("views"),
                         F.sum("likes").cast("bigint").alias("likes"),
                         F.sum("sends").cast("bigint").alias("send_mess"))
                    .withColumn("ctr", ratio("likes", "views"))
                    .select("time", *by, *METRICS))


def _fixed_windows(seconds: DataFrame, minutes: int, offset_days: int, by: list[str],
                   segments: Sequence[str] | None) -> DataFrame:
    """Per-second rows tagged with their fixed window: once as the current
    window and once, shifted by ``offset_days``, as the previous window of
    the window that many days later."""
    if segments is not None:
        seconds = seconds.where(F.col(by[-1]).isin(list(segments)))
    w = window_start("time", minutes)
    shift = F.expr(f"INTERVAL {offset_days} DAYS")
    # both tags come from one pass over the seconds, so they are computed once
    tags = F.explode(F.array(
        F.struct(w.alias("window_start"), F.lit("current").alias("period")),
        F.struct((w + shift).alias("window_start"), F.lit("previous").alias("period"))))
    return (seconds.select("*", tags.alias("_tag"))
                   .select(*seconds.columns, "_tag.window_start", "_tag.period"))


def window_alerts(seconds: DataFrame, alpha: float = 1.0, minutes: int = 15,
                  offset_days: int = 1, by: Sequence[str] = ("os",),
                  segments: Sequence[str] | None = ("iOS", "Android")) -> DataFrame:
    """The sigma rule for every fixed window W at once: the per-second
    values of W form the band and the mean of the window ``offset_days``
    earlier is tested. One row per alerting (window_start, ``by``, metric)
    with both means, the deviation and the shown values."""
    by = list(by)
    both = _fixed_windows(seconds, minutes, offset_days, by, segments)
    keys = ["window_start", *by]
    stats = window_stats(both.drop("time").withColumn("time", F.lit(0)), keys)
    alerts = sigma_rule(stats, alpha, "current")
    totals = window_totals(both, keys)
    return (alerts.join(totals, [*keys, "metric"], "left")
                  .select(*keys, "metric", "current_mean", "current_sd", "previous_mean",
                          "current_value", "previous_value"))


def alert_digest(seconds: DataFrame, alpha: float = 1.0, minutes: int = 15,
                 offset_days: int = 1, by: Sequence[str] = ("os",),
                 segments: Sequence[str] | None = ("iOS", "Android")) -> DataFrame:
    """Per day, ``by`` and metric: the fixed windows where the rule could be
    tested, how many of them alerted and that share. Lets alpha be tuned
    against how often it would have fired over the whole history.

    Windows are keyed by the day they start on; only windows with data of
    their own are counted (a window seen only as an earlier day's shift
    has no band)."""
    by = list(by)
    both = _fixed_windows(seconds, minutes, offset_days, by, segments)
    keys = ["window_start", *by]
    stats = window_stats(both.drop("time").withColumn("time", F.lit(0)), keys)
    testable, breach = sigma_flags(alpha, "current")
    return (stats.where(F.col("_n_current") > 0)
                 .groupBy(F.to_date("window_start").alias("date"), *by, "metric")
                 .agg(F.count_if(testable).alias("windows"),
                      F.count_if(testable & breach).alias("alerts"))
                 .withColumn("alert_share", ratio("alerts", "windows"))
                 .select("date", *by, "metric", "windows", "alerts", "alert_share"))


def window_activity_metrics(activity: DataFrame, minutes: int = 15) -> DataFrame:
    """Per (window_start, os) of fixed windows: feed users, senders, views,
    likes, ctr and messages, from per-user activity rows keyed by window."""
    per_user = merge_activity(activity, ["window_start", "os", "user_id"])
    return (per_user.groupBy("window_start", "os")
                    .agg(F.count_if("in_feed").alias("feed_users"),
                         F.count_if("in_mess").alias("mess_users"),
                         F.sum("views").cast("bigint").alias("views"),
                         F.sum("likes").cast("bigint").alias("likes"),
                         F.sum("sends").cast("bigint").alias("messages"))
                    .withColumn("ctr", ratio("likes", "views"))
                    .select("window_start", "os", "feed_users", "mess_users", "views", "likes",
                            "ctr", "messages"))
