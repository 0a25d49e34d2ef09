"""Reading results: can an experiment be trusted, what did it change, and why did ctr move."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_text, event_date, in_period, is_like, is_view, ratio
from feedpulse.functions.stats import normal_two_sided, welch_aggregates, welch_columns, welch_p
from feedpulse.operators.cube import latest_key
from feedpulse.operators.lifecycle import week_of
from feedpulse.operators.stat_tests import welch_test

SEGMENTS = ("os", "source", "country")


def experiment_days(experiments: DataFrame) -> DataFrame:
    """(experiment_id, control_group, treatment_group, day, inside) for the days
    of every experiment and equally many before it, which are not ``inside``.

    An experiment that ends before it starts has none.
    """
    before = F.date_sub("start_date", F.datediff("end_date", "start_date") + 1)
    return experiments.where("end_date >= start_date").select(
        "experiment_id", "control_group", "treatment_group", "start_date",
        F.explode(F.sequence(before, F.col("end_date"))).alias("day")).select(
        "experiment_id", "control_group", "treatment_group", "day", (F.col("day") >= F.col("start_date")).alias("inside"))


def _arms() -> list[Column]:
    """Whether a user has a feed row of each group during the experiment; a user can be in both."""
    return [F.bool_or(F.col("inside") & F.array_contains("groups", F.col(f"{arm}_group"))).alias(arm)
            for arm in ("control", "treatment")]


def experiment_validity(feed: DataFrame, experiments: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Per experiment and segment ('all', and the values of ``segments`` on the
    user's latest row): arm sizes, users in both arms, a test of the sizes
    against an even split, and both arms' mean ctr before the start with its test.

    Events are reduced to user days before they meet the experiments.
    """
    days = experiment_days(experiments)
    daily = in_period(feed, *days.agg(F.min("day"), F.max("day")).first()).groupBy("user_id", event_date().alias("day")).agg(
        F.collect_set("exp_group").alias("groups"), F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
        *[F.min(latest_key(a)).alias(a) for a in segments])
    early = lambda c: F.sum(F.when(~F.col("inside"), F.col(c)))
    users = (daily.join(days, "day").groupBy("experiment_id", "user_id")
             .agg(*_arms(), ratio(early("likes"), early("views")).alias("ctr"),
                  *[F.min(F.when(F.col("inside"), F.col(a)))["v"].alias(a) for a in segments])
             .where("control or treatment"))
    where = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value"))
                      for d, v in [("all", F.lit("all")), *((a, as_text(a)) for a in segments)]])
    control, treatment = F.col("control"), F.col("treatment")
    sizes = (users.select("*", F.explode(where).alias("s")).groupBy("experiment_id", "s.dimension", "s.value").agg(
        F.count_if(control).alias("users_control"), F.count_if(treatment).alias("users_treatment"),
        F.count_if(control & treatment).alias("users_both"), *welch_aggregates(F.col("ctr"), control, treatment)))
    a, b = F.col("users_control"), F.col("users_treatment")
    return (sizes.select("*", *welch_columns()).select(
        "experiment_id", "dimension", "value", "users_control", "users_treatment", "users_both",
        normal_two_sided(F.abs(a - b) / F.sqrt(a + b)).alias("split_p_value"),
        F.col("mean_control").alias("before_control"), F.col("mean_treatment").alias("before_treatment"),
        welch_p().alias("before_p_value")))


def experiment_scorecard(feed: DataFrame, messages: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment and metric: both arms' means per user and their
    difference with its test, as they are and adjusted for what the same users
    did in equally many days before the start.

    The adjustment takes away the part of a metric that its earlier value
    predicts, by one slope for both arms, so that smaller effects show.
    """
    metrics = ("active_days", "views", "likes", "messages")
    days = experiment_days(experiments)
    span = days.agg(F.min("day"), F.max("day")).first()
    none = F.lit(False)
    rows = [in_period(feed, *span).select("user_id", event_date().alias("day"), "exp_group", is_view().alias("v"),
                                          is_like().alias("l"), none.alias("m")),
            in_period(messages, *span).select("user_id", event_date().alias("day"), F.lit(None).cast("int").alias("exp_group"),
                                              none.alias("v"), none.alias("l"), F.col("receiver_id").isNotNull().alias("m"))]
    daily = rows[0].unionByName(rows[1]).groupBy("user_id", "day").agg(
        F.collect_set("exp_group").alias("groups"), F.lit(1).alias("active_days"),
        *[F.count_if(c).alias(n) for c, n in zip(("v", "l", "m"), metrics[1:])])
    of = lambda when, n: F.coalesce(F.sum(F.when(when, F.col(n))), F.lit(0)).cast("double")
    users = (daily.join(days, "day").groupBy("experiment_id", "user_id").agg(*_arms(), F.array(*[
        F.struct(F.lit(n).alias("metric"), of(F.col("inside"), n).alias("y"), of(~F.col("inside"), n).alias("x"))
        for n in metrics]).alias("metrics")))
    arms = F.array_compact(F.array(F.when(F.col("control"), 0), F.when(F.col("treatment"), 1)))
    values = users.select("experiment_id", F.explode(arms).alias("arm"), "metrics").select(
        "experiment_id", "arm", F.inline("metrics"))
    keys = ["experiment_id", "metric"]
    slopes = values.groupBy(*keys).agg(
        F.coalesce(ratio(F.covar_pop("y", "x"), F.var_pop("x")), F.lit(0.0)).alias("slope"), F.avg("x").alias("mean_x"))
    # rounding leaves equal values equal where the earlier ones explain everything
    adjusted = F.round(F.col("y") - F.col("slope") * (F.col("x") - F.col("mean_x")), 9)
    both = values.join(slopes, keys).select(*keys, "arm", F.explode(F.array(
        F.struct(F.lit("plain").alias("kind"), F.col("y").alias("value")),
        F.struct(F.lit("adjusted").alias("kind"), adjusted.alias("value")))).alias("v")).select(*keys, "arm", "v.*")
    tests = welch_test(both, "value", "arm", 0, 1, [*keys, "kind"])
    pick = lambda kind, c: F.max(F.when(F.col("kind") == kind, c))
    diff = F.col("mean_control") - F.col("mean_treatment")
    found = tests.groupBy(*keys).agg(
        pick("plain", F.col("n_control")).alias("users_control"), pick("plain", F.col("n_treatment")).alias("users_treatment"),
        pick("plain", F.col("mean_control")).alias("mean_control"), pick("plain", F.col("mean_treatment")).alias("mean_treatment"),
        pick("plain", diff).alias("diff"), pick("plain", F.col("p_value")).alias("p_value"),
        pick("adjusted", diff).alias("adjusted_diff"), pick("adjusted", F.col("p_value")).alias("adjusted_p_value"))
    every = days.select("experiment_id").distinct().select("experiment_id", F.explode(F.lit(list(metrics))).alias("metric"))
    return every.join(found, keys, "left").fillna(0, ["users_control", "users_treatment"])


def ctr_change(feed: DataFrame, posts: DataFrame, segments: Sequence[str] = (*SEGMENTS, "exp_group")) -> DataFrame:
    """Why ctr moved from one week to the next: per week, dimension (the
    ``segments`` and the post's topic) and value, views and ctr of both weeks
    and two effects that add up to the change of the overall ctr.

    ``rate_effect`` is what the value's own ctr did to the whole, ``mix_effect``
    what its share of the views did. Weeks without views, or after one without,
    have no rows.
    """
    counts = [F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")]
    seen = feed.groupBy(week_of().alias("week"), "post_id", *segments).agg(*counts) \
        .join(posts.select("post_id", "topic"), "post_id", "left")
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), as_text(d).alias("value")) for d in (*segments, "topic")]))
    weekly = (seen.groupBy("week", *segments, "topic").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
                  .select("week", values.alias("s"), "views", "likes").groupBy("week", "s.dimension", "s.value")
                  .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes")))
    # each row counts for its own week and as the week before of the next
    turns = F.explode(F.array(
        F.struct(F.col("week").alias("week"), F.col("views").alias("v1"), F.col("likes").alias("l1"), F.lit(0).cast("long").alias("v0"), F.lit(0).cast("long").alias("l0")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias("v1"), F.lit(0).cast("long").alias("l1"), F.col("views").alias("v0"), F.col("likes").alias("l0"))))
    sides = ("v1", "l1", "v0", "l0")
    pairs = weekly.select("dimension", "value", turns.alias("t")).groupBy("t.week", "dimension", "value").agg(
        *[F.sum(f"t.{c}").alias(c) for c in sides])
    whole = Window.partitionBy("week", "dimension")  # the values of one dimension
    pairs = pairs.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in sides]) \
        .where("all_v1 > 0 and all_v0 > 0 and (v1 > 0 or v0 > 0)")
    now, before = ratio("l1", "v1"), ratio("l0", "v0")
    c1, c0 = F.coalesce(now, before), F.coalesce(before, now)
    s1, s0 = ratio("v1", "all_v1"), ratio("v0", "all_v0")
    overall = (ratio("all_l1", "all_v1") + ratio("all_l0", "all_v0")) / 2
    return pairs.select("week", "dimension", "value", F.col("v1").alias("views"), now.alias("ctr"),
                        F.col("v0").alias("previous_views"), before.alias("previous_ctr"),
                        ((s1 + s0) / 2 * (c1 - c0)).alias("rate_effect"), ((s1 - s0) * ((c1 + c0) / 2 - overall)).alias("mix_effect"))
