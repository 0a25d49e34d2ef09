"""Experiment units and the metrics tested on them.

The unit of every test is one row per (exp_group, user_id) with views,
likes and ctr over the experiment's days. All steps are aggregates or joins
with per-group totals (one row per group), so they scale with users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import (
    as_text,
    floor_to,
    in_period,
    is_like,
    is_view,
    legacy_bucket,
    ratio,
)
from feedpulse.operators.common import with_row
from feedpulse.operators.cube import latest_value
from feedpulse.operators.resampling import poisson_bootstrap
from feedpulse.operators.stat_tests import both_tests, welch_test


def user_ctr(feed: DataFrame, start=None, end=None, groups: Sequence[int] | None = None,
             extra: Sequence = ()) -> DataFrame:
    """Per (exp_group, user_id) with a feed row in the period and a listed
    group: views, likes and ctr (null at 0 views)."""
    f = in_period(feed, start, end)
    if groups is not None:
        f = f.where(F.col("exp_group").isin(list(groups)))
    return (f.groupBy("exp_group", "user_id")
             .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
                  *extra)
             .withColumn("ctr", ratio("likes", "views")))


def group_totals(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: users, views, likes and the ratio-of-sums ctr."""
    return (units.groupBy(*by, "exp_group")
                 .agg(F.count(F.lit(1)).alias("users"),
                      F.sum("views").cast("bigint").alias("views"),
                      F.sum("likes").cast("bigint").alias("likes"))
                 .withColumn("ctr", ratio("likes", "views")))


def group_summary(units: DataFrame) -> DataFrame:
    """Group sizes and ctr, with users per arm of an even split."""
    return (group_totals(units)
            .withColumn("half", F.floor(F.col("users") / 2).cast("bigint"))
            .select("exp_group", "users", "views", "likes", "ctr", "half"))


def smooth_ctr(units: DataFrame, alpha: float = 5.0, by: Sequence[str] = ()) -> DataFrame:
    """``(likes + alpha g) / (views + alpha)`` with g the ctr of the user's own
    group. Group totals are one row per group, broadcast to the users."""
    g = group_totals(units, by).select(*by, "exp_group", F.col("ctr").alias("_g"))
    a = F.lit(float(alpha))
    return (units.join(F.broadcast(g), [*by, "exp_group"])
                 .withColumn("smoothed_ctr", (F.col("likes") + a * F.col("_g"))
                             / (F.col("views") + a))
                 .drop("_g"))


def linearize(units: DataFrame, control: int, by: Sequence[str] = ()) -> DataFrame:
    """``likes - g views`` with g the control group's ratio-of-sums ctr, the
    same g for every arm."""
    g = (group_totals(units.where(F.col("exp_group") == control), by)
         .select(*by, F.col("ctr").alias("_g")))
    if by:
        joined = units.join(F.broadcast(g), list(by), "left")
    else:
        joined = with_row(units, g)
    return (joined.withColumn("linearized", F.col("likes") - F.col("_g") * F.col("views"))
                  .drop("_g"))


def user_buckets(feed: DataFrame, buckets: int = 50) -> DataFrame:
    """Distinct users with their legacy hash bucket."""
    return (feed.select("user_id").distinct()
                .select("user_id", legacy_bucket("user_id", buckets).alias("bucket")))


def bucket_ctr(units: DataFrame, buckets: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Per (exp_group, bucket) with users: users, views, likes and the
    ratio-of-sums ctr of the bucket's users."""
    return (units.withColumn("bucket", legacy_bucket("user_id", buckets))
                 .groupBy(*by, "exp_group", "bucket")
                 .agg(F.count(F.lit(1)).alias("users"),
                      F.sum("views").cast("bigint").alias("views"),
                      F.sum("likes").cast("bigint").alias("likes"))
                 .withColumn("bucket_ctr", ratio("likes", "views")))


def views_distribution(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(views, users, p)`` over the users of each ``by`` group; p sums to 1."""
    return _distribution(units, "views", by)


def ctr_distribution(units: DataFrame, decimals: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """``(floored ctr, users, p)`` over the users with a ctr of each ``by`` group."""
    with_ctr = units.where(F.col("ctr").isNotNull())
    return _distribution(with_ctr.withColumn("ctr", floor_to("ctr", decimals)), "ctr", by)


def _distribution(units: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    counts = units.groupBy(*by, value).agg(F.count(F.lit(1)).alias("users"))
    total = counts.groupBy(*by).agg(F.sum("users").alias("_n"))
    joined = counts.join(total, list(by)) if by else with_row(counts, total)
    return joined.select(*by, value, "users", (F.col("users") / F.col("_n")).alias("p"))


def histogram(units: DataFrame, value: str, bins: int = 50, by: Sequence[str] = ("exp_group",),
              lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width bins over the pooled range of ``value`` (or the fixed
    range ``lo``..``hi``).

    Bin b holds [lo + (b-1)w, lo + b w); the maximum goes into the last bin
    and a constant column puts everything into bin 1. One row per (by, bin)
    with users.
    """
    by = list(by)
    v = units.where(F.col(value).isNotNull())
    rng = v.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    if lo is not None:
        rng = rng.withColumn("_lo", F.lit(float(lo)))
    if hi is not None:
        rng = rng.withColumn("_hi", F.lit(float(hi)))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((F.col(value) - F.col("_lo")) / w) + 1
    b = (F.when(w == 0, F.lit(1))
          .otherwise(F.greatest(F.lit(1), F.least(raw, F.lit(bins)))).cast("int"))
    binned = with_row(v, rng).withColumn("bin", b)
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("users"),
                                            F.first("_lo").alias("_lo"),
                                            F.first("_hi").alias("_hi"))
    w2 = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counts.select(*by, "bin",
                         (F.col("_lo") + (F.col("bin") - 1) * w2).alias("bin_start"),
                         (F.col("_lo") + F.col("bin") * w2).alias("bin_end"), "users")


def ab_tests(units: DataFrame, control: int, treatment: int, buckets: int = 50,
             alpha: float = 5.0, by: Sequence[str] = ()) -> DataFrame:
    """Five tests of control against treatment side by side: Welch and
    Mann-Whitney on ctr, Welch on smoothed ctr, and Welch and Mann-Whitney on
    bucket ctr. One row per (by, test)."""
    by = list(by)
    cols = ["n_control", "n_treatment", "mean_control", "mean_treatment", "statistic", "df",
            "p_value"]

    arms = units.where(F.col("exp_group").isin(control, treatment))
    welch = (welch_test(smooth_ctr(arms, alpha, by), "smoothed_ctr", "exp_group", control, treatment, by)
             .select(*by, F.lit("smoothed_ttest").alias("test"), *cols[:4], F.col("t").alias("statistic"), "df", "p_value"))
    plain = both_tests(arms, "ctr", "exp_group", control, treatment, by)
    bucketed = both_tests(bucket_ctr(arms, buckets, by), "bucket_ctr", "exp_group", control, treatment, by)
    return (plain.unionByName(welch).unionByName(bucketed.withColumn("test", F.concat(F.lit("bucket_"), "test")))
            .select(*by, "test", *cols))


def experiment_units(feed: DataFrame, experiments: DataFrame,
                     attributes: Sequence[str] = ("os",)) -> DataFrame:
    """Per (experiment_id, exp_group, user_id): views, likes, ctr over the
    experiment's days for its two groups, and the attributes of the user's
    latest row in the period.

    Events are first reduced to one row per group, user and day, and only
    these rows meet the experiments, by group and day. An experiment that
    ends before it starts has no days and so no units.
    """
    arms = experiments.where("end_date >= start_date").select(
        "experiment_id", "start_date", "end_date",
        F.explode(F.array(F.col("control_group"), F.col("treatment_group"))).alias("exp_group"))
    lo, hi = arms.agg(F.min("start_date"), F.max("end_date")).first()
    # the experiments' overall span bounds the scan before any join
    daily = (in_period(feed, lo, hi).groupBy("exp_group", "user_id", F.to_date("time").alias("_day"))
             .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
                  F.max("time").alias("time"), *map(latest_value, attributes)))
    days = arms.select("experiment_id", "exp_group",
                       F.explode(F.sequence("start_date", "end_date")).alias("_day")).distinct()
    return (daily.join(days, ["exp_group", "_day"])
                 .groupBy("experiment_id", "exp_group", "user_id")
                 .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"),
                      *map(latest_value, attributes))
                 .withColumn("ctr", ratio("likes", "views")))


def experiment_summary(feed: DataFrame, experiments: DataFrame,
                       segments: Sequence[str] = ("iOS", "Android")) -> DataFrame:
    """Welch and Mann-Whitney tests of ctr for every experiment and segment
    ('all' and each os of the user's latest row) in one job."""
    units = experiment_units(feed, experiments)
    arms = experiments.select("experiment_id", "control_group", "treatment_group")
    seg_units = (units.select("*", F.explode(F.array(
        F.lit("all"), F.when(F.col("os").isin(list(segments)), F.col("os")))).alias("segment"))
        .where(F.col("segment").isNotNull()))
    u = seg_units.join(arms, "experiment_id")
    # arm 0 = control, 1 = treatment, so one test covers every experiment
    u = u.withColumn("_arm", F.when(F.col("exp_group") == F.col("control_group"), 0)
                     .when(F.col("exp_group") == F.col("treatment_group"), 1))
    return both_tests(u, "ctr", "_arm", 0, 1, ["experiment_id", "segment"], strict=True).drop("df")


def segment_intervals(feed: DataFrame, experiments: DataFrame,
                      dimensions: Sequence[str] = ("os", "source", "country"),
                      replicates: int = 2000, seed: int = 0, level: float = 0.95) -> DataFrame:
    """For every experiment and segment ('all' and each value of the
    dimensions): users and ctr of both arms, their difference and its
    bootstrap interval, null where an arm has no views."""
    units = experiment_units(feed, experiments, dimensions).join(
        experiments.select("experiment_id", "control_group", "treatment_group"), "experiment_id")
    # arm 0 = control, 1 = treatment, so one bootstrap covers every experiment
    arms = F.array(F.when(F.col("exp_group") == F.col("control_group"), 0),
                   F.when(F.col("exp_group") == F.col("treatment_group"), 1))
    segment = [F.struct(F.lit(d).alias("dimension"), v.alias("value"))
               for d, v in [("all", F.lit("all")), *((d, as_text(d)) for d in dimensions)]]
    units = (units.select("experiment_id", "views", "likes", *dimensions,
                          F.explode(F.array_compact(arms)).alias("exp_group"))
             .select("experiment_id", "exp_group", "views", "likes", F.explode(F.array(*segment)).alias("s"))
             .select("experiment_id", "s.*", "exp_group", "views", "likes"))
    by = ["experiment_id", "dimension", "value"]

    def arm(k: int) -> list:
        mine = F.col("exp_group") == k
        name = ("control", "treatment")[k]
        return [F.count_if(mine).alias(f"users_{name}"),
                ratio(F.sum(F.when(mine, F.col("likes"))), F.sum(F.when(mine, F.col("views")))).alias(f"ctr_{name}")]

    tail = (1 - level) / 2
    bounds = poisson_bootstrap(units, 0, 1, replicates, seed, by, parts=2).groupBy(*by).agg(
        F.percentile("diff", [tail, 1 - tail]).alias("_q"))
    diff = F.col("ctr_control") - F.col("ctr_treatment")
    return units.groupBy(*by).agg(*arm(0), *arm(1)).join(bounds, by, "left").select(
        *by, "users_control", "users_treatment", "ctr_control", "ctr_treatment", diff.alias("diff"),
        *[F.when(diff.isNotNull(), F.col("_q")[k]).alias(n) for k, n in enumerate(("lower", "upper"))])
