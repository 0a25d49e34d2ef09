"""Experiment jobs: units, group checks, tests, resampling and power.

Standard periods: the A/A week 2024-03-22 to 2024-03-28 (groups 2 and 3
untreated) and the A/B week 2024-03-29 to 2024-04-04 (control 1, treatment
2; also control 0 against treatment 3).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_text, in_period, is_like, is_view, ratio
from feedpulse.operators import experiments as ops
from feedpulse.operators import power
from feedpulse.operators import resampling as rs
from feedpulse.operators.cube import latest_value
from feedpulse.operators.stat_tests import mann_whitney, welch_test
from feedpulse.session import scratch_dir
from feedpulse.sources.sinks import save_table
from feedpulse.sources.tables import load_tables

AA_START, AA_END = "2024-03-22", "2024-03-28"
AB_START, AB_END = "2024-03-29", "2024-04-04"
CONTROL, TREATMENT = 1, 2
AA_GROUPS = (2, 3)
LINEARIZED_PAIRS = ((0, 3), (1, 2))
SEED = 20240329


def _units(spark, folder, start, end, groups=None) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.user_ctr(t.feed, start, end, groups)


def user_ctr(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
             groups=(CONTROL, TREATMENT)) -> DataFrame:
    """Per group and user: views, likes and CTR, the input of every test."""
    return _units(spark, folder, start, end, groups).select(
        "exp_group", "user_id", "views", "likes", "ctr")


_VIEWS = "count(*) FILTER (WHERE action = 'view')"
_LIKES = "count(*) FILTER (WHERE action = 'like')"


def _units_sql(start: str, end: str, groups=None) -> str:
    where = f"CAST(time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"
    if groups is not None:
        where += f" AND exp_group IN ({', '.join(str(g) for g in groups)})"
    return f"""
u AS (SELECT exp_group, user_id, {_VIEWS} AS views, {_LIKES} AS likes,
             CAST({_LIKES} AS DOUBLE) / nullif({_VIEWS}, 0) AS ctr
      FROM feed_actions WHERE {where} GROUP BY 1, 2)
"""


USER_CTR_SQL = f"WITH {_units_sql(AB_START, AB_END, (CONTROL, TREATMENT))} SELECT * FROM u"


def group_summary(spark: SparkSession, folder: str, start=AA_START, end=AA_END) -> DataFrame:
    """Per group: users, views, likes, ratio-of-sums CTR and half the users."""
    return ops.group_summary(_units(spark, folder, start, end))


GROUP_SUMMARY_SQL = f"""
WITH {_units_sql(AA_START, AA_END)}
SELECT exp_group, count(*) AS users, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS ctr, count(*) // 2 AS half
FROM u GROUP BY 1
"""


def welch_ctr_test(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                   control=CONTROL, treatment=TREATMENT) -> DataFrame:
    """Welch t-test of per-user CTR, control minus treatment."""
    units = _units(spark, folder, start, end, (control, treatment))
    return welch_test(units, "ctr", "exp_group", control, treatment)


def mann_whitney_ctr_test(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                          control=CONTROL, treatment=TREATMENT) -> DataFrame:
    """Mann-Whitney rank test of per-user CTR."""
    units = _units(spark, folder, start, end, (control, treatment))
    return mann_whitney(units, "ctr", "exp_group", control, treatment)


def smoothed_ctr(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                 groups=(CONTROL, TREATMENT), alpha: float = 5.0) -> DataFrame:
    """Per user: CTR smoothed toward the user's own group CTR."""
    return ops.smooth_ctr(_units(spark, folder, start, end, groups), alpha).select(
        "exp_group", "user_id", "views", "likes", "smoothed_ctr")


SMOOTHED_CTR_SQL = f"""
WITH {_units_sql(AB_START, AB_END, (CONTROL, TREATMENT))},
g AS (SELECT exp_group, CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS g FROM u GROUP BY 1)
SELECT exp_group, user_id, views, likes, (likes + 5.0 * g) / (views + 5.0) AS smoothed_ctr
FROM u JOIN g USING (exp_group)
"""


def smoothed_ctr_test(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                      control=CONTROL, treatment=TREATMENT, alpha: float = 5.0) -> DataFrame:
    """Welch t-test on smoothed CTR."""
    units = ops.smooth_ctr(_units(spark, folder, start, end, (control, treatment)), alpha)
    return welch_test(units, "smoothed_ctr", "exp_group", control, treatment)


def linearized_likes(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                     pairs=LINEARIZED_PAIRS) -> DataFrame:
    """Per user of each pair: likes minus the control CTR times views."""
    t = load_tables(spark, folder)
    parts = []
    for control, treatment in pairs:
        units = ops.user_ctr(t.feed, start, end, (control, treatment))
        parts.append(ops.linearize(units, control).select(
            "exp_group", "user_id", "views", "likes", "linearized"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LINEARIZED_LIKES_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (WITH {_units_sql(AB_START, AB_END, (c, t))},
g AS (SELECT CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS g FROM u WHERE exp_group = {c})
SELECT exp_group, user_id, views, likes, likes - g * views AS linearized FROM u, g)
""" for c, t in LINEARIZED_PAIRS)


def linearized_experiment_test(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                               pairs=LINEARIZED_PAIRS) -> DataFrame:
    """Welch tests on raw CTR and on linearized likes for each pair."""
    t = load_tables(spark, folder)
    parts = []
    for control, treatment in pairs:
        units = ops.linearize(ops.user_ctr(t.feed, start, end, (control, treatment)), control)
        for metric, col in (("ctr", "ctr"), ("linearized_likes", "linearized")):
            parts.append(welch_test(units, col, "exp_group", control, treatment).select(
                F.lit(control).alias("control_group"), F.lit(treatment).alias("treatment_group"),
                F.lit(metric).alias("metric"), "n_control", "n_treatment", "mean_control",
                "mean_treatment", "t", "df", "p_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def poisson_bootstrap_ctr(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                          control=CONTROL, treatment=TREATMENT, replicates: int = 2000,
                          seed: int = SEED) -> DataFrame:
    """Per replicate: weighted group CTR of both arms and their difference."""
    units = _units(spark, folder, start, end, (control, treatment))
    return rs.poisson_bootstrap(units, control, treatment, replicates, seed)


def bootstrap_ctr_interval(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                           control=CONTROL, treatment=TREATMENT, replicates: int = 2000,
                           seed: int = SEED) -> DataFrame:
    """Percentile interval of the control minus treatment CTR difference."""
    units = _units(spark, folder, start, end, (control, treatment))
    boot = rs.poisson_bootstrap(units, control, treatment, replicates, seed)
    return rs.bootstrap_interval(boot, units, control, treatment)


def user_buckets(spark: SparkSession, folder: str, buckets: int = 50) -> DataFrame:
    """Every feed user with the legacy hash bucket."""
    t = load_tables(spark, folder)
    return ops.user_buckets(t.feed, buckets)


def bucket_ctr(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
               groups=(CONTROL, TREATMENT), buckets: int = 50) -> DataFrame:
    """Per group and hash bucket: users, views, likes and bucket CTR."""
    return ops.bucket_ctr(_units(spark, folder, start, end, groups), buckets).select(
        "exp_group", "bucket", "users", "views", "likes", "bucket_ctr")


def bucket_tests(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                 control=CONTROL, treatment=TREATMENT, buckets: int = 50) -> DataFrame:
    """Welch and Mann-Whitney tests of bucket CTR."""
    b = ops.bucket_ctr(_units(spark, folder, start, end, (control, treatment)), buckets)
    w = welch_test(b, "bucket_ctr", "exp_group", control, treatment).select(
        F.lit("ttest").alias("test"), "n_control", "n_treatment",
        F.col("t").alias("statistic"), "p_value")
    m = mann_whitney(b, "bucket_ctr", "exp_group", control, treatment).select(
        F.lit("mannwhitney").alias("test"), "n_control", "n_treatment",
        F.col("u1").alias("statistic"), "p_value")
    return w.unionByName(m)


def views_distribution(spark: SparkSession, folder: str, start=AA_START, end=AA_END
                       ) -> DataFrame:
    """Users and probability per views count over a week."""
    return ops.views_distribution(_units(spark, folder, start, end))


VIEWS_DISTRIBUTION_SQL = f"""
WITH {_units_sql(AA_START, AA_END)}
SELECT views, count(*) AS users, count(*) / (SELECT count(*) FROM u) AS p FROM u GROUP BY 1
"""


def ctr_distribution(spark: SparkSession, folder: str, start=AA_START, end=AA_END,
                     decimals: int = 2) -> DataFrame:
    """Users and probability per two-decimal floored CTR over a week."""
    return ops.ctr_distribution(_units(spark, folder, start, end), decimals)


CTR_DISTRIBUTION_SQL = f"""
WITH {_units_sql(AA_START, AA_END)},
c AS (SELECT floor(ctr * 100) / 100 AS ctr FROM u WHERE ctr IS NOT NULL)
SELECT ctr, count(*) AS users, count(*) / (SELECT count(*) FROM c) AS p FROM c GROUP BY 1
"""


def metric_histogram(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                     groups=(CONTROL, TREATMENT), bins: int = 50) -> DataFrame:
    """Equal-width histogram of per-user CTR for each group."""
    return ops.histogram(_units(spark, folder, start, end, groups), "ctr", bins)


METRIC_HISTOGRAM_SQL = f"""
WITH {_units_sql(AB_START, AB_END, (CONTROL, TREATMENT))},
v AS (SELECT * FROM u WHERE ctr IS NOT NULL),
r AS (SELECT min(ctr) AS lo, max(ctr) AS hi, (max(ctr) - min(ctr)) / 50.0 AS w FROM v),
b AS (SELECT exp_group,
             CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((ctr - lo) / w) + 1, 50) END AS INTEGER)
               AS bin, lo, w
      FROM v, r)
SELECT exp_group, bin, any_value(lo) + (bin - 1) * any_value(w) AS bin_start,
       any_value(lo) + bin * any_value(w) AS bin_end, count(*) AS users
FROM b GROUP BY 1, 2
"""


def linearized_histogram(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                         control=CONTROL, treatment=TREATMENT, bins: int = 50) -> DataFrame:
    """Equal-width histogram of linearized likes (likes minus the control
    CTR times views) for both groups, over their pooled range."""
    units = ops.linearize(_units(spark, folder, start, end, (control, treatment)), control)
    return ops.histogram(units, "linearized", bins)


LINEARIZED_HISTOGRAM_SQL = f"""
WITH {_units_sql(AB_START, AB_END, (CONTROL, TREATMENT))},
g AS (SELECT CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS g
      FROM u WHERE exp_group = {CONTROL}),
v AS (SELECT exp_group, likes - g * views AS x FROM u, g WHERE likes - g * views IS NOT NULL),
r AS (SELECT min(x) AS lo, (max(x) - min(x)) / 50.0 AS w FROM v),
b AS (SELECT exp_group,
             CAST(CASE WHEN w = 0 THEN 1 ELSE greatest(1, least(floor((x - lo) / w) + 1, 50))
                  END AS INTEGER) AS bin, lo, w
      FROM v, r)
SELECT exp_group, bin, any_value(lo) + (bin - 1) * any_value(w) AS bin_start,
       any_value(lo) + bin * any_value(w) AS bin_end, count(*) AS users
FROM b GROUP BY 1, 2
"""


def sample_users_per_group(spark: SparkSession, folder: str, start=AA_START, end=AA_END,
                           groups=AA_GROUPS, n: int = 500, seed: int = SEED) -> DataFrame:
    """Exactly n distinct users of each group, repeatably for a seed."""
    units = _units(spark, folder, start, end, groups)
    return rs.sample_per_group(units, n, seed).select(
        "exp_group", "user_id", "views", "likes", "ctr")


def _aa(spark, folder, test, n, iterations, seed, start=AA_START, end=AA_END, groups=AA_GROUPS):
    units = _units(spark, folder, start, end, groups)
    return rs.aa_pvalues(units, groups[0], groups[1], n, iterations, seed, test)


def _kept_aa(spark, folder, test, n, iterations, seed, out_dir):
    """Run the A/A check and keep its per-iteration p-values and the sizes of
    both groups as tables; returns the stored p-values."""
    base = out_dir or scratch_dir(spark, f"aa_{test}")
    units = _units(spark, folder, AA_START, AA_END, AA_GROUPS)
    save_table(ops.group_summary(units), os.path.join(base, "group_sizes"))
    p = rs.aa_pvalues(units, AA_GROUPS[0], AA_GROUPS[1], n, iterations, seed, test)
    return save_table(p, os.path.join(base, "pvalues"))


def aa_split_check(spark: SparkSession, folder: str, n: int = 500, iterations: int = 10000,
                   seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """A/A check of the split: share of rank-test p-values at or below 0.05.
    Every iteration's p-value and both group sizes are kept as tables."""
    p = _kept_aa(spark, folder, "mann_whitney", n, iterations, seed, out_dir)
    return rs.aa_summary(p).select("iterations", "n", "share_le_005")


def aa_test_welch(spark: SparkSession, folder: str, n: int = 500, iterations: int = 10000,
                  seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """A/A check with Welch's t-test; p-values and group sizes kept."""
    p = _kept_aa(spark, folder, "welch", n, iterations, seed, out_dir)
    return rs.aa_summary(p)


def aa_pvalues(spark: SparkSession, folder: str, n: int = 500, iterations: int = 10000,
               seed: int = SEED) -> DataFrame:
    """The rank-test p-value of every A/A iteration, with the sizes of both
    samples."""
    return _aa(spark, folder, "mann_whitney", n, iterations, seed).select(
        "iteration", "n_control", "n_treatment", "p_value")


def aa_pvalue_histogram(spark: SparkSession, folder: str, n: int = 500,
                        iterations: int = 10000, seed: int = SEED, bins: int = 20) -> DataFrame:
    """Histogram of the A/A p-values over [0, 1]; flat when the split is fair."""
    p = _aa(spark, folder, "mann_whitney", n, iterations, seed)
    return (ops.histogram(p, "p_value", bins, by=(), lo=0.0, hi=1.0)
            .withColumnRenamed("users", "iterations"))


def bootstrap_histogram(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                        control=CONTROL, treatment=TREATMENT, replicates: int = 2000,
                        seed: int = SEED, bins: int = 50) -> DataFrame:
    """Histogram of the bootstrap CTR differences (control minus treatment)."""
    units = _units(spark, folder, start, end, (control, treatment))
    boot = rs.poisson_bootstrap(units, control, treatment, replicates, seed)
    return (ops.histogram(boot, "diff", bins, by=())
            .withColumnRenamed("users", "replicates"))


def experiment_power(spark: SparkSession, folder: str, iterations: int = 20000,
                     threshold: int = 50, seed: int = SEED) -> DataFrame:
    """Simulated power at half the week's users per arm."""
    units = _units(spark, folder, AA_START, AA_END)
    out = power.power_simulation(units, [units.count() // 2], [threshold], iterations, seed)
    return out.select("n", "iterations", "power")


POWER_SIZES = (100, 200, 400, 800)
POWER_THRESHOLDS = (50, 10)


def power_by_sample_size(spark: SparkSession, folder: str, sizes=POWER_SIZES,
                         thresholds=POWER_THRESHOLDS, iterations: int = 20000,
                         seed: int = SEED) -> DataFrame:
    """Simulated power for each (users per arm, effect threshold)."""
    units = _units(spark, folder, AA_START, AA_END)
    return power.power_simulation(units, sizes, thresholds, iterations, seed)


def ctr_experiment_tests(spark: SparkSession, folder: str, start=AB_START, end=AB_END,
                         control=CONTROL, treatment=TREATMENT, buckets: int = 50,
                         replicates: int = 2000, seed: int = SEED,
                         out_dir: str | None = None) -> DataFrame:
    """Five tests of the CTR experiment side by side. The users with their views
    and likes, which all tests read, the users per group and the Poisson
    bootstrap of both groups' CTR are stored as side tables."""
    base = out_dir or scratch_dir(spark, "ctr_experiment")
    units = save_table(_units(spark, folder, start, end, (control, treatment)), os.path.join(base, "users"))
    save_table(ops.group_summary(units), os.path.join(base, "group_sizes"))
    save_table(rs.poisson_bootstrap(units, control, treatment, replicates, seed),
               os.path.join(base, "bootstrap"))
    return ops.ab_tests(units, control, treatment, buckets)


def multi_experiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Welch and Mann-Whitney tests for every experiment and OS segment."""
    t = load_tables(spark, folder)
    return ops.experiment_summary(t.feed, t.experiments)


def experiment_segment_intervals(spark: SparkSession, folder: str, replicates: int = 2000,
                                 seed: int = SEED) -> DataFrame:
    """In which OS, source and country segments each experiment changed CTR:
    difference between the arms with a bootstrap interval."""
    t = load_tables(spark, folder)
    return ops.segment_intervals(t.feed, t.experiments, replicates=replicates, seed=seed)


def required_sample_size(spark: SparkSession, folder: str, target: float = 0.8, threshold: int = 50,
                         out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Users per arm that the planned experiment needs, for all users and each
    OS. The distributions of views and of CTR that it draws from are kept."""
    t = load_tables(spark, folder)
    users = (in_period(t.feed, AA_START, AA_END).groupBy("user_id")
             .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"), latest_value("os"))
             .withColumn("ctr", ratio("likes", "views")))
    units = users.select("user_id", "views", "likes", "ctr",
                         F.explode(F.array(F.lit("all"), as_text("os"))).alias("segment"))
    base = out_dir or scratch_dir(spark, "sample_size")
    save_table(ops.views_distribution(units, ["segment"]), os.path.join(base, "views"))
    save_table(ops.ctr_distribution(units, by=["segment"]), os.path.join(base, "ctr"))
    return power.required_sample_size(units, threshold, target, seed=seed)
