"""Resampling: Poisson bootstrap, exact-size samples and A/A checks.

Random draws are keyed by the seed and what they are for, never tied to task
order, so every result is repeatable for a seed whatever the partitioning,
and a task re-run after a lost executor draws the same numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import hash_uniform, ratio
from feedpulse.functions.stats import normal_two_sided, welch_columns, welch_p
from feedpulse.operators.common import spread_groups, with_row
from feedpulse.operators.stat_tests import mann_whitney, welch_test


def poisson_bootstrap(units: DataFrame, control: int, treatment: int, replicates: int = 2000,
                      seed: int = 0, by: Sequence[str] = (), parts: int = 16) -> DataFrame:
    """Per ``by`` group and replicate: each arm's ``sum(w likes) / sum(w views)``
    with an independent Poisson(1) weight per user and replicate, and their
    difference (control minus treatment).

    Users with equal views and likes form one cell. The weights of a cell's c
    users add up to a Poisson(c) count, which is drawn at once, so the work
    grows with the number of different cells, not with users. The cells of an
    arm are shared out to ``parts`` groups.
    """
    by = list(by)
    cells = (units.where(F.col("exp_group").isin(control, treatment) & ((F.col("views") > 0) | (F.col("likes") > 0)))
             .groupBy(*by, "exp_group", "views", "likes").agg(F.count(F.lit(1)).alias("users"))
             .withColumn("_part", F.pmod(F.xxhash64("views", "likes"), F.lit(parts))))
    keys = [*by, "exp_group"]
    types = ", ".join(f"`{k}` {cells.schema[k].dataType.simpleString()}" for k in keys)

    def resample(frame: pd.DataFrame) -> pd.DataFrame:
        likes, views = np.zeros(replicates), np.zeros(replicates)
        for g, v, k, n in frame[["exp_group", "views", "likes", "users"]].itertuples(index=False):
            w = np.random.default_rng([seed, g % 2 ** 32, v, k]).poisson(n, replicates)
            likes += w * k
            views += w * v
        first = frame.iloc[0]
        return pd.DataFrame({**{c: first[c] for c in keys},
                             "replicate": np.arange(1, replicates + 1), "likes": likes, "views": views})

    weighted = (spread_groups(cells, [*keys, "_part"]).groupBy(*keys, "_part")
                .applyInPandas(resample, f"{types}, replicate int, likes double, views double"))

    def arm_ctr(arm: int):
        mine = F.col("exp_group") == arm
        return ratio(F.sum(F.when(mine, F.col("likes"))), F.sum(F.when(mine, F.col("views"))))

    return (weighted.groupBy(*by, "replicate")
            .agg(arm_ctr(control).alias("ctr_control"), arm_ctr(treatment).alias("ctr_treatment"))
            .withColumn("diff", F.col("ctr_control") - F.col("ctr_treatment")))


def bootstrap_interval(boot: DataFrame, units: DataFrame, control: int, treatment: int,
                       level: float = 0.95) -> DataFrame:
    """Point difference of the plain group ctrs, percentile interval of the
    bootstrap differences and the share of positive differences."""
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    b = boot.agg(F.percentile("diff", [lo, hi]).alias("_q"),
                 F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"))
    is_c = F.col("exp_group") == control
    is_t = F.col("exp_group") == treatment
    p = units.agg(
        (ratio(F.sum(F.when(is_c, F.col("likes"))), F.sum(F.when(is_c, F.col("views"))))
         - ratio(F.sum(F.when(is_t, F.col("likes"))), F.sum(F.when(is_t, F.col("views")))))
        .alias("point"))
    return with_row(p, b).select(
        "point", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"),
        "share_positive")


#: Ranges of the random draw that are numbered in parallel.
DRAW_BLOCKS = 4096


def numbered(units: DataFrame, keys: Sequence[str], draw: Column, first: int | None = None) -> DataFrame:
    """Number the rows of each ``keys`` group from 0, in the order of a uniform
    ``draw``, as ``_number``; with ``first``, keep only that many of each group.

    Equal ranges of the draw hold about equally many rows. Each range is
    numbered by itself, on top of the row counts of the ranges before it, and
    ranges past ``first`` are left out before any shuffle.
    """
    keys = list(keys)
    rows = units.withColumn("_u", draw).withColumn("_block", F.floor(F.col("_u") * DRAW_BLOCKS))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    if first is not None:
        starts = starts.where(F.col("_start") < first)
    place = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy("_u", "user_id"))
    out = rows.join(starts, [*keys, "_block"]).withColumn("_number", F.col("_start") + place - 1)
    if first is not None:
        out = out.where(F.col("_number") < first)
    return out.drop("_u", "_block", "_start")


def sample_per_group(units: DataFrame, n: int, seed: int, keys: Sequence[str] = ("exp_group",),
                     purpose: str = "sample") -> DataFrame:
    """Exactly min(n, users) distinct users per ``keys`` group, each with the
    same chance, repeatable for a seed."""
    return numbered(units, keys, hash_uniform(seed, purpose, *keys, "user_id"), n).drop("_number")


def aa_samples(units: DataFrame, groups: Sequence[int], n: int, iterations: int, seed: int
               ) -> DataFrame:
    """Per iteration, an independent sample of min(n, users) users (without
    replacement) from each group: rows (iteration, exp_group, user_id, ctr).

    The users of a group are numbered once; each iteration draws distinct
    numbers and looks them up, so the rows made are n per group and
    iteration, whatever the number of users.
    """
    arms = units.where(F.col("exp_group").isin(list(groups)) & F.col("ctr").isNotNull())
    people = numbered(arms, ["exp_group"], hash_uniform(seed, "aa", "exp_group", "user_id"))
    turns = arms.groupBy("exp_group").agg(F.count(F.lit(1)).alias("size")).select(
        "exp_group", "size", F.explode(F.sequence(F.lit(1), F.lit(iterations))).alias("iteration"))
    at_once = max(1, 100_000 // n)  # iterations whose numbers are held together

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), at_once):
                part = frame.iloc[start:start + at_once]
                numbers = [np.random.default_rng([seed, g % 2 ** 32, i]).choice(size, min(n, size), replace=False)
                           for g, size, i in part[["exp_group", "size", "iteration"]].itertuples(index=False)]
                rows = part[["exp_group", "iteration"]].loc[part.index.repeat([len(x) for x in numbers])]
                yield rows.assign(_number=np.concatenate(numbers))

    drawn = spread_groups(turns, ["exp_group", "iteration"]).mapInPandas(
        draw, "exp_group int, iteration int, _number long")
    # the planner cannot know how many numbers are drawn and would broadcast them
    return drawn.join(people.hint("shuffle_hash"), ["exp_group", "_number"]).select("iteration", "exp_group", "user_id", "ctr")


#: Distinct values that every task can hold; groups with more are sampled user by user.
HELD_VALUES = 1 << 20


def aa_pvalues(units: DataFrame, group_a: int, group_b: int, n: int = 500,
               iterations: int = 10000, seed: int = 0, test: str = "mann_whitney") -> DataFrame:
    """One p-value per iteration of an A/A check between two groups:
    (iteration, n_control, n_treatment, p_value).

    Each iteration draws n users of each group. If a group has n or fewer, n
    becomes half of the smaller group, as samples of a whole group would all
    be the same. The groups are reduced to how many users have each ctr;
    drawing places in these counts gives samples as drawing users would.
    """
    if test not in ("mann_whitney", "welch"):
        raise ValueError(f"unknown test {test!r}")
    arms = units.where(F.col("exp_group").isin(group_a, group_b) & F.col("ctr").isNotNull())
    counts = arms.groupBy("ctr").agg(*[F.count_if(F.col("exp_group") == g).alias(arm)
                                       for g, arm in ((group_a, "control"), (group_b, "treatment"))])
    held = counts.limit(HELD_VALUES + 1).toPandas().sort_values("ctr")
    sizes = counts.agg(F.sum("control"), F.sum("treatment")).first() if len(held) > HELD_VALUES \
        else (held["control"].sum(), held["treatment"].sum())
    smaller = int(min(size or 0 for size in sizes))
    n = n if smaller > n else smaller // 2
    turns = units.sparkSession.range(1, iterations + 1).select(F.col("id").cast("int").alias("iteration"))
    if n == 0:
        return turns.select("iteration", *[F.lit(0).cast("long").alias(c) for c in ("n_control", "n_treatment")],
                            F.lit(None).cast("double").alias("p_value"))
    if len(held) > HELD_VALUES:
        s = aa_samples(units, [group_a, group_b], n, iterations, seed)
        # each iteration holds at most 2n values, so a per-iteration window is bounded
        r = mann_whitney(s, "ctr", "exp_group", group_a, group_b, ["iteration"], blocks=1) \
            if test == "mann_whitney" else welch_test(s, "ctr", "exp_group", group_a, group_b, ["iteration"])
        return r.select("iteration", "n_control", "n_treatment", "p_value")

    values = held["ctr"].to_numpy(float)
    last = [held[arm].to_numpy().cumsum() for arm in ("control", "treatment")]

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for i in frame["iteration"]:
                rng = np.random.default_rng([seed, i])
                a, b = (values[np.searchsorted(ends, rng.choice(ends[-1], n, replace=False), side="right")] for ends in last)
                rows.append((i, n, n, rank_z(a, b)) if test == "mann_whitney" else
                            (i, n, n, a.mean(), b.mean(), *(x.var(ddof=1) if n > 1 else None for x in (a, b))))
            yield pd.DataFrame(rows)

    numbers = "iteration int, n_control long, n_treatment long"
    drawn = spread_groups(turns, ["iteration"])
    if test == "mann_whitney":
        z = F.when(~F.isnan("z"), F.col("z"))
        return drawn.mapInPandas(draw, f"{numbers}, z double").select(
            "iteration", "n_control", "n_treatment", normal_two_sided(z).alias("p_value"))
    spread = "mean_control double, mean_treatment double, _var_control double, _var_treatment double"
    return drawn.mapInPandas(draw, f"{numbers}, {spread}").select(
        "iteration", "n_control", "n_treatment", *welch_columns()).select(
        "iteration", "n_control", "n_treatment", welch_p())


def rank_z(a: np.ndarray, b: np.ndarray) -> float:
    """The normal score of the rank test as ``mann_whitney`` has it; NaN if all values are equal."""
    _, place, ties = np.unique(np.concatenate((a, b)), return_inverse=True, return_counts=True)
    midrank = np.cumsum(ties) - (ties - 1) / 2
    n, m, both = len(a), len(b), len(a) + len(b)
    above = midrank[place[:n]].sum() - n * (n + 1) / 2 - n * m / 2
    variance = n * m / 12 * (both + 1 - (ties.astype(float) ** 3 - ties).sum() / (both * (both - 1)))
    return (abs(above) - 0.5) / np.sqrt(variance) if variance > 0 else np.nan


def aa_summary(pvalues: DataFrame) -> DataFrame:
    """Iterations, the n they drew, and the percentages of all of them with a
    p-value at or below 0.05 and strictly below it.

    An undefined p-value is not below; without any units the shares are null.
    """
    drew = F.max("n_control")

    def share(low: Column) -> Column:
        return F.when(drew > 0, 100.0 * F.count_if(low) / F.count(F.lit(1)))

    return pvalues.agg(F.count(F.lit(1)).alias("iterations"), F.coalesce(drew, F.lit(0)).alias("n"),
                       share(F.col("p_value") <= 0.05).alias("share_le_005"),
                       share(F.col("p_value") < 0.05).alias("share_lt_005"))
