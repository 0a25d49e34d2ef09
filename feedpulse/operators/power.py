"""Power of a planned experiment on likes, and the users it needs.

Views and CTRs of the planned experiment are drawn from the users at hand;
arm B gets extra views. Users of an arm are independent and alike, so the
numbers of users per count of likes follow a multinomial distribution. It is
drawn as a whole: time and memory depend on the largest number of likes,
never on the users per arm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import floor_to
from feedpulse.functions.stats import welch_columns, welch_p
from feedpulse.operators.common import spread_groups, with_row

#: Iterations drawn together; each block has its own generator.
SIM_BLOCK = 256
#: Extra views of arm B, (1 + Bernoulli(0.5)) * Bernoulli(0.9), with their probabilities.
EXTRA_VIEWS = ((0, 0.1), (1, 0.45), (2, 0.45))


def likes_distributions(units: DataFrame, thresholds: Sequence[int], by: Sequence[str] = (),
                        effect: bool = True, ctr_decimals: int = 2) -> DataFrame:
    """Per ``by`` group and threshold: ``likes``, an array of
    (likes, a, b) with the probability of that many likes in either arm.

    Views and CTR (floored, at most 1) are drawn independently of each other;
    arm B adds views to draws of at least ``threshold``. Users without views
    have no CTR and count for views only.
    """
    by = list(by)
    ctr = F.least(floor_to("ctr", ctr_decimals), F.lit(1.0)).alias("ctr")
    # at most 10 ** ctr_decimals + 1 values for each group
    ctrs = (units.where("ctr is not null").groupBy(*by, ctr).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("ctr", "n"))).alias("ctrs")))
    views = units.groupBy(*by, "views").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    extra = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(p).alias("p")) for k, p in EXTRA_VIEWS])
    none = F.array(F.struct(F.lit(0).alias("k"), F.lit(1.0).alias("p")))
    arms = (views.select("*", F.explode(F.array(*[F.lit(int(t)).cast("long") for t in thresholds])).alias("threshold"))
            .select("*", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("arm")))
    reached = (F.col("arm") == "b") & (F.col("views") >= F.col("threshold")) & F.lit(effect)
    arms = (arms.select("*", F.explode(F.when(reached, extra).otherwise(none)).alias("x"))
            .groupBy(*by, "threshold", "arm", (F.col("views") + F.col("x.k")).alias("views"))
            .agg(F.sum(F.col("weight") * F.col("x.p")).alias("weight")))
    joined = arms.join(ctrs, by) if by else with_row(arms, ctrs)
    keys = [f for f in joined.schema.fields if f.name in (*by, "threshold", "arm")]
    names = [f.name for f in keys]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys) + ", likes long, p double"
    parts = (joined.where("ctrs is not null").repartition(units.sparkSession.sparkContext.defaultParallelism)
             .mapInPandas(lambda frames: _mix_likes(frames, names), schema))
    arm = lambda name: F.coalesce(F.sum(F.when(F.col("arm") == name, F.col("p"))), F.lit(0.0)).alias(name)
    return (parts.groupBy(*by, "threshold", "likes").agg(arm("a"), arm("b"))
            .groupBy(*by, "threshold")
            .agg(F.sort_array(F.collect_list(F.struct("likes", "a", "b"))).alias("likes")))


def _mix_likes(frames: Iterator[pd.DataFrame], names: list[str]) -> Iterator[pd.DataFrame]:
    """The weight of each count of likes, for every row's number of views."""
    for frame in frames:
        for row in frame.to_dict("records"):
            views = int(row["views"])
            ctr = np.array([c["ctr"] for c in row["ctrs"]])
            share = np.array([c["n"] for c in row["ctrs"]], float)
            share *= row["weight"] / share.sum()
            logs = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, views + 1)))))
            k = np.arange(views + 1)
            ways = logs[-1] - logs - logs[::-1]
            p = np.zeros(views + 1)
            p[0] += share[ctr <= 0].sum()
            p[views] += share[ctr >= 1].sum()
            for c, s in zip(ctr, share):
                if 0 < c < 1:
                    p += s * np.exp(ways + k * math.log(c) + (views - k) * math.log1p(-c))
            yield pd.DataFrame({**{n: row[n] for n in names}, "likes": k, "p": p})


def _arms(likes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of likes and their probabilities in both arms."""
    table = np.array([(x["likes"], x["a"], x["b"]) for x in likes], float)
    return table[:, 0], table[:, 1] / table[:, 1].sum(), table[:, 2] / table[:, 2].sum()


def _moments(rng: np.random.Generator, likes: np.ndarray, p: np.ndarray, n: int, times: int):
    """Mean and sample variance of the likes of n users, drawn ``times`` times."""
    users = rng.multinomial(n, p, times).astype(float)
    mean = users @ likes / n
    return mean, (users @ likes ** 2 - n * mean ** 2).clip(0) / (n - 1) if n > 1 else np.full(times, np.nan)


def power_simulation(units: DataFrame, sizes: Sequence[int], thresholds: Sequence[int],
                     iterations: int = 20000, seed: int = 0, alpha: float = 0.05,
                     effect: bool = True, ctr_decimals: int = 2) -> DataFrame:
    """Power of the planned experiment for each (n, threshold): the share of
    simulated experiments whose Welch test of likes has p < ``alpha``; null
    where no user has views."""
    spark = units.sparkSession
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(int(n)).cast("long") for n in sizes])).alias("n")).select(
        "n", F.explode(F.array(*[F.lit(int(t)).cast("long") for t in thresholds])).alias("threshold"))
    blocks = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit((iterations - 1) // SIM_BLOCK))).alias("block"))
    work = blocks.join(likes_distributions(units, thresholds, (), effect, ctr_decimals), "threshold")

    def simulate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                n, t, block = int(row["n"]), int(row["threshold"]), int(row["block"])
                times = min(SIM_BLOCK, iterations - block * SIM_BLOCK)
                rng = np.random.default_rng([seed, n, t, block])
                likes, a, b = _arms(row["likes"])
                (m0, v0), (m1, v1) = (_moments(rng, likes, p, n, times) for p in (a, b))
                yield pd.DataFrame({"n": n, "threshold": t, "n_control": n, "n_treatment": n, "mean_control": m0,
                                    "mean_treatment": m1, "_var_control": v0, "_var_treatment": v1})

    tests = (spread_groups(work, ["n", "threshold", "block"])
             .mapInPandas(simulate, "n long, threshold long, n_control long, n_treatment long, mean_control double,"
                                    " mean_treatment double, _var_control double, _var_treatment double")
             .select("n", "threshold", *_test_inputs(), *welch_columns()).select("n", "threshold", welch_p()))
    power = tests.groupBy("n", "threshold").agg(
        F.avg(F.coalesce((F.col("p_value") < alpha).cast("double"), F.lit(0.0))).alias("power"))
    return grid.join(power, ["n", "threshold"], "left").select(
        "n", "threshold", F.lit(iterations).cast("long").alias("iterations"), "power")


def _test_inputs() -> list[str]:
    return ["n_control", "n_treatment", "mean_control", "mean_treatment", "_var_control", "_var_treatment"]


def _critical_t(df: np.ndarray, alpha: float) -> np.ndarray:
    """Two-sided critical value of Student's t, as a series around the normal one."""
    z = NormalDist().inv_cdf(1 - alpha / 2)
    return (z + (z ** 3 + z) / (4 * df) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * df ** 2)
            + (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / (384 * df ** 3))


def smallest_size(likes, target: float, alpha: float, iterations: int, seed: int) -> int | None:
    """The smallest number of users per arm whose simulated power reaches
    ``target``; None if both arms like alike, so that none does.

    Starts from the normal approximation, then halves the interval down to 1%.
    """
    values, a, b = _arms(likes)
    mean = [values @ p for p in (a, b)]
    spread = sum(values ** 2 @ p - m ** 2 for p, m in zip((a, b), mean))
    if abs(mean[1] - mean[0]) <= 1e-12 * max(1.0, mean[0]):
        return None

    def power(n: int) -> float:
        rng, hits = np.random.default_rng([seed, n]), 0
        for start in range(0, iterations, SIM_BLOCK):
            (m0, v0), (m1, v1) = (_moments(rng, values, p, n, min(SIM_BLOCK, iterations - start)) for p in (a, b))
            e0, e1 = v0 / n, v1 / n
            usable = e0 + e1 > 0
            e0, e1, gap = e0[usable], e1[usable], np.abs(m0 - m1)[usable]
            df = (e0 + e1) ** 2 * (n - 1) / (e0 ** 2 + e1 ** 2)
            hits += int((gap > _critical_t(df, alpha) * np.sqrt(e0 + e1)).sum())
        return hits / iterations

    normal = NormalDist()
    z = normal.inv_cdf(1 - alpha / 2) + normal.inv_cdf(target)
    guess = max(2, math.ceil(z * z * spread / (mean[1] - mean[0]) ** 2))
    low, high = max(1, int(guess / 1.05)), math.ceil(guess * 1.05) + 1
    while power(high) < target:
        low, high = high, 2 * high
    while low > 1 and power(low) >= target:
        low, high = low // 2, low
    while high - low > max(1, high // 100):
        middle = (low + high) // 2
        low, high = (low, middle) if power(middle) >= target else (middle, high)
    return high


def required_sample_size(units: DataFrame, threshold: int = 50, target: float = 0.8, alpha: float = 0.05,
                         iterations: int = 20000, seed: int = 0) -> DataFrame:
    """Per ``segment`` of the units: users, share reaching the threshold, users
    per arm needed for the target power, and whether the users suffice for two arms."""
    if not alpha < target < 1:
        raise ValueError("target must lie between alpha and 1")
    likes = likes_distributions(units, [threshold], ["segment"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [smallest_size(likes, target, alpha, iterations, seed) for likes in frame["likes"]]
            yield pd.DataFrame({"segment": frame["segment"], "n_required": pd.array(found, "Int64")})

    needed = spread_groups(likes, ["segment"]).mapInPandas(search, "segment string, n_required long")
    sizes = units.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"), F.avg((F.col("views") >= threshold).cast("double")).alias("reach"))
    return sizes.join(needed, "segment", "left").select(
        "segment", "users", "reach", "n_required",
        F.coalesce(2 * F.col("n_required") <= F.col("users"), F.lit(False)).alias("feasible"))
