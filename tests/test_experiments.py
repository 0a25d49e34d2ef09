"""Experiment operators: worked cases, SQL checks and brute-force checks."""

import math
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from feedpulse.operators import power
from feedpulse.operators import resampling as rs
from feedpulse.plans import experiments as ex
from tests.oracle import assert_same, duck

# Small worked experiment: (exp_group, user_id, views, likes)
WORKED = [(1, 1, 10, 2), (1, 2, 20, 5), (1, 3, 8, 2), (1, 4, 40, 6), (1, 5, 10, 1),
          (2, 6, 10, 3), (2, 7, 20, 5), (2, 8, 5, 2), (2, 9, 25, 10), (2, 10, 16, 8)]


@pytest.fixture(scope="module")
def worked(spark):
    df = spark.createDataFrame(WORKED, "exp_group int, user_id bigint, views bigint, likes bigint")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


def test_legacy_buckets_match_xxh64(spark):
    ids = list(range(1, 6)) + [2**40 + 7, 123456789012, -5]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    from feedpulse.functions.columns import legacy_bucket
    got = dict(df.select("user_id", legacy_bucket("user_id", 50).alias("b")).collect())
    for i in ids:
        want = xxhash.xxh64(struct.pack("<q", i), seed=0).intdigest() % 50
        assert got[i] == want
    assert [got[i] for i in range(1, 6)] == [19, 10, 15, 25, 15]


SQL_CASES = [
    (ex.user_ctr, ex.USER_CTR_SQL),
    (ex.group_summary, ex.GROUP_SUMMARY_SQL),
    (ex.smoothed_ctr, ex.SMOOTHED_CTR_SQL),
    (ex.linearized_likes, ex.LINEARIZED_LIKES_SQL),
    (ex.views_distribution, ex.VIEWS_DISTRIBUTION_SQL),
    (ex.ctr_distribution, ex.CTR_DISTRIBUTION_SQL),
    (ex.metric_histogram, ex.METRIC_HISTOGRAM_SQL),
    (ex.linearized_histogram, ex.LINEARIZED_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _t_two_sided(t, df):
    """Student-t two-sided tail by numerical integration of the density."""
    from math import gamma, pi
    c = gamma((df + 1) / 2) / (math.sqrt(df * pi) * gamma(df / 2))
    x = np.linspace(0, abs(t), 200001)
    dens = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 1 - 2 * np.trapezoid(dens, x)


def _units_np(sf001):
    rows = duck(sf001).execute(ex.USER_CTR_SQL).fetchall()
    a = np.array([r[4] for r in rows if r[0] == 1 and r[4] is not None])
    b = np.array([r[4] for r in rows if r[0] == 2 and r[4] is not None])
    return a, b


def test_welch_ctr_test_against_numpy(spark, sf001):
    a, b = _units_np(sf001)
    r = ex.welch_ctr_test(spark, sf001).first()
    e1, e2 = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(e1 + e2)
    df = (e1 + e2) ** 2 / (e1 ** 2 / (len(a) - 1) + e2 ** 2 / (len(b) - 1))
    assert (r["n_control"], r["n_treatment"]) == (len(a), len(b))
    assert r["t"] == pytest.approx(t, rel=1e-9)
    assert r["df"] == pytest.approx(df, rel=1e-9)
    assert r["p_value"] == pytest.approx(_t_two_sided(t, df), abs=1e-6)


def test_mann_whitney_against_brute_force(spark, sf001):
    a, b = _units_np(sf001)
    r = ex.mann_whitney_ctr_test(spark, sf001).first()
    u1 = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert r["u1"] == pytest.approx(u1)
    vals, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    n1, n2 = len(a), len(b)
    big = n1 + n2
    var = n1 * n2 / 12 * (big + 1 - (counts ** 3 - counts).sum() / (big * (big - 1)))
    z = (abs(u1 - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    assert r["z"] == pytest.approx(z, rel=1e-9)
    assert r["p_value"] == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))), abs=1e-9)


def test_bucket_ctr_against_python_hash(spark, sf001):
    got = {(r["exp_group"], r["bucket"]): r for r in ex.bucket_ctr(spark, sf001).collect()}
    rows = duck(sf001).execute(ex.USER_CTR_SQL).fetchall()
    want = {}
    for g, uid, v, l, _ in rows:
        k = (g, xxhash.xxh64(struct.pack("<q", uid), seed=0).intdigest() % 50)
        u, vv, ll = want.get(k, (0, 0, 0))
        want[k] = (u + 1, vv + v, ll + l)
    assert got.keys() == want.keys()
    for k, (u, v, l) in want.items():
        assert (got[k]["users"], got[k]["views"], got[k]["likes"]) == (u, v, l)


def test_bootstrap_centred_and_repeatable(spark, sf001):
    units = ex._units(spark, sf001, ex.AB_START, ex.AB_END, (1, 2))
    boot = rs.poisson_bootstrap(units, 1, 2, 400, seed=7)
    diffs = np.array([r["diff"] for r in boot.collect()])
    point = ex.bootstrap_ctr_interval(spark, sf001, replicates=400, seed=7).first()["point"]
    assert len(diffs) == 400
    assert abs(diffs.mean() - point) < 4 * diffs.std(ddof=1) / math.sqrt(len(diffs))
    again = rs.poisson_bootstrap(units.repartition(5), 1, 2, 400, seed=7)
    assert sorted(r["diff"] for r in again.collect()) == sorted(diffs.tolist())


def test_sample_per_group_exact_and_repeatable(spark):
    rows = [(g, u) for g in (1, 2) for u in range(1, 3001 if g == 1 else 41)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint")
    s = rs.sample_per_group(df, 50, seed=3)
    got = s.groupBy("exp_group").count().collect()
    assert {r["exp_group"]: r["count"] for r in got} == {1: 50, 2: 40}
    assert s.select("exp_group", "user_id").distinct().count() == 90
    again = rs.sample_per_group(df.repartition(7), 50, seed=3)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))
    # inclusion rate over seeds is n / users
    hits = 0
    for seed in range(20):
        hits += rs.sample_per_group(df, 50, seed=seed).where("exp_group = 1 AND user_id <= 600").count()
    assert abs(hits / (20 * 600) - 50 / 3000) < 0.01


def test_aa_calibrated_on_null_data(spark):
    # two groups drawn from one distribution (made up for the test)
    rng = np.random.default_rng(5)
    rows = []
    for g in (2, 3):
        for u in range(2000):
            v = int(rng.integers(1, 30))
            rows.append((g, g * 10000 + u, v, int(rng.binomial(v, 0.2))))
    df = (spark.createDataFrame(rows, "exp_group int, user_id bigint, views bigint, likes bigint")
          .withColumn("ctr", F.col("likes") / F.col("views")))
    iters = 400
    for test in ("mann_whitney", "welch"):
        p = rs.aa_pvalues(df, 2, 3, n=100, iterations=iters, seed=11, test=test)
        s = rs.aa_summary(p).first()
        assert s["iterations"] == iters
        tol = 3 * math.sqrt(0.05 * 0.95 / iters) * 100
        assert abs(s["share_le_005"] - 5.0) < tol + 1
        sizes = p.select("n_control", "n_treatment").distinct().collect()
        assert [tuple(r) for r in sizes] == [(100, 100)]


def test_aa_samples_of_small_groups(spark, monkeypatch):
    """Made-up groups of 40 and 49 users: n is half of the smaller one, by counts of values as by users."""
    rows = [(g, u, (u * 7 % 11) / 10 if u % 3 else 0.0) for g, size in ((2, 40), (3, 49)) for u in range(size)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, ctr double")
    found = {}
    for held in (1 << 20, 0):
        monkeypatch.setattr(rs, "HELD_VALUES", held)
        for test in ("mann_whitney", "welch"):
            p = rs.aa_pvalues(df, 2, 3, n=500, iterations=1500, seed=4, test=test).toPandas()
            assert set(p.n_control) == set(p.n_treatment) == {20} and p.p_value.nunique() > 50
            found[held, test] = np.quantile(p.p_value, [0.05, 0.25, 0.5, 0.75])
    for test in ("mann_whitney", "welch"):
        assert np.allclose(found[1 << 20, test], found[0, test], atol=0.05)


def test_aa_share_counts_all_iterations(spark):
    units = spark.createDataFrame([(2, u, 0.5) for u in range(9)] + [(3, u, 0.5) for u in range(8)], "exp_group int, user_id bigint, ctr double")
    same = rs.aa_summary(rs.aa_pvalues(units, 2, 3, iterations=10)).first()  # p is undefined
    assert tuple(same) == (10, 4, 0.0, 0.0)
    alone = rs.aa_summary(rs.aa_pvalues(units, 2, 4, iterations=10)).first()
    assert tuple(alone) == (10, 0, None, None)


def test_power_near_alpha_without_effect_and_rises(spark, sf001):
    units = ex._units(spark, sf001, ex.AA_START, ex.AA_END)
    null = power.power_simulation(units, [200], [50], iterations=600, seed=1, effect=False).first()
    assert abs(null["power"] - 0.05) < 3 * math.sqrt(0.05 * 0.95 / 600) + 0.01
    grid = power.power_simulation(units, [50, 400], [1], iterations=600, seed=1).collect()
    pw = {r["n"]: r["power"] for r in grid}
    assert pw[400] > pw[50]


def test_multi_experiment_summary_matches_single_tests(spark, sf001):
    out = {(r["experiment_id"], r["segment"], r["test"]): r
           for r in ex.multi_experiment_summary(spark, sf001).collect()}
    single = ex.welch_ctr_test(spark, sf001, "2024-03-29", "2024-04-04", 1, 2).first()
    e2 = [k for k in out if k[1] == "all" and k[2] == "ttest"]
    assert len(e2) == 3
    exps = dict((r[0], r) for r in duck(sf001).execute(
        "SELECT experiment_id, control_group, treatment_group, start_date FROM experiments").fetchall())
    for eid, (_, c, t, start) in exps.items():
        if (c, t) == (1, 2) and str(start) == "2024-03-29":
            r = out[(eid, "all", "ttest")]
            assert r["statistic"] == pytest.approx(single["t"])
            assert r["p_value"] == pytest.approx(single["p_value"])


def test_aa_samples_are_distinct_users_at_any_group_size(spark):
    rows = [(g, u, 0.1) for g, size in ((1, 30), (2, 100), (3, 20000)) for u in range(size)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, ctr double")
    s = rs.aa_samples(df, [1, 2, 3], 100, 20, seed=1)
    found = s.groupBy("exp_group", "iteration").agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("d"))
    assert found.select("exp_group", "n", "d").distinct().orderBy("exp_group").collect() == [
        (1, 30, 30), (2, 100, 100), (3, 100, 100)]
    assert found.count() == 60
    # 2,000 draws out of 20,000 users hardly repeat across iterations, and reach all of them alike
    users = s.where("exp_group = 3").agg(F.countDistinct("user_id"), F.avg("user_id")).first()
    assert users[0] > 1800 and abs(users[1] - 10000) < 600


def test_likes_distribution_against_drawing_users_one_by_one(spark):
    rng = np.random.default_rng(2)
    views = rng.integers(0, 90, 400)
    rows = [(int(u), int(v), float(rng.random()) if v else None) for u, v in enumerate(views)]
    df = spark.createDataFrame(rows, "user_id long, views long, ctr double")
    likes = power.likes_distributions(df, [50]).first()["likes"]
    ctr = np.floor(np.array([r[2] for r in rows if r[2] is not None]) * 100) / 100
    v = rng.choice(views, 400_000)
    a = rng.binomial(v, rng.choice(ctr, len(v)))
    v = v + (v >= 50) * (1 + rng.binomial(1, 0.5, len(v))) * rng.binomial(1, 0.9, len(v))
    b = rng.binomial(v, rng.choice(ctr, len(v)))
    for arm, drawn in (("a", a), ("b", b)):
        p = np.array([x[arm] for x in likes]) / sum(x[arm] for x in likes)
        k = np.array([x["likes"] for x in likes])
        assert abs(p @ k - drawn.mean()) < 0.15
        assert abs(math.sqrt(p @ k ** 2 - (p @ k) ** 2) - drawn.std()) < 0.15
        assert abs(p[0] - (drawn == 0).mean()) < 0.005


def test_required_sample_size_has_the_target_power(spark):
    rows = [(u, 40 + u % 40, 0.5, "all") for u in range(2000)] + [(u, 3, 0.5, "light") for u in range(10)]
    df = spark.createDataFrame(rows, "user_id long, views long, ctr double, segment string")
    got = {r.segment: r for r in power.required_sample_size(df, iterations=4000).collect()}
    assert got["light"].n_required is None and got["light"].feasible is False and got["light"].reach == 0
    assert got["all"].users == 2000 and got["all"].reach == 0.75
    n = got["all"].n_required
    assert got["all"].feasible == (2 * n <= 2000)
    reached = power.power_simulation(df.where("segment = 'all'"), [n], [50], 20000, seed=9).first()["power"]
    assert abs(reached - 0.8) < 0.02


def test_segment_intervals_agree_with_single_bootstrap(spark, sf001):
    rows = ex.experiment_segment_intervals(spark, sf001, replicates=1000).collect()
    assert len({(r.experiment_id, r.dimension, r.value) for r in rows}) == len(rows)
    whole = [r for r in rows if r.dimension == "all"]
    assert len(whole) == 3
    for r in whole:
        for d in ("os", "source", "country"):
            parts = [x for x in rows if x.experiment_id == r.experiment_id and x.dimension == d]
            assert sum(x.users_control for x in parts) == r.users_control
            assert sum(x.users_treatment for x in parts) == r.users_treatment
        e = duck(sf001).execute("SELECT start_date, end_date, control_group, treatment_group FROM experiments"
                                f" WHERE experiment_id = {r.experiment_id}").fetchone()
        one = ex.bootstrap_ctr_interval(spark, sf001, str(e[0])[:10], str(e[1])[:10], e[2], e[3], 1000, 5).first()
        assert r.diff == pytest.approx(one["point"])
        width = one["upper"] - one["lower"]
        assert abs(r.lower - one["lower"]) < 0.15 * width and abs(r.upper - one["upper"]) < 0.15 * width
