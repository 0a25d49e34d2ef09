"""Audience jobs: exact ones against SQL, approximate ones within bounds."""

import datetime as dt

import pytest

from feedpulse.operators import audience as ops
from feedpulse.plans import audience as aud
from feedpulse.sources.tables import load_tables
from tests.oracle import assert_same, duck

CASES = [
    (aud.active_users_dau_wau_mau, aud.ACTIVE_USERS_DAU_WAU_MAU_SQL),
    (aud.audience_by_dimension, aud.AUDIENCE_BY_DIMENSION_SQL),
    (aud.anomaly_drilldown, aud.ANOMALY_DRILLDOWN_SQL),
    (aud.retention_by_source, aud.RETENTION_BY_SOURCE_SQL),
    (aud.campaign_cohort_retention, aud.CAMPAIGN_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def test_approx_daily_active_users(spark, sf001):
    got = {r["date"]: r for r in aud.approx_daily_active_users(spark, sf001).collect()}
    want = duck(sf001).execute("""
        WITH d AS (SELECT CAST(time AS DATE) AS date FROM feed_actions
                   UNION SELECT CAST(time AS DATE) FROM message_actions)
        SELECT d.date,
          (SELECT count(DISTINCT user_id) FROM feed_actions f WHERE CAST(f.time AS DATE) = d.date),
          (SELECT count(DISTINCT user_id) FROM message_actions m WHERE CAST(m.time AS DATE) = d.date)
        FROM d""").fetchall()
    assert len(got) == len(want)
    for date, f, m in want:
        assert _within(got[date]["feed_users_approx"], f)
        assert _within(got[date]["mess_users_approx"], m)


def test_approx_rolling_mau(spark, sf001):
    exact = {r["date"]: r["mau"] for r in aud.active_users_dau_wau_mau(spark, sf001).collect()}
    got = {r["date"]: r["mau_approx"] for r in aud.approx_rolling_mau(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for d, v in exact.items():
        assert _within(got[d], v)


def test_approx_views_quantiles(spark, sf001):
    import math
    rows = aud.approx_views_quantiles(spark, sf001).collect()
    con = duck(sf001)
    for r in rows:
        views = [v for (v,) in con.execute(
            "SELECT count(*) FILTER (WHERE action = 'view') FROM feed_actions "
            f"WHERE exp_group = {r['exp_group']} GROUP BY user_id").fetchall()]
        views.sort()
        n = len(views)
        assert r["users"] == n
        target = math.ceil(r["q"] * n)
        lo = views[max(0, int(target - 0.01 * n) - 1)]
        hi = views[min(n - 1, int(math.ceil(target + 0.01 * n)) - 1)]
        assert lo <= r["value"] <= hi


def test_retention_counted_by_hand_in_one_scan_of_each_log(spark, sf0001):
    """Made-up users: 1 comes back after a day, 2 never, 3 by a message two days later."""
    t = load_tables(spark, sf0001)
    at = lambda day, hour=12: dt.datetime(2024, 3, day, hour)
    feed = spark.createDataFrame([(at(d, h), u, 1, "view", 0, "iOS", s, None, None, None, None) for d, h, u, s in (
        (2, 9, 1, "ads"), (2, 10, 1, "organic"), (3, 9, 1, None), (2, 9, 2, "ads"), (3, 9, 3, None))], t.feed.schema)
    sent = spark.createDataFrame([(at(5), 3, 1, 0, "iOS", "ads", None, None, None, None)], t.messages.schema)
    got = ops.retention(feed, sent, max_n=2)
    assert sorted(tuple(r)[1:5] for r in got.collect()) == [
        ("ads", 0, 2, 2), ("ads", 1, 2, 1), ("ads", 2, 2, 0), ("unknown", 0, 1, 1), ("unknown", 1, 1, 0), ("unknown", 2, 1, 1)]
    plan = ops.retention(t.feed, t.messages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
