"""Monitoring jobs agree with their SQL statements on sf0.01."""

import pytest

from feedpulse.plans import monitoring as mon
from tests.oracle import assert_same

CASES = [
    (mon.window_metrics, mon.WINDOW_METRICS_SQL),
    (mon.metric_alerts, mon.METRIC_ALERTS_SQL),
    (mon.alerts_previous_baseline, mon.ALERTS_PREVIOUS_BASELINE_SQL),
    (mon.segment_alerts, mon.SEGMENT_ALERTS_SQL),
    (mon.intraday_comparison, mon.INTRADAY_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("as_of", ["2024-04-15 12:00:00", "2024-05-19 12:00:00"])
def test_alerts_at_other_times(spark, sf001, as_of):
    for job, sql in CASES:
        at_sql = sql.replace(
            "SELECT max(time) AS t\n      FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)",
            f"SELECT TIMESTAMP '{as_of}' AS t").replace(
            "SELECT max(time) AS t\n           FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)",
            f"SELECT TIMESTAMP '{as_of}' AS t")
        assert at_sql != sql
        assert_same(job(spark, sf001, as_of=as_of), at_sql, sf001)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_alert_digest_matches_sql(spark, tables):
    # A window whose tested mean lies on a band edge is decided by rounding,
    # which differs between engines and between runs; the window counts must
    # agree exactly and each alert count must lie between the alerts that
    # hold with a margin and those that hold up to that margin.
    import os

    from tests.conftest import data_root
    from tests.oracle import duck

    sf001 = os.path.join(data_root(), tables)
    if not os.path.isdir(sf001):
        pytest.skip(f"no {tables} tables in the test data folder")
    head = mon.WINDOW_ALERT_COUNTS_SQL[:mon.WINDOW_ALERT_COUNTS_SQL.index("g AS (")]
    eps = "1e-9 * (abs(mc) + abs(sc) + 1)"
    sql = head + f"""
    ok AS (SELECT * FROM st WHERE nc >= 2 AND np >= 1 AND sc IS NOT NULL)
    SELECT CAST(ws AS DATE) AS date, os, metric,
           count(*) FILTER (WHERE mp < mc - sc - {eps} OR mp > mc + sc + {eps}) AS sure,
           count(*) FILTER (WHERE mp < mc - sc + {eps} OR mp > mc + sc - {eps}) AS maybe
    FROM ok GROUP BY 1, 2, 3"""
    bounds = {(r[0], r[1], r[2]): (r[3], r[4]) for r in duck(sf001).execute(sql).fetchall()}
    windows = {(r[0], r[1], r[2]): r[3] for r in duck(sf001).execute(
        f"SELECT date, os, metric, windows FROM ({mon.WINDOW_ALERT_COUNTS_SQL})").fetchall()}
    got = mon.alert_digest(spark, sf001).collect()
    assert {(r["date"], r["os"], r["metric"]): r["windows"] for r in got} == windows
    assert sum(windows.values()) > 0
    for r in got:
        sure, maybe = bounds.get((r["date"], r["os"], r["metric"]), (0, 0))
        assert sure <= r["alerts"] <= maybe, (r, sure, maybe)
        share = r["alerts"] / r["windows"] if r["windows"] else None
        assert r["alert_share"] == pytest.approx(share) if share is not None \
            else r["alert_share"] is None


def test_alert_digest_counts_the_window_alerts(spark, sf001):
    from pyspark.sql import functions as F

    from feedpulse.operators import monitoring as ops
    from feedpulse.sources.tables import load_tables

    t = load_tables(spark, sf001)
    seconds = ops.second_metrics(ops.second_activity(t.feed, t.messages))
    for alpha in (0.5, 1.0, 3.0):
        fired = {(r["date"], r["os"], r["metric"]): r["count"]
                 for r in ops.window_alerts(seconds, alpha)
                 .groupBy(F.to_date("window_start").alias("date"), "os", "metric")
                 .count().collect()}
        digest = {(r["date"], r["os"], r["metric"]): r["alerts"]
                  for r in ops.alert_digest(seconds, alpha).collect() if r["alerts"]}
        assert digest == fired
