"""Behaviour jobs agree with their SQL statements, on odd rows, too."""

import datetime as dt

import pytest

from feedpulse.operators import behaviour as ops
from feedpulse.plans import behaviour as p
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (p.session_report, p.SESSION_REPORT_SQL),
    (p.new_user_funnel, p.NEW_USER_FUNNEL_SQL),
    (p.message_replies, p.MESSAGE_REPLIES_SQL),
    (p.post_lifetime_by_topic, p.POST_LIFETIME_BY_TOPIC_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale))


def at(minute, day=2, hour=23):
    return dt.datetime(2024, 3, day, hour) + dt.timedelta(minutes=minute)


def test_sessions_counted_by_hand(spark):
    """Made-up visits: one over midnight, one with both logs, a gap of exactly half an hour and one of a minute more."""
    feed = spark.createDataFrame([(at(50), 1), (at(50), 1), (at(80), 1), (at(111), 1), (at(5), 2)], "time timestamp, user_id long")
    sent = spark.createDataFrame([(at(0), 2), (at(10), 3), (at(0, 5), 3)], "time timestamp, user_id long")
    rows = [tuple(r)[1:] for r in ops.session_report(feed, sent).orderBy("date").collect()]
    assert rows == [(3, 3, 1, 1, 1, 0, 700.0, 300.0), (1, 1, 1, 0, 0, 0, 0.0, 0.0), (0, 0, 0, 0, 0, 0, None, None),
                    (1, 1, 0, 1, 0, 0, 0.0, 0.0)]
    assert ops.session_report(feed, sent, 60).selectExpr("sum(sessions)").first()[0] == 4


def test_replies_counted_by_hand(spark):
    """Made-up messages: one answer for two, one in the same second, one too late, one to oneself."""
    rows = [(at(0), 1, 2), (at(1), 1, 2), (at(3), 2, 1), (at(9), 5, 6), (at(9), 6, 5), (at(9), 7, 7), (at(9), 7, None),
            (at(0, 12), 8, 9), (at(1, 13), 9, 8), (at(0, 20), 9, 9)]
    sent = spark.createDataFrame(rows, "time timestamp, user_id long, receiver_id long")
    assert [tuple(r)[1:] for r in ops.message_replies(sent).orderBy("week").collect()] == [
        (5, 2, 0.4, 120.0), (0, 0, None, None), (2, 0, 0.0, None)]


def test_churn_risk_is_calibrated_and_beats_days_away(spark):
    folder = data_dir("sf0.1")
    rows = p.churn_risk(spark, folder).toPandas()
    assert rows.user_id.is_unique and rows.left.notna().all() and rows.active_days.between(1, 28).all()
    left = rows.left.astype(bool)
    assert min(left.sum(), (~left).sum()) >= 500
    assert abs(rows.risk.mean() - left.mean()) < 0.05
    ahead = lambda score: (score.rank()[left].mean() - (left.sum() + 1) / 2) / (~left).sum()
    assert ahead(rows.risk) > ahead(-rows.last_active.map(lambda d: d.toordinal()))


def test_churn_risk_uses_nothing_after_its_day(spark):
    """Made-up users over ten weeks; the log then ends at the day asked for, or goes on."""
    rows = [(dt.datetime(2024, 3, 2) + dt.timedelta(days=d), u) for u in range(60) for d in range(70) if (d * (u + 3)) % (u + 2) == 0 and d < 30 + u]
    feed = spark.createDataFrame(rows, "time timestamp, user_id long")
    none = feed.limit(0)
    whole, cut = (sorted((r.user_id, r.last_active, r.active_days, r.risk) for r in ops.churn_risk(f, none, "2024-04-20").collect())
                  for f in (feed, feed.where("time < '2024-04-21'")))
    assert whole == cut and len(whole) > 40
    assert {r.left for r in ops.churn_risk(feed.where("time < '2024-04-21'"), none, "2024-04-20").collect()} == {None}
    assert ops.churn_risk(none, none).collect() == []
