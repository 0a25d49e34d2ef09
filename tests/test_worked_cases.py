"""Small cases counted by hand: one day of the cube and the export, the alert rule, segment series."""

from __future__ import annotations

import datetime as dt

import pytest

from feedpulse.operators import metrics
from feedpulse.operators.metrics import segment_series
from feedpulse.operators.monitoring import sigma_rule

DAY = dt.date(2024, 4, 1)
AT = dt.datetime(2024, 4, 1, 12)
USERS = {1: ("iOS", 1, 25), 2: ("Android", 0, 30), 3: ("iOS", 1, 25), 4: ("Android", 1, 40)}
ATTRIBUTES = "exp_group int, source string, country string, city string, os string, gender int, age int"
MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]


@pytest.fixture(scope="module")
def logs(spark):
    row = lambda user, *rest: (AT, user, *rest, 0, "ads", "Russia", "Moscow", *USERS[user])
    feed = [row(u, p, a) for u, p, a in ((1, 7, "view"), (1, 8, "view"), (1, 7, "like"), (2, 7, "view"), (3, 8, "view"))]
    sent = [row(u, to) for u, to in ((1, 2), (1, 2), (1, 3), (2, 1), (4, 1))]
    return (spark.createDataFrame(feed, f"time timestamp, user_id long, post_id long, action string, {ATTRIBUTES}"),
            spark.createDataFrame(sent, f"time timestamp, user_id long, receiver_id long, {ATTRIBUTES}"))


@pytest.mark.parametrize("current, previous, alert", [
    ((12.0, 2.0, 3), (15.0, 3), True), ((12.0, 2.0, 3), (9.0, 3), True), ((12.0, 2.0, 3), (14.0, 3), False),
    ((12.0, None, 1), (15.0, 3), False), ((12.0, 2.0, 3), (None, 0), False), ((5.0, 0.0, 3), (6.0, 3), True)])
def test_alert_outside_one_deviation(spark, current, previous, alert):
    stats = spark.createDataFrame([(*current, *previous)], "current_mean double, current_sd double, _n_current long,"
                                  " previous_mean double, _n_previous long")
    assert sigma_rule(stats, 1.0).count() == alert


def test_series_of_segments_cover_both_logs_and_empty_days(spark, logs):
    feed, sent = logs
    later = sent.limit(1).selectExpr("time + interval 2 days as time", "* except (time)")
    got = {(r.os, r.metric, r.date.day): r.y for r in segment_series(feed, sent.unionByName(later), ["os"]).collect()}
    assert len(got) == 2 * 7 * 3
    first = lambda os: [got[os, m, 1] for m in ("users", "posts", "views", "likes", "ctr", "messages", "senders")]
    assert first("iOS") == [2, 2, 3, 1, 0.5, 3, 1] and first("Android") == [1, 1, 1, 0, 0, 2, 2]
    assert got["iOS", "ctr", 2] is None and got["iOS", "views", 2] == 0 and got["iOS", "messages", 3] == 1


@pytest.mark.parametrize("series", [metrics.daily_active_users, metrics.daily_active_posts,
                                    metrics.daily_action_counts, metrics.daily_mean_post_ctr])
def test_daily_series_of_a_segment_equal_those_of_its_rows(logs, series):
    feed = logs[0]
    # made up: a user without OS who comes two days later, so that every segment has empty days
    later = feed.limit(1).selectExpr("time + interval 2 days as time", "* except (time, os)", "cast(null as string) as os")
    feed = feed.unionByName(later)
    together = series(feed, by=["os"]).collect()
    assert len(together) == 3 * 3
    for os, rows in (("iOS", feed.where("os = 'iOS'")), (None, feed.where("os is null"))):
        alone = {r.date: tuple(r)[1:] for r in series(rows).collect()}
        found = {r.date: tuple(r)[2:] for r in together if r.os == os}
        assert len(found) == 3 and all(found[d] == v for d, v in alone.items())
