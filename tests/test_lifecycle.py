"""Life-cycle jobs agree with their SQL statements, also on odd rows."""

import datetime as dt

import pytest

from feedpulse.operators import lifecycle as ops
from feedpulse.plans import lifecycle as p
from tests.oracle import assert_same

CASES = [
    (p.users_online, p.USERS_ONLINE_SQL),
    (p.weekly_audience_flow, p.WEEKLY_AUDIENCE_FLOW_SQL),
    (p.lifetime_activity_by_source, p.LIFETIME_ACTIVITY_BY_SOURCE_SQL),
    (p.weekly_retention_by_campaign_channel, p.WEEKLY_RETENTION_BY_CAMPAIGN_CHANNEL_SQL),
    (p.event_log_quality, p.EVENT_LOG_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_users_online_counts_both_ends_and_each_user_once(spark):
    at = lambda minute, second=0: dt.datetime(2024, 3, 2, 23, minute, second)
    feed = spark.createDataFrame([(at(50), 1), (at(50), 1), (at(52, 30), 1), (at(59, 59), 2)],
                                 "time timestamp, user_id long")
    sent = spark.createDataFrame([(at(51), 1), (at(51), 3)], "time timestamp, user_id long")
    rows = {(r.minute.hour, r.minute.minute): tuple(r)[1:] for r in ops.users_online(feed, sent, 5).collect()}
    assert len(rows) == 11
    assert rows[23, 50] == (1, 0, 1)
    assert rows[23, 51] == (1, 2, 2)
    assert rows[23, 56] == (1, 2, 2)
    assert rows[23, 57] == (1, 0, 1)
    assert rows[23, 58] == (0, 0, 0)
    assert rows[0, 0] == (1, 0, 1)
