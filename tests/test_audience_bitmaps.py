"""Counts from stored user bitmaps equal counts over events, also after late rows."""

import datetime as dt

import pytest

from feedpulse.operators import audience_bitmaps as ops
from feedpulse.plans import audience as p
from feedpulse.sources.audience_table import read_bitmaps, refresh_bitmaps
from tests.oracle import assert_same

ROW = "time timestamp, user_id long, os string"


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


@pytest.mark.parametrize("job,sql", [(p.audience_by_week_and_month, p.AUDIENCE_BY_WEEK_AND_MONTH_SQL),
                                     (p.segment_active_users, p.SEGMENT_ACTIVE_USERS_SQL)],
                         ids=["periods", "trailing"])
def test_matches_sql(spark, sf001, tmp_path, job, sql):
    assert_same(job(spark, sf001, str(tmp_path)), sql, sf001)


def test_users_far_apart_without_id_and_with_negative_id(spark):
    ids = [1, 32768, 32769, 10 ** 12, 0, -1, -40000, 1, None]
    feed = spark.createDataFrame([(at(1), i, "iOS") for i in ids], ROW)
    sent = spark.createDataFrame([(at(1), 1, None), (None, 5, "iOS")], ROW)
    found = ops.count_users(ops.daily_bitmaps(feed, sent, ["os"]), ["dimension", "value"])
    assert {tuple(r) for r in found.collect()} == {("all", "all", 7), ("os", "iOS", 7), ("os", "unknown", 1)}


def test_windows_cover_days_without_rows(spark):
    feed = spark.createDataFrame([(at(1), 1, "iOS"), (at(4), 2, "iOS"), (at(9), 40000, "iOS")], ROW)
    users = ops.daily_bitmaps(feed, feed.limit(0), [])
    rows = {r.date.day: (r.one, r.three) for r in ops.trailing_users(users, {"one": 1, "three": 3}).collect()}
    assert rows == {1: (1, 1), 2: (0, 1), 3: (0, 1), 4: (1, 1), 5: (0, 1), 6: (0, 1), 9: (1, 1)}


def test_refresh_reads_only_changed_days(spark, tmp_path):
    path = str(tmp_path)
    feed = spark.createDataFrame([(at(d), d, "iOS") for d in (1, 2, 3)], ROW)
    sent = spark.createDataFrame([(at(2), 9, "iOS")], ROW)
    assert len(refresh_bitmaps(spark, feed, sent, path, ["os"])) == 3
    assert refresh_bitmaps(spark, feed, sent, path, ["os"]) == []
    late = feed.unionByName(spark.createDataFrame([(at(1), 7, "Android")], ROW))
    assert refresh_bitmaps(spark, late, sent, path, ["os"]) == [dt.date(2024, 3, 1)]
    users = ops.count_users(read_bitmaps(spark, path).where("dimension = 'all'"), ["event_date"])
    assert {r.event_date.day: r.users for r in users.collect()} == {1: 2, 2: 2, 3: 1}


def test_empty_logs(spark, tmp_path):
    none = spark.createDataFrame([], ROW)
    assert refresh_bitmaps(spark, none, none, str(tmp_path), ["os"]) == []
    users = read_bitmaps(spark, str(tmp_path))
    assert ops.period_users(users).count() == ops.trailing_users(users, {"dau": 1}).count() == 0
