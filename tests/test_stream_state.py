"""Stream state by day: nothing lost or added twice, few folders, no other day read."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.streaming.state import DayState

SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("views", T.LongType()),
                       T.StructField("day", T.DateType())])
DAYS = [dt.date(2024, 3, 2), dt.date(2024, 3, 3)]


def new_state(spark, path) -> DayState:
    return DayState(spark, str(path), SCHEMA, "day",
                    lambda rows: rows.groupBy("day", "user_id").agg(F.sum("views").alias("views")), merge_after=3)


def test_merged_state_survives_restarts_and_repeated_batches(spark, tmp_path):
    state, want = new_state(spark, tmp_path), {}
    for batch in range(9):
        # the second day comes with every third batch only
        rows = [(u, batch + 1, d) for d in DAYS[:2 if batch % 3 == 0 else 1] for u in (1, batch)] + [(1, 1, None)]
        for user, views, day in rows[:-1]:
            want[day, user] = want.get((day, user), 0) + views
        df = spark.createDataFrame(rows, SCHEMA)
        assert sorted(state.add(df, batch)) == sorted({r[2] for r in rows[:-1]})
        if batch in (3, 4, 7):  # the run stops before the batch is done and starts again
            state = new_state(spark, tmp_path)
            state.add(df, batch)
        found = state.read(DAYS, batch).groupBy("day", "user_id").agg(F.sum("views")).collect()
        assert {(r[0], r[1]): r[2] for r in found} == want
        assert all(len(state._current(day, batch)) <= 4 for day in DAYS)
    left = os.listdir(tmp_path / f"day={DAYS[0]}")
    assert len(left) < 9


def test_only_asked_days_are_read(spark, tmp_path):
    state = new_state(spark, tmp_path)
    assert state.read(DAYS, 0).count() == 0
    state.add(spark.createDataFrame([(1, 1, d) for d in DAYS], SCHEMA), 0)
    files = state.read(DAYS[:1], 0).inputFiles()
    assert files and all(f"day={DAYS[0]}" in f for f in files)
    assert state.add(spark.createDataFrame([], SCHEMA), 1) == []


def test_state_in_the_older_layout_is_refused(spark, tmp_path):
    (tmp_path / "batch_id=0").mkdir()
    with pytest.raises(ValueError, match="older layout"):
        new_state(spark, tmp_path)
