"""Ingestion, the cube table and the streaming jobs: equal to batch, rerun-safe
and restart-safe."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from feedpulse.operators import monitoring as mon
from feedpulse.operators.calendar import day_span, end_days, last_event_day
from feedpulse.plans import storage, streams
from feedpulse.plans import product
from feedpulse.sources.tables import load_tables
from tests.oracle import assert_same


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_matches_sql_and_is_rerun_safe(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    got = storage.ingest_feed_actions(spark, sf001, out_dir=out)
    assert_same(got, storage.INGEST_FEED_ACTIONS_SQL, sf001)
    quarantine = spark.read.parquet(os.path.join(out, "feed_actions_quarantine"))
    total = load_tables(spark, sf001).feed.count()
    assert got.count() + quarantine.count() == total
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) == {"bad_action"}
    n = got.count()
    again = storage.ingest_feed_actions(spark, sf001, out_dir=out)
    assert again.count() == n


def test_ingest_messages_matches_sql(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    got = storage.ingest_message_actions(spark, sf001, out_dir=out)
    assert_same(got, storage.INGEST_MESSAGE_ACTIONS_SQL, sf001)


def test_ingest_rejects_missing_column(spark, tmp_path):
    from feedpulse.sources.tables import SchemaMismatch
    df = spark.createDataFrame([(1, "view")], "user_id bigint, action string")
    df.write.parquet(str(tmp_path / "feed_actions.parquet"))
    with pytest.raises(SchemaMismatch):
        storage.ingest_feed_actions(spark, str(tmp_path), out_dir=str(tmp_path / "out"))


def _split_folder(spark, src, parts=3):
    """Copy the two event tables into folders of several files, in file
    order, so that streams see more than one file."""
    dst = tempfile.mkdtemp(prefix="stream-src-")
    for name in ("feed_actions", "message_actions"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        os.makedirs(os.path.join(dst, f"{name}.parquet"))
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step),
                           os.path.join(dst, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return dst


def _first_files_only(folder, keep):
    """A folder holding only the first ``keep`` files of each table (hard links)."""
    dst = tempfile.mkdtemp(prefix="stream-part-")
    for name in ("feed_actions", "message_actions"):
        os.makedirs(os.path.join(dst, f"{name}.parquet"))
        for f in sorted(os.listdir(os.path.join(folder, f"{name}.parquet")))[:keep]:
            os.link(os.path.join(folder, f"{name}.parquet", f),
                    os.path.join(dst, f"{name}.parquet", f))
    return dst


def _add_rest(folder, partial):
    for name in ("feed_actions", "message_actions"):
        for f in sorted(os.listdir(os.path.join(folder, f"{name}.parquet"))):
            target = os.path.join(partial, f"{name}.parquet", f)
            if not os.path.exists(target):
                os.link(os.path.join(folder, f"{name}.parquet", f), target)


@pytest.fixture(scope="module")
def split_small(spark, sf0001):
    return _split_folder(spark, sf0001)


def test_last_day_of_a_partitioned_table_reads_no_other_day(spark, split_small, tmp_path):
    rows = load_tables(spark, split_small).feed.withColumn("event_date", F.to_date("time"))
    rows.repartition(1).write.partitionBy("event_date").parquet(f"{tmp_path}/feed_actions")
    rows.limit(0).drop("event_date").write.parquet(f"{tmp_path}/feed_actions/event_date=2024-06-01")
    feed = load_tables(spark, str(tmp_path)).feed
    assert last_event_day(feed) == dt.date(2024, 5, 19)
    assert day_span(feed).first().first_day == dt.date(2024, 3, 2)
    read = end_days(feed).select(F.input_file_name().alias("f")).distinct().collect()
    assert len(read) == 2
    assert day_span(feed.limit(0)).first().last_day is None


def test_streaming_ingest_equals_batch_after_restart(spark, split_small, sf0001):
    partial = _first_files_only(split_small, 1)
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.streaming_ingest_feed(spark, partial, work_dir=work, max_files=1)
    _add_rest(split_small, partial)
    got = streams.streaming_ingest_feed(spark, partial, work_dir=work, max_files=1)
    assert_same(got, storage.INGEST_FEED_ACTIONS_SQL, sf0001)


def test_streaming_kpis_equal_batch_after_restart(spark, split_small, sf0001):
    partial = _first_files_only(split_small, 2)
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.streaming_daily_feed_kpis(spark, partial, work_dir=work, max_files=1)
    _add_rest(split_small, partial)
    got = streams.streaming_daily_feed_kpis(spark, partial, work_dir=work, max_files=1)
    assert_same(got, product.DAILY_FEED_KPIS_SQL, sf0001)


def test_streaming_window_metrics_equal_batch(spark, split_small, sf0001):
    partial = _first_files_only(split_small, 1)
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.streaming_window_metrics(spark, partial, work_dir=work, max_files=1)
    _add_rest(split_small, partial)
    got = streams.streaming_window_metrics(spark, partial, work_dir=work, max_files=1)
    assert_same(got, streams.STREAMING_WINDOW_METRICS_SQL, sf0001)


def test_alert_stream_equals_batch_on_closed_windows(spark, split_small, sf0001):
    partial = _first_files_only(split_small, 2)
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.alert_stream(spark, partial, work_dir=work, max_files=1)
    _add_rest(split_small, partial)
    got = streams.alert_stream(spark, partial, work_dir=work, max_files=1)
    t = load_tables(spark, sf0001)
    secs = mon.second_metrics(mon.second_activity(t.feed, t.messages))
    last = t.feed.select("time").unionByName(t.messages.select("time")).agg(F.max("time")).first()[0]
    want = (mon.window_alerts(secs)
            .where(F.col("window_start") + F.expr("INTERVAL 15 MINUTES") <= F.lit(last) + F.expr("INTERVAL 1 SECOND")))
    g, w = _rows(got), _rows(want.select(*got.columns))
    assert len(g) == len(w) and len(g) > 0
    for a, b in zip(g, w):
        assert a[:3] == b[:3]
        assert all(x == pytest.approx(y) for x, y in zip(a[3:], b[3:]) if x is not None)


@pytest.mark.parametrize("job", [
    streams.streaming_window_metrics,
    streams.alert_stream,
    streams.streaming_daily_feed_kpis,
    streams.streaming_ingest_feed,
])
def test_waiting_files_are_taken_in_one_batch(spark, split_small, job, tmp_path):
    job(spark, split_small, str(tmp_path))
    assert {f.name for f in tmp_path.glob("**/commits/[0-9]*")} == {"0"}


def test_alert_window_closes_with_its_last_second(spark):
    """Made-up events: every second of a quarter of an hour on two days, once up to 23:59:59 and once a second less."""
    for missing, found in ((0, True), (1, False)):
        folder, work = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="alerts-work-")
        rows = [(dt.datetime(2024, 3, 2 + day, 23, 45) + dt.timedelta(seconds=s), u, 1, "view", 0, "iOS", None, None, None, None, None)
                for day in (0, 1) for s in range(900 - missing) for u in range(1 + s % 2 + 5 * day)]
        t = load_tables(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001")
        spark.createDataFrame(rows, t.feed.schema).coalesce(1).write.parquet(f"{folder}/feed_actions.parquet")
        t.messages.limit(0).coalesce(1).write.parquet(f"{folder}/message_actions.parquet")
        got = streams.alert_stream(spark, folder, work)
        assert (got.where("window_start = timestamp'2024-03-03 23:45:00'").count() > 0) == found


def test_jobs_prune_day_partitions_of_ingested_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    storage.ingest_feed_actions(spark, sf001, out_dir=out)
    storage.ingest_message_actions(spark, sf001, out_dir=out)
    from feedpulse.operators import metrics as m
    from feedpulse.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, read_table
    feed = read_table(spark, os.path.join(out, "feed_actions"), FEED_ACTIONS)
    msgs = read_table(spark, os.path.join(out, "message_actions"), MESSAGE_ACTIONS)
    assert "event_date" in feed.columns
    df = m.daily_feed_kpis(feed, "2024-04-01", "2024-04-03")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    raw = load_tables(spark, sf001)
    valid = raw.feed.where(F.col("action").isin("view", "like"))
    assert _rows(df) == _rows(m.daily_feed_kpis(valid, "2024-04-01", "2024-04-03"))
    wm = mon.window_metrics(feed, msgs, "2024-04-02 12:00:00")
    assert "PartitionFilters" in wm._jdf.queryExecution().executedPlan().toString()
    assert wm.count() > 0


def test_ingesting_corrected_files_again_leaves_no_old_rows(spark):
    from feedpulse.sources import ingest
    from feedpulse.sources.tables import MESSAGE_ACTIONS
    work = tempfile.mkdtemp(prefix="ingest-again-")
    table, rejected = os.path.join(work, "table"), os.path.join(work, "rejected")

    def load(rows):
        full = [(dt.datetime(2024, 3, day, 12), user, receiver, 0, "iOS", None, None, None, None, None)
                for day, user, receiver in rows]
        ingest.ingest(spark.createDataFrame(full, MESSAGE_ACTIONS), ingest.message_rule(), table, rejected)
        return [sorted(tuple(r) for r in spark.read.schema(s).parquet(p).select("user_id", "receiver_id").collect())
                for p, s in ((table, ingest.MESSAGE_TABLE), (rejected, ingest.MESSAGE_QUARANTINE))]

    assert load([(2, 1, 5), (2, 2, None), (3, 3, 6), (5, 4, 7)]) == [[(1, 5), (3, 6), (4, 7)], [(2, None)]]
    assert load([(2, 1, 5), (2, 2, 8), (3, 3, None)]) == [[(1, 5), (2, 8), (4, 7)], [(3, None)]]
