"""Arms, series and experiments at the edge: no views, no change, no days."""

from __future__ import annotations

import datetime as dt

from feedpulse.operators import experiments as ex
from feedpulse.operators import forecast as fc
from feedpulse.operators.resampling import bootstrap_interval, poisson_bootstrap
from feedpulse.sources.sinks import export_csv

DAY = dt.date(2024, 4, 1)


def test_experiments_without_days_or_views(spark):
    feed = spark.createDataFrame(
        [(dt.datetime(2024, 4, 1, h), u, 1, a, g, os) for h, u, a, g, os in
         [(1, 1, "view", 1, "iOS"), (2, 1, "like", 1, "iOS"), (1, 2, "view", 2, "iOS"), (3, 3, "like", 1, "Android"),
          (4, 4, "like", 2, "Android")]],
        "time timestamp, user_id long, post_id long, action string, exp_group int, os string")
    experiments = spark.createDataFrame(
        [(1, 1, 2, DAY, DAY), (2, 1, 2, DAY, DAY - dt.timedelta(days=3))],
        "experiment_id long, control_group int, treatment_group int, start_date date, end_date date")
    assert {r.experiment_id for r in ex.experiment_units(feed, experiments).collect()} == {1}
    rows = {(r.segment, r.test): (r.n_control, r.n_treatment)
            for r in ex.experiment_summary(feed, experiments).collect()}
    assert set(rows) == {(s, t) for s in ("all", "iOS", "Android") for t in ("ttest", "mannwhitney")}
    assert rows["Android", "mannwhitney"] == (0, 0) and rows["iOS", "mannwhitney"] == (1, 1)


def test_arm_without_views_has_no_interval(spark):
    units = spark.createDataFrame([(1, 1, 0, 0), (2, 2, 5, 1)], "exp_group int, user_id long, views long, likes long")
    row = bootstrap_interval(poisson_bootstrap(units, 1, 2, 20), units, 1, 2).first()
    assert row.point is None and row.lower is None


def test_series_of_zeros_and_flat_series(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(30)]
    series = spark.createDataFrame([(m, d, float(y)) for m, y in (("none", 0), ("some", 7)) for d in days],
                                   "metric string, date date, y double")
    out = fc.causal_impact(series, days[0], days[19], days[20], days[-1]).collect()
    assert len(out) == 20 and {r.rel_effect for r in out if r.metric == "none"} == {None}
    assert all(abs(r.rel_effect) < 1e-6 for r in out if r.metric == "some")
    tested = spark.createDataFrame([("plain", 0.0, 0.0)], "model string, actual double, predicted double")
    score = fc.scores(tested, series.where("metric = 'some'")).first()
    assert score.wmape is None and score.rmsse is None and score.mae == 0


def test_export_is_one_named_file(spark, tmp_path):
    path = tmp_path / "days.csv"
    for n in (3, 2):  # a second export takes the place of the first
        export_csv(spark.range(n).orderBy("id").repartition(2).orderBy("id"), str(path))
    assert path.is_file() and path.read_text().split() == ["id", "0", "1"]
    assert [p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")] == ["days.csv"]
