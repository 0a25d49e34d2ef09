"""Forecasting and impact: planted signals are recovered, folds never see
their future, scores match their formulas."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import forecast as fc
from feedpulse.operators import forecast_models as fm

START = dt.date(2024, 3, 2)


def _series(spark, segments=6, days=79, step=None, seed=0):
    # made-up daily series: trend, weekly season and noise per segment
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(segments):
        phase = s
        for t in range(days):
            y = 200 + 0.8 * t + 25 * math.sin(2 * math.pi * (t + phase) / 7) + rng.normal(0, 3)
            if step and t >= step[0]:
                y += step[1]
            rows.append((s, START + dt.timedelta(days=t), float(y)))
    return spark.createDataFrame(rows, "seg int, date date, y double")


def test_forecast_recovers_weekly_pattern(spark):
    days = 79
    out = fc.forecast(_series(spark, days=days), keys=["seg"], horizon=28).toPandas()
    assert len(out) == 6 * 28 and (out["status"] == "ok").all()
    assert (out["lower"] <= out["prediction"]).all() and (out["prediction"] <= out["upper"]).all()
    for s, g in out.groupby("seg"):
        g = g.sort_values("date")
        t = np.array([(d - START).days for d in g["date"]])
        season = np.sin(2 * np.pi * (t + s) / 7)
        detrended = g["prediction"].to_numpy() - np.polyval(
            np.polyfit(t, g["prediction"].to_numpy(), 1), t)
        assert np.corrcoef(detrended, season)[0, 1] > 0.8
        width = (g["upper"] - g["lower"]).to_numpy()
        assert width[-7:].mean() >= width[:7].mean()


def test_short_segment_is_flagged_not_failed(spark):
    rows = [(1, START + dt.timedelta(days=i), 5.0) for i in range(5)]
    df = spark.createDataFrame(rows, "seg int, date date, y double")
    out = fc.forecast(df, ["seg"], horizon=3, first=START, last=START + dt.timedelta(days=30),
                      min_nonzero_days=14).collect()
    assert {r["status"] for r in out} == {"too_short"}
    assert all(r["prediction"] is None for r in out)


def test_regressor_effect_is_recovered_and_dropped_when_constant(spark):
    rng = np.random.default_rng(3)
    rows = []
    for t in range(79):
        flag = 1 if 40 <= t < 47 else 0
        rows.append((START + dt.timedelta(days=t), 100 + 0.5 * t + 40 * flag + rng.normal(0, 2),
                     flag))
    df = spark.createDataFrame(rows, "date date, y double, flag int")
    coef = fc.forecast(df, regressor="flag", horizon=5).first()["coef"]
    assert coef == pytest.approx(40, abs=8)
    const = df.withColumn("flag", F.lit(0))
    assert fc.forecast(const, regressor="flag", horizon=5).first()["coef"] is None


def test_backtest_folds_never_see_their_future(spark):
    series = _series(spark, segments=1).where("seg = 0").select("date", "y")
    bt = fc.backtest(series, min_train=7, step=1, horizon=28).toPandas()
    assert bt["fold"].nunique() == fc.folds(79, 7, 1, 28) == 45
    cut = START + dt.timedelta(days=40)
    changed = series.withColumn("y", F.when(F.col("date") >= F.lit(cut), F.lit(1e6))
                                .otherwise(F.col("y")))
    bt2 = fc.backtest(changed, min_train=7, step=1, horizon=28).toPandas()
    early = bt["train_end"] < cut
    a = bt[early].sort_values(["fold", "date"])["predicted"].to_numpy()
    b = bt2[bt2["train_end"] < cut].sort_values(["fold", "date"])["predicted"].to_numpy()
    assert len(a) > 0 and np.allclose(a, b)
    first = bt[bt["fold"] == 0]
    assert first["train_end"].iloc[0] == START + dt.timedelta(days=6)
    assert len(first) == 28


def test_backtest_of_many_series_equals_each_alone(spark):
    series = _series(spark, segments=2, days=40).withColumn("seg", F.when(F.col("seg") == 1, 1))
    empty = series.where("seg is null").withColumns({"seg": F.lit(2), "y": F.lit(None).cast("double")})
    series = series.unionByName(empty)
    together = fc.backtest(series, keys=["seg"]).toPandas()
    assert len(together) == 3 * 6 * 28
    alone = fc.backtest(series.where("seg is null").select("date", "y")).toPandas()
    by = ["fold", "date"]
    assert np.allclose(together[together["seg"].isna()].sort_values(by)["predicted"], alone.sort_values(by)["predicted"])
    assert together[together["seg"] == 2]["predicted"].isna().all()


def test_study_names_the_better_model_and_keeps_series_without_fit(spark):
    rows = [(seg, model, 0, START + dt.timedelta(days=i), a, None if seg == "no fit" else a + off)
            for seg, off_plain, off_camp in ((None, 2.0, 1.0), ("tie", 1.0, 1.0), ("no fit", 0.0, 0.0))
            for model, off in (("plain", off_plain), ("campaign", off_camp)) for i, a in enumerate((10.0, 20.0))]
    bt = spark.createDataFrame(rows, "seg string, model string, fold int, date date, actual double, predicted double")
    series = bt.where("model = 'plain'").select("seg", "date", F.col("actual").alias("y"))
    got = {(r.seg, r.model): r for r in fc.study(bt, series, ["seg"]).collect()}
    assert {k: r.best for k, r in got.items()} == {
        (None, "plain"): False, (None, "campaign"): True, ("tie", "plain"): True, ("tie", "campaign"): False,
        ("no fit", "plain"): None, ("no fit", "campaign"): None}
    row = got[None, "plain"]
    assert (row.folds, row.test_rows, row.mean_actual, row.mae, row.rmsse) == (1, 2, 15.0, 2.0, 0.2)
    assert got["no fit", "plain"].test_rows == 2 and got["no fit", "plain"].smape is None


def test_scores_match_formulas(spark):
    rows = [("m", 0, START + dt.timedelta(days=i), START, a, p)
            for i, (a, p) in enumerate([(10, 12.0), (20, 18.0), (0, 1.0), (30, 33.0)])]
    bt = spark.createDataFrame(
        rows, "model string, fold int, date date, train_end date, actual bigint, predicted double")
    series = spark.createDataFrame([(START + dt.timedelta(days=i), float(v))
                                    for i, v in enumerate([10, 20, 0, 30])], "date date, y double")
    r = fc.scores(bt, series).first()
    a = np.array([10, 20, 0, 30.0])
    p = np.array([12, 18, 1, 33.0])
    e = a - p
    assert r["smape"] == pytest.approx(np.mean(2 * abs(e) / (abs(a) + abs(p))))
    assert r["wmape"] == pytest.approx(abs(e).sum() / abs(a).sum())
    assert r["mape"] == pytest.approx(np.mean(abs(e[a != 0] / a[a != 0])))
    assert r["mse"] == pytest.approx(np.mean(e * e))
    assert r["mae"] == pytest.approx(np.mean(abs(e)))
    scale = np.mean(np.diff(a) ** 2)
    assert r["rmsse"] == pytest.approx(math.sqrt(np.mean(e * e) / scale))


def test_compare_models_rounds_and_picks(spark):
    sc = spark.createDataFrame(
        [("plain", 0.125, 0.2, 0.3, 4.0, 2.0, 1.0), ("campaign", 0.135, 0.1, 0.3, 5.0, 1.0, 1.0)],
        "model string, smape double, wmape double, mape double, mse double, mae double,"
        " rmsse double")
    got = {r["metric"]: r for r in fc.compare_models(sc).collect()}
    assert got["smape"]["plain"] == 0.12 and got["smape"]["campaign"] == 0.14
    assert got["smape"]["better"] == "plain"
    assert got["wmape"]["better"] == "campaign"
    assert got["mape"]["better"] == "tie"


def _impact_series(spark, step):
    rng = np.random.default_rng(9)
    rows = []
    for t in range(18):
        y = 100 + rng.normal(0, 2) + (step if t >= 11 else 0)
        rows.append(("m", START + dt.timedelta(days=t), float(y)))
    return spark.createDataFrame(rows, "metric string, date date, y double")


def test_causal_impact_recovers_a_step(spark):
    pre_end = START + dt.timedelta(days=10)
    post = (START + dt.timedelta(days=11), START + dt.timedelta(days=17))
    out = fc.causal_impact(_impact_series(spark, 30.0), START, pre_end, *post).toPandas()
    assert len(out) == 7
    assert out["rel_effect"].iloc[0] == pytest.approx(0.3, abs=0.08)
    out = out.sort_values("date")
    width = (out["upper"] - out["lower"]).to_numpy()
    assert (np.diff(width) >= -1e-9).all()
    assert ((out["lower"] <= out["predicted"]) & (out["predicted"] <= out["upper"])).all()
    assert out["cum_effect"].iloc[-1] == pytest.approx(out["point_effect"].sum())


def test_causal_impact_flat_series_shows_no_effect(spark):
    pre_end = START + dt.timedelta(days=10)
    post = (START + dt.timedelta(days=11), START + dt.timedelta(days=17))
    out = fc.causal_impact(_impact_series(spark, 0.0), START, pre_end, *post).toPandas()
    assert abs(out["rel_effect"].iloc[0]) < 0.05
    inside = ((out["actual"] >= out["lower"]) & (out["actual"] <= out["upper"])).mean()
    assert inside >= 0.8


def test_local_level_fit_tracks_level():
    y = np.full(30, 50.0) + np.random.default_rng(1).normal(0, 1, 30)
    m = fm.fit_local_level(y)
    pred, lo, hi = fm.forecast_local_level(m, 5)
    assert pred[0] == pytest.approx(50, abs=1.5)
    assert (hi - lo)[-1] >= (hi - lo)[0]


@pytest.mark.parametrize("flag", [False, True], ids=["plain", "regressor"])
def test_models_of_all_folds_equal_separate_fits(flag):
    rng, t = np.random.default_rng(5), np.arange(60)
    y = 1e4 + 30 * t + 500 * np.sin(2 * math.pi * t / 7) + rng.normal(0, 200, 60)
    x = ((t > 30) & (t < 38)).astype(float) if flag else None
    lengths = [1, 2, 7, 13, 14, 15, 31, 32, 40, 59, 60]
    for n, model in zip(lengths, fm.fit_dlt_folds(y, x, lengths), strict=True):
        single = fm.fit_dlt(y[:n], None if x is None else x[:n])
        assert [model[k] for k in ("a", "b", "c", "season", "use_x", "n")] == [
            single[k] for k in ("a", "b", "c", "season", "use_x", "n")]
        assert fm.forecast_dlt(model, 28, draws=1)[0] == pytest.approx(fm.forecast_dlt(single, 28, draws=1)[0], rel=1e-9)


def test_backtest_of_short_empty_and_partly_missing_series(spark):
    day = lambda k: START + dt.timedelta(days=k)
    rows = [("short", day(k), 1.0) for k in range(20)] + [("none", day(k), None) for k in range(40)]
    rows += [("late", day(k), 5.0 if k >= 9 else None) for k in range(40)]
    df = spark.createDataFrame(rows, "s string, date date, y double")
    found = fc.backtest(df, keys=["s"]).groupBy("s").agg(F.count_distinct("fold"), F.count("*"), F.collect_set("fold").alias("f"))
    assert {r.s: tuple(r)[1:3] for r in found.collect()} == {"none": (6, 168), "late": (6, 168)}
    known = fc.backtest(df, keys=["s"]).where("predicted is not null")
    assert {(r.s, r.fold) for r in known.collect()} == {("late", f) for f in (3, 4, 5)}
    assert fc.backtest(df.limit(0).drop("s")).count() == 0
