"""Forecasting and impact jobs over many daily series at once.

Spark reduces the events to long series frames ``(keys..., date, y[, x])``;
each series (or each backtest fold of a series) is one group of a grouped
``applyInPandas`` call, so thousands of series fit in parallel and no group
holds more than one series' days. Days are filled to the calendar inside
each group, so no grid of keys times days is ever materialised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import ratio
from feedpulse.operators import forecast_models as fm
from feedpulse.operators.common import join_same, spread_groups, with_row

MIN_NONZERO_DAYS = 14


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _calendar_fill(pdf: pd.DataFrame, first, last, value: str, fill) -> pd.DataFrame:
    days = pd.date_range(pd.Timestamp(first), pd.Timestamp(last), freq="D")
    idx = pd.to_datetime(pdf["date"])
    s = pd.Series(pdf[value].to_numpy(dtype=float), index=idx)
    s = s.groupby(level=0).sum() if s.index.has_duplicates else s
    return pd.DataFrame({"date": days, value: s.reindex(days, fill_value=fill).to_numpy()})


def forecast(series: DataFrame, keys: Sequence[str] = (), horizon: int = 28, season: int = 7,
             damping: float = 0.8, draws: int = 1000, regressor: str | None = None,
             first=None, last=None, fill: float = 0.0,
             min_nonzero_days: int | None = None) -> DataFrame:
    """DLT forecast of every series in ``series`` (columns keys, date, y and
    optionally the regressor) for ``horizon`` days after ``last``.

    ``first``/``last`` bound the calendar each series is filled to (default:
    its own first and last date); missing days get ``fill`` (the regressor
    gets 0). The regressor is 0 on future days. Output: keys, date,
    prediction, lower, upper, coef, status ('ok' or 'too_short'; a short
    series gets null values and never fails the job).
    """
    keys = list(keys)
    cols = [*keys, "date", "y"] + ([regressor] if regressor else [])
    s = series.select(*cols)
    bounds = s.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    if first is not None:
        bounds = bounds.withColumn("_first", F.lit(str(first)).cast("date"))
    if last is not None:
        bounds = bounds.withColumn("_last", F.lit(str(last)).cast("date"))
    s = with_row(s, bounds)
    schema = T.StructType(_key_fields(series, keys) + [
        T.StructField("date", T.DateType()), T.StructField("prediction", T.DoubleType()),
        T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
        T.StructField("coef", T.DoubleType()), T.StructField("status", T.StringType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = [pdf[k].iloc[0] for k in keys]
        first_d, last_d = pdf["_first"].iloc[0], pdf["_last"].iloc[0]
        y = _calendar_fill(pdf, first_d, last_d, "y", fill)
        x = None
        if regressor:
            x = _calendar_fill(pdf.rename(columns={regressor: "_x"}), first_d, last_d, "_x",
                               0.0)["_x"].to_numpy()
        future = pd.date_range(pd.Timestamp(last_d) + pd.Timedelta(days=1), periods=horizon)
        yv = y["y"].to_numpy(dtype=float)
        short = min_nonzero_days is not None and int((yv != 0).sum()) < min_nonzero_days
        if short or len(yv) < 3:
            out = pd.DataFrame({"date": future.date, "prediction": np.nan, "lower": np.nan,
                                "upper": np.nan, "coef": np.nan, "status": "too_short"})
        else:
            try:
                model = fm.fit_dlt(yv, x, season, damping)
                pred, lo, hi = fm.forecast_dlt(model, horizon, None, draws,
                                               fm.series_seed(*key_vals, "forecast"))
                coef, status = fm.regressor_coef(model), "ok"
            except (ArithmeticError, ValueError, np.linalg.LinAlgError):
                # one series without a fit leaves the others as they are
                pred = lo = hi = coef = None
                status = "failed"
            out = pd.DataFrame({"date": future.date, "prediction": np.nan if pred is None else pred,
                                "lower": np.nan if lo is None else lo,
                                "upper": np.nan if hi is None else hi,
                                "coef": np.nan if coef is None else coef, "status": status})
        for k, v in zip(keys, key_vals):
            out.insert(keys.index(k), k, v)
        return out[[f.name for f in schema.fields]]

    if not keys:
        # a single series: one group
        s = s.withColumn("_all", F.lit(1))
        return s.groupBy("_all").applyInPandas(lambda p: run(p.drop(columns=["_all"])), schema)
    return spread_groups(s, keys).groupBy(*keys).applyInPandas(run, schema)


def folds(n_days: int, min_train: int, step: int, horizon: int) -> int:
    """Number of expanding-window folds of a series of ``n_days`` days."""
    return max(0, (n_days - min_train - horizon) // step + 1)


def backtest(series: DataFrame, model: str = "plain", regressor: str | None = None,
             min_train: int = 7, step: int = 1, horizon: int = 28, season: int = 7,
             damping: float = 0.8, keys: Sequence[str] = ()) -> DataFrame:
    """Expanding-window backtest of the DLT forecast of calendar-filled
    series (keys, date, y[, regressor]).

    Fold f trains on the first min_train + f*step days and predicts the next
    ``horizon``. One group per series: the series is smoothed once, and every
    fold's model is taken from the state on its last training day, so no fold
    can use data after its train_end.

    A missing value in the training days takes the one before it (the first
    ones the one after); a fold without any value, or without a fit, predicts null.
    """
    keys = list(keys)
    s = series.select(*keys, "date", "y", *([regressor] if regressor else []))
    schema = T.StructType(_key_fields(series, keys) + [
        T.StructField("model", T.StringType()), T.StructField("fold", T.IntegerType()),
        T.StructField("date", T.DateType()), T.StructField("train_end", T.DateType()),
        T.StructField("predicted", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        date = pdf["date"].to_numpy()
        day = (pd.to_datetime(pdf["date"]) - pd.Timestamp(date[0])).dt.days.to_numpy()
        filled = pd.Series(pdf["y"].to_numpy(dtype=float)).ffill()
        known = int(filled.isna().sum())  # rows before the first value
        y = filled.bfill().to_numpy()
        x = pdf[regressor].to_numpy(dtype=float) if regressor else None
        # rows up to the end of each fold's training days, and of its test days
        ends = [np.searchsorted(day, [min_train + f * step, min_train + f * step + horizon])
                for f in range(folds(len(pdf), min_train, step, horizon))]
        fitted = iter(fm.fit_dlt_folds(y, x, [int(n) for n, _ in ends if n > known], season, damping)
                      if ends and ends[-1][0] > known else [])
        parts = [pd.DataFrame(columns=schema.names, dtype=object)]
        for fold, (n, end) in enumerate(ends):
            m = next(fitted) if n > known else None
            pred = np.nan if m is None else fm.forecast_dlt(m, end - n, None if x is None else x[n:end], draws=1)[0]
            parts.append(pd.DataFrame({**{k: pdf[k].iloc[0] for k in keys}, "model": model, "fold": fold,
                                       "date": date[n:end], "train_end": date[n - 1], "predicted": pred}))
        return pd.concat(parts[1:] or parts)[schema.names]

    return (spread_groups(s, keys) if keys else s).groupBy(*keys).applyInPandas(run, schema)


def with_actuals(bt: DataFrame, series: DataFrame) -> DataFrame:
    """Attach the actual series value to every backtest row."""
    return (bt.join(series.select("date", F.col("y").cast("bigint").alias("actual")), "date")
              .select("model", "fold", "date", "train_end", "actual", "predicted"))


def scores(bt: DataFrame, series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """SMAPE, WMAPE, MAPE, MSE, MAE and RMSSE per series and model over all
    test rows with an actual and a predicted value.

    RMSSE scales by the mean squared day-to-day difference of the series.
    """
    keys = list(keys)
    y = F.col("y").cast("double")
    diffs = series.select(*keys, (
        y - F.lag(y).over(Window.partitionBy(*keys).orderBy("date"))).alias("_d"))  # a row per day
    scale = diffs.groupBy(*keys).agg(F.avg(F.col("_d") * F.col("_d")).alias("_scale"))
    p = F.col("predicted")
    a = F.when(p.isNotNull(), F.col("actual").cast("double"))
    e = a - p
    agg = bt.groupBy(*keys, "model").agg(
        F.avg(F.when((F.abs(a) + F.abs(p)) != 0, 2 * F.abs(e) / (F.abs(a) + F.abs(p))))
        .alias("smape"),
        ratio(F.sum(F.abs(e)), F.sum(F.abs(a))).alias("wmape"),
        F.avg(F.when(a != 0, F.abs(e / a))).alias("mape"),
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))
    scaled = join_same(agg, scale, keys) if keys else with_row(agg, scale)
    return scaled.select(*keys, "model", "smape", "wmape", "mape", "mse", "mae",
                         F.sqrt(ratio("mse", "_scale")).alias("rmsse"))


def study(bt: DataFrame, series: DataFrame, keys: Sequence[str], base: str = "plain") -> DataFrame:
    """Folds, test rows, mean actual value and scores per series and model, and
    whether the model has the series' lowest SMAPE (``base`` on a tie; null without scores).

    ``bt`` are backtest rows with their actual values.
    """
    keys = list(keys)
    sizes = bt.groupBy(*keys, "model").agg(
        F.count_distinct("fold").cast("int").alias("folds"), F.count("actual").alias("test_rows"),
        F.avg("actual").alias("mean_actual"))
    place = F.when(F.col("smape").isNotNull(), F.struct("smape", F.col("model") != base, "model"))
    best = place == F.min(place).over(Window.partitionBy(*keys))
    return join_same(sizes, scores(bt, series, keys), [*keys, "model"]).withColumn("best", best)


SCORE_NAMES = ["smape", "wmape", "mape", "mse", "mae", "rmsse"]


def compare_models(sc: DataFrame, base: str = "plain", other: str = "campaign",
                   places: int = 2) -> DataFrame:
    """Scores of two models side by side, rounded half to even, with the
    unrounded difference (other minus base) and which one is better."""
    from feedpulse.functions.columns import round_half_even
    long = sc.unpivot(["model"], SCORE_NAMES, "metric", "value")
    wide = long.groupBy("metric").pivot("model", [base, other]).agg(F.first("value"))
    diff = F.col(other) - F.col(base)
    return wide.select(
        "metric", round_half_even(base, places).alias(base),
        round_half_even(other, places).alias(other), diff.alias("diff"),
        F.when(diff < 0, other).when(diff > 0, base).otherwise("tie").alias("better"))


def causal_impact(series: DataFrame, pre_start, pre_end, post_start, post_end,
                  keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Counterfactual of each series from a local level model fitted on the
    pre-period; per post-period day: actual, predicted, 95% interval, point
    and cumulative effect, and the relative effect of the whole period."""
    keys = list(keys)
    pre = series.where(F.col("date").between(F.lit(str(pre_start)).cast("date"),
                                             F.lit(str(pre_end)).cast("date")))
    post = series.where(F.col("date").between(F.lit(str(post_start)).cast("date"),
                                              F.lit(str(post_end)).cast("date")))
    tagged = (pre.withColumn("_post", F.lit(False))
                 .unionByName(post.withColumn("_post", F.lit(True))))
    schema = T.StructType(_key_fields(series, keys) + [
        T.StructField("date", T.DateType()), T.StructField("predicted", T.DoubleType()),
        T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType())])
    n_post = (dt.date.fromisoformat(str(post_end)) - dt.date.fromisoformat(str(post_start))).days + 1

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = [pdf[k].iloc[0] for k in keys]
        pre_y = pdf[~pdf["_post"]].sort_values("date")["y"].to_numpy(dtype=float)
        days = pd.date_range(pd.Timestamp(str(post_start)), periods=n_post).date
        if len(pre_y) == 0 or np.isnan(pre_y).all():
            pred = lo = hi = np.full(n_post, np.nan)
        else:
            m = fm.fit_local_level(pre_y)
            pred, lo, hi = fm.forecast_local_level(m, n_post)
        out = pd.DataFrame({"date": days, "predicted": pred, "lower": lo, "upper": hi})
        for i, (k, v) in enumerate(zip(keys, key_vals)):
            out.insert(i, k, v)
        return out

    fitted = spread_groups(tagged, keys).groupBy(*keys).applyInPandas(run, schema)
    joined = fitted.join(post.select(*keys, "date", F.col("y").cast("double").alias("actual")),
                         [*keys, "date"], "left")
    eff = F.col("actual") - F.col("predicted")
    w = (Window.partitionBy(*keys).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    tot = Window.partitionBy(*keys)
    return joined.select(
        *keys, "date", "actual", "predicted", "lower", "upper", eff.alias("point_effect"),
        F.sum(eff).over(w).alias("cum_effect"),
        ratio(F.sum(eff).over(tot), F.sum(F.when(eff.isNotNull(), F.col("predicted"))).over(tot))
        .alias("rel_effect"))


def long_term_effect(series: DataFrame, history_end, horizon: int = 21, season: int = 7,
                     keys: Sequence[str] = ("metric",), damping: float = 0.8) -> DataFrame:
    """Forecast each series from its history up to ``history_end`` across the
    next ``horizon`` days and place the actual values against the 5-95%
    interval: 'above', 'within' or 'below'."""
    keys = list(keys)
    hist = series.where(F.col("date") <= F.lit(str(history_end)).cast("date"))
    fc = _forecast_skip_missing(hist, keys, horizon, season, damping)
    actual = series.select(*keys, "date", F.col("y").cast("double").alias("actual"))
    a = F.col("actual")
    pos = (F.when(a.isNull(), F.lit(None))
            .when(a > F.col("upper"), "above").when(a < F.col("lower"), "below")
            .otherwise("within"))
    return (fc.join(actual, [*keys, "date"], "left")
              .select(*keys, "date", "actual", "prediction", "lower", "upper",
                      pos.alias("position")))


def _forecast_skip_missing(hist: DataFrame, keys, horizon, season, damping) -> DataFrame:
    """DLT forecast of series that may hold nulls (ratios on empty days):
    missing values are filled by carrying the previous value forward."""
    schema = T.StructType(_key_fields(hist, keys) + [
        T.StructField("date", T.DateType()), T.StructField("prediction", T.DoubleType()),
        T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = [pdf[k].iloc[0] for k in keys]
        pdf = pdf.sort_values("date")
        y = pd.Series(pdf["y"].to_numpy(dtype=float)).ffill().bfill().to_numpy()
        last = pd.Timestamp(pdf["date"].iloc[-1])
        m = fm.fit_dlt(y, None, season, damping)
        pred, lo, hi = fm.forecast_dlt(m, horizon, None, 1000,
                                       fm.series_seed(*key_vals, "long_term"))
        days = pd.date_range(last + pd.Timedelta(days=1), periods=horizon).date
        out = pd.DataFrame({"date": days, "prediction": pred, "lower": lo, "upper": hi})
        for i, (k, v) in enumerate(zip(keys, key_vals)):
            out.insert(i, k, v)
        return out

    return spread_groups(hist, keys).groupBy(*keys).applyInPandas(run, schema)
