"""Forecasting and impact jobs on daily series derived from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_date
from feedpulse.operators import forecast as fc
from feedpulse.operators import metrics
from feedpulse.operators.calendar import calendar, day_span
from feedpulse.operators.common import join_same, with_row
from feedpulse.session import scratch_dir
from feedpulse.sources.sinks import save_table
from feedpulse.sources.tables import load_tables

HORIZON = 28
CAMPAIGN_PRE = ("2024-04-01", "2024-04-11")
CAMPAIGN_POST = ("2024-04-12", "2024-04-18")
IMPACT_METRICS = ["posts", "views", "likes", "dau", "ctr"]


def _dau_series(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return (metrics.daily_active_users(t.feed, t.campaigns, "flashmob")
            .select("date", F.col("users").alias("y"), "flashmob"))


def future_frame(spark: SparkSession, folder: str, periods: int = HORIZON, fill: int = 0
                 ) -> DataFrame:
    """The days after the DAU series, with the campaign regressor set."""
    t = load_tables(spark, folder)
    span = day_span(t.feed)
    return span.select(
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", periods)))
        .alias("date"), F.lit(fill).cast("int").alias("flashmob"))


FUTURE_FRAME_SQL = """
SELECT CAST(unnest(generate_series(CAST(max(time) AS DATE) + 1, CAST(max(time) AS DATE) + 28,
                                   INTERVAL 1 DAY)) AS DATE) AS date,
       CAST(0 AS INTEGER) AS flashmob
FROM feed_actions
"""


def dau_forecast(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """DLT forecast of feed DAU with a 5-95% interval."""
    out = fc.forecast(_dau_series(spark, folder).select("date", "y"), horizon=horizon)
    return out.select("date", "prediction", "lower", "upper")


def dau_forecast_with_campaign(spark: SparkSession, folder: str, horizon: int = HORIZON
                               ) -> DataFrame:
    """DLT forecast of feed DAU with the flashmob flag as a regressor."""
    out = fc.forecast(_dau_series(spark, folder), horizon=horizon, regressor="flashmob")
    return out.select("date", "prediction", "lower", "upper", "coef")


def forecast_backtest(spark: SparkSession, folder: str, min_train: int = 7, step: int = 1,
                      horizon: int = HORIZON) -> DataFrame:
    """Expanding-window backtest of the plain and the campaign DAU models."""
    series = _dau_series(spark, folder)
    plain = fc.backtest(series, "plain", None, min_train, step, horizon)
    camp = fc.backtest(series, "campaign", "flashmob", min_train, step, horizon)
    return fc.with_actuals(plain.unionByName(camp), series)


def forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Error scores of each backtested model."""
    series = _dau_series(spark, folder)
    return fc.scores(forecast_backtest(spark, folder), series)


def forecast_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Plain and campaign scores side by side, rounded to two places."""
    return fc.compare_models(forecast_scores(spark, folder))


def dau_forecast_study(spark: SparkSession, folder: str) -> DataFrame:
    """Both DAU models backtested and compared, with the campaign effect the
    campaign model finds on the full history."""
    comp = forecast_model_comparison(spark, folder)
    coef = dau_forecast_with_campaign(spark, folder).agg(F.first("coef").alias("campaign_coef"))
    return with_row(comp, coef)


def multi_segment_forecast(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """DAU forecasts for every (os, source, country) segment in one job."""
    t = load_tables(spark, folder)
    keys = ["os", "source", "country"]
    span = day_span(t.feed).first()
    daily = (t.feed.groupBy(*keys, event_date().alias("date"))
             .agg(F.count_distinct("user_id").alias("y")))
    out = fc.forecast(daily, keys, horizon=horizon, first=span["first_day"],
                      last=span["last_day"], min_nonzero_days=fc.MIN_NONZERO_DAYS)
    return out.select(*keys, "date", "prediction", "lower", "upper", "status")


def segment_forecast_study(spark: SparkSession, folder: str, path: str | None = None,
                           min_train: int = 7, step: int = 1, horizon: int = HORIZON) -> DataFrame:
    """Both forecast models backtested for seven metrics in every (os, source)
    segment, with the better one of each series.

    The daily series and every test row with its actual and predicted value
    are kept under ``path`` as the tables ``series`` and ``test_rows``. A
    history too short for a single fold gives no rows.
    """
    t = load_tables(spark, folder)
    segment = ["os", "source", "metric"]
    target = path or scratch_dir(spark, "segment_forecast_study")
    series = metrics.with_campaign_flag(metrics.segment_series(t.feed, t.messages), t.campaigns, "flashmob",
                                        day_span(t.feed, t.messages))
    series = save_table(series, f"{target}/series")
    tested = [fc.backtest(series, model, regressor, min_train, step, horizon, keys=segment)
              for model, regressor in (("plain", None), ("campaign", "flashmob"))]
    actual = series.select(*segment, "date", F.col("y").alias("actual"))
    rows = save_table(join_same(tested[0].unionByName(tested[1]), actual, [*segment, "date"]), f"{target}/test_rows")
    return fc.study(rows, series, segment).select(
        *segment, "model", "folds", "test_rows", "mean_actual", *fc.SCORE_NAMES, "best")


def impact_series(spark: SparkSession, folder: str) -> DataFrame:
    """Long daily series (metric, date, y) of posts, views, likes, dau and
    ctr, calendar-filled: counts 0, ctr null on days without views."""
    t = load_tables(spark, folder)
    kpis = metrics.daily_feed_kpis(t.feed)
    posts = metrics.daily_active_posts(t.feed)
    days = calendar(day_span(t.feed))
    wide = (days.join(posts, "date", "left").join(kpis, "date", "left")
                .fillna(0, subset=["posts", "views", "likes", "dau"])
                .select("date", *[F.col(m).cast("double").alias(m) for m in IMPACT_METRICS]))
    return wide.unpivot(["date"], IMPACT_METRICS, "metric", "y")


def campaign_causal_impact(spark: SparkSession, folder: str, pre=CAMPAIGN_PRE,
                           post=CAMPAIGN_POST) -> DataFrame:
    """The flashmob's daily and cumulative effect on five metrics."""
    return fc.causal_impact(impact_series(spark, folder), pre[0], pre[1], post[0], post[1])


def campaign_long_term_effect(spark: SparkSession, folder: str, history_end=CAMPAIGN_PRE[1],
                              horizon: int = 21, season: int = 7) -> DataFrame:
    """Forecast from before the flashmob across 21 days against actuals."""
    return fc.long_term_effect(impact_series(spark, folder), history_end, horizon, season)


def campaign_impact_study(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric: the campaign's relative and total effect against the
    counterfactual, and how the 21 days from its start sit against the
    forecast made before it (days above, within and below), split into the
    campaign days and the days after."""
    ci = campaign_causal_impact(spark, folder)
    summary = ci.groupBy("metric").agg(
        F.first("rel_effect").alias("rel_effect"),
        F.sum("point_effect").alias("total_effect"))
    lt = campaign_long_term_effect(spark, folder)
    after = F.col("date") > F.lit(CAMPAIGN_POST[1]).cast("date")
    pos = lt.groupBy("metric").agg(
        F.count_if(~after & (F.col("position") == "above")).alias("campaign_days_above"),
        F.count_if(after & (F.col("position") == "above")).alias("after_days_above"),
        F.count_if(after & (F.col("position") == "within")).alias("after_days_within"),
        F.count_if(after & (F.col("position") == "below")).alias("after_days_below"))
    return summary.join(pos, "metric", "left").withColumn(
        "effect_lasts", F.col("after_days_above") > F.col("after_days_within")
        + F.col("after_days_below"))
