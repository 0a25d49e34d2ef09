"""Jobs that help to read results: trust in experiments, their effects, and changes of ctr."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import review as ops
from feedpulse.sources.tables import load_tables


def experiment_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the split of every experiment can be trusted, overall and per segment."""
    t = load_tables(spark, folder)
    return ops.experiment_validity(t.feed, t.experiments)


def experiment_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """What every experiment changed in activity, views, likes and messages per user."""
    t = load_tables(spark, folder)
    return ops.experiment_scorecard(t.feed, t.messages, t.experiments)


def ctr_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Which segments and topics moved ctr from one week to the next."""
    t = load_tables(spark, folder)
    return ops.ctr_change(t.feed, t.posts)


CTR_CHANGE_BREAKDOWN_SQL = """
WITH e AS (SELECT CAST(date_trunc('week', time) AS DATE) AS week, action, os, source, country, exp_group, topic
           FROM feed_actions LEFT JOIN posts USING (post_id)),
d AS (SELECT week, action, dimension, coalesce(value, 'unknown') AS value FROM (
      SELECT week, action, 'os' AS dimension, os AS value FROM e UNION ALL SELECT week, action, 'source', source FROM e
      UNION ALL SELECT week, action, 'country', country FROM e UNION ALL SELECT week, action, 'topic', topic FROM e
      UNION ALL SELECT week, action, 'exp_group', CAST(exp_group AS VARCHAR) FROM e)),
w AS (SELECT week, dimension, value, count(*) FILTER (WHERE action = 'view') AS v, count(*) FILTER (WHERE action = 'like') AS l
      FROM d GROUP BY ALL),
t AS (SELECT week, count(*) FILTER (WHERE action = 'view') AS tv, count(*) FILTER (WHERE action = 'like') AS tl FROM e GROUP BY 1),
k AS (SELECT week, dimension, value FROM w UNION SELECT week + 7, dimension, value FROM w),
j AS (SELECT k.*, coalesce(a.v, 0) AS views, a.l / nullif(a.v, 0) AS ctr, coalesce(b.v, 0) AS previous_views,
             b.l / nullif(b.v, 0) AS previous_ctr, ta.tv AS ta, tb.tv AS tb, (ta.tl / ta.tv + tb.tl / tb.tv) / 2 AS overall
      FROM k JOIN t ta ON ta.week = k.week AND ta.tv > 0 JOIN t tb ON tb.week = k.week - 7 AND tb.tv > 0
      LEFT JOIN w a ON (a.week, a.dimension, a.value) = (k.week, k.dimension, k.value)
      LEFT JOIN w b ON (b.week, b.dimension, b.value) = (k.week - 7, k.dimension, k.value)),
c AS (SELECT *, coalesce(ctr, previous_ctr) AS c1, coalesce(previous_ctr, ctr) AS c0, views / ta AS s1, previous_views / tb AS s0
      FROM j WHERE views > 0 OR previous_views > 0)
SELECT week, dimension, value, views, ctr, previous_views, previous_ctr, (s1 + s0) / 2 * (c1 - c0) AS rate_effect,
       (s1 - s0) * ((c1 + c0) / 2 - overall) AS mix_effect FROM c
"""
