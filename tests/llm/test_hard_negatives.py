"""Hard negatives against a comparison of every pair."""

import numpy as np
from pyspark.sql import functions as F

from feedpulse.llm import hard_negatives
from feedpulse.llm.hard_negatives import mine_hard_negatives

NAN, INF = float("nan"), float("inf")


def by_comparing_all(rows, anchors, positives=5, negatives=5, least=80, most=100):
    """rows: (id, label, vector) of usable rows."""
    found = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, g) for i, g, v in rows)
        for own, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:positives]:
            fitting = [s for s in scores if s[2] != label and least * -own <= -100 * s[0] <= most * -own]
            found += [(anchor, positive, rank, i, float(-own), float(-s)) for rank, (s, i, _) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(i, g, None if v is None else [x if x is None else float(x) for x in v]) for i, g, v in rows],
                                 "vec_id long, label string, embedding array<double>")


def mined(frame, **how):
    return sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 20 == 0, **how).collect()))


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    """Many small blocks; a third of the rows are copies, and many scores are equal."""
    monkeypatch.setattr(hard_negatives, "PAGE", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1 << 12)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 400)
    monkeypatch.setattr(hard_negatives, "SEARCHES", 200)
    rng = np.random.default_rng(2)
    centres = rng.integers(-9, 10, (12, 6))
    rows = [(k, f"l{k % 5}", centres[k % 12] + rng.integers(-2, 3, 6) if k % 3 else centres[0]) for k in range(1500)]
    anchors = set(range(0, 1500, 20))
    assert mined(table(spark, rows)) == by_comparing_all(rows, anchors)
    assert mined(table(spark, rows), positives=2, negatives=7, least=40, most=95) \
        == by_comparing_all(rows, anchors, 2, 7, 40, 95)


def test_unusable_and_repeated_rows(spark):
    usable = [(0, "a", [3, 1]), (1, "a", [3, 0]), (2, "b", [2, 2]), (3, "b", [9, 9]), (20, "b", [1, 0]), (4, "c", [-1, 0])]
    unusable = [(None, "b", [3, 0]), (5, None, [3, 0]), (6, "b", None), (7, "b", [3, None]), (8, "b", [NAN, 0]), (9, "b", [INF, 0])]
    short = [(10, "b", [3])]
    frame = table(spark, usable + unusable + short).withColumn("id", F.lit("mine")).withColumn("score", F.lit(1)).withColumn("anchor", F.lit(1))
    wanted = by_comparing_all([*usable, (10, "b", [3, 0])], {0, 20})
    assert mined(frame) == wanted and wanted
    twice = mined(table(spark, usable + [(2, "b", [2, 2]), (0, "a", [3, 1]), (1, "a", [3, 0])]))
    assert [r[:4] for r in twice if r[0] == 0] == [(0, 1, 1, 2), (0, 1, 2, 2)]


def test_tables_without_a_result(spark):
    for rows in ([], [(1, None, None)], [(0, "a", [1, 2])], [(0, "a", [1, 2]), (1, "a", [1, 2])], [(0, "a", []), (1, "a", []), (2, "b", [])]):
        found = mined(table(spark, rows))
        assert found == ([(0, 1, 1, 2, 0.0, 0.0)] if len(rows) == 3 else [])
