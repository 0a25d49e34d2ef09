"""Language predictions on held-out texts, and shares of sources after mixing."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from feedpulse.llm.language_id import fit_language_model, identify_language
from feedpulse.llm.source_mixing import mix_sources, poisson_steps


def test_held_out_accuracy_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held), examples=100)
    out = identify_language(docs.where(held), model).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    right = sum(r.lang == r.lang_pred for r in out)
    print(right, len(out), Counter((r.lang, r.lang_pred) for r in out if r.lang != r.lang_pred),
          sorted(r.score for r in out)[:20])
    assert right >= 0.98 * len(out)
    assert all(0 <= r.score <= 1 for r in out)
    odd = [(1, None), (2, ""), (3, "12 34 !"), (4, "é"), (None, "the of and " * 50000), (5, "the of and"), (5, "the of and")]
    got = identify_language(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and [r.score for r in got[:3]] == [0.0] * 3
    assert got[3].lang_pred in model.languages and got[5] == got[6] and got[4].lang_pred == "en"
    nothing = fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.limit(0), model).collect() == []


def test_copies_leave_room_for_other_languages(spark):
    """Invented texts: many copies of one, and few texts of a rare language."""
    copied = spark.range(200).select(F.format_string("the word %d of the text", "id").alias("text")) \
        .orderBy(F.xxhash64("text")).first().text
    rows = [(copied, "en")] * 3000 + [(f"the number {k} and the rest", "en") for k in range(40)] \
        + [(f"der Satz {k} und das Wort", "de") for k in range(5)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("de", "en")
    docs = spark.createDataFrame([(1, "und das Wort der Satz"), (2, "and the rest of the number")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(docs, model).orderBy("doc_id").collect()] == ["de", "en"]


def test_every_labelled_language_is_known(spark):
    """203 invented languages, each with three texts in words of its own."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda lang, k: "".join(letters[(lang * 7 + k * (lang % 11 + 3) + j * (lang % 5 + 2)) % 26] for j in range(5))
    rows = [(3 * lang + t, " ".join(word(lang, (k * (t + 2)) % 9) for k in range(40)), f"l{lang:03}")
            for lang in range(203) for t in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    assert len(model.languages) == 203
    found = identify_language(docs, model).collect()
    assert all(r.known for r in found)
    assert sum(r.lang_pred == f"l{r.doc_id // 3:03}" for r in found) > 0.95 * len(found)


def test_high_rates_have_the_poisson_spread(spark):
    """A small source that must be repeated a hundred times."""
    docs = spark.range(101_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                       F.when(F.col("id") < 1000, "small").otherwise("large").alias("source"))
    copies = mix_sources(docs, {"small": 100.0, "large": 1.0}).where("source = 'small'").groupBy("doc_id").count().toPandas()["count"]
    assert abs(copies.mean() - 100) < 1.5 and abs(copies.var() - 100) < 20


def test_poisson_steps(spark):
    for rate in (0.0, 0.3, 4.0, 32.0):
        steps = spark.range(1).select(poisson_steps(F.lit(rate)).alias("s")).first().s
        want = math.exp(-rate)
        for k in range(40):
            assert abs(steps[k] - sum(math.exp(-rate) * rate**j / math.factorial(j) for j in range(k + 1))) < 1e-9
        assert abs(steps[0] - want) < 1e-12 and steps[-1] > 1 - 1e-12


def test_sources_meet_their_weights(spark):
    rows = [(k, "x" * (1 + k % 9), "big" if k % 3 else f"s{k % 2}") for k in range(30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit(1))
    out = mix_sources(docs, {"big": 2.0}, other=1.0, seed=5)
    assert out.columns == docs.columns
    size = {r.source: r.size for r in out.groupBy("source").agg(F.sum(F.length("text")).alias("size")).collect()}
    total = sum(len(r[1]) for r in rows)
    for source, share in (("big", 0.5), ("s0", 0.25), ("s1", 0.25)):
        assert abs(size[source] / total - share) < 0.02
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, mix_sources(docs, {"big": 2.0}, seed=5).collect()))
    copies = Counter(r.doc_id for r in out.where("source = 's0'").collect())
    zero = sum(1 for k, _, s in rows if s == "s0" and not copies[k])
    assert abs(zero / 5000 - math.exp(-size["s0"] / sum(len(t) for _, t, s in rows if s == "s0"))) < 0.03


def test_high_rates_keep_their_fraction(spark):
    """One source of 300 short texts beside a long one, repeated 32.9 times each."""
    rows = [(k, "x" * 100, "small") for k in range(300)] + [(1000, "y" * 1944000, "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = [mix_sources(docs, seed=seed).where("source = 'small'").count() for seed in range(3)]
    assert abs(sum(copies) / 900 - 32.9) < 0.6, copies


def test_mixing_odd_rows(spark):
    rows = [(None, None, None), (1, "", "e"), (2, "abc", None), (2, "abc", None), (3, "text", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(docs, seed=1).collect()
    assert sum(r.source == "e" for r in out) == 1
    assert sum(r.doc_id == 2 for r in out) % 2 == 0
    assert mix_sources(docs.limit(0)).collect() == []
