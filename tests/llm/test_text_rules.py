"""Quality rules, license notices and URL verdicts against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from feedpulse.llm.license_scan import PHRASES, TEMPLATES, scan_licenses
from feedpulse.llm.quality_rules import (counts_of, default_rules, keep_good_documents, order_rules, rejected, score_quality,
                                         words_of)
from feedpulse.llm.url_filter import filter_urls

#: Made up for the tests, deliberately broken in places.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a a a a", "a b c a b c", "b b b\nb b b\n\nb b b", "x\u00a0y z\u2003é\r\nÉ",
    "MIT License", "the mit\nlicense, Apache-License GENERAL public licensE", "mit mit license license",
    "Ｍit license \u212a mit_license", "Licensed under CC BY-NC 4.0.", "word " * 3000 + "Mit License",
    "a # b $$ <c> | &", "\x00mit\x00license", "😀 mit 😀license 😀",
]


def rows_of(spark, sf001, column="doc_id"):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10**6 + k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    return docs.union(odd)


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_counts(spark, sf001):
    rows = rows_of(spark, sf001)
    want = {r.doc_id: counts(r.text) for r in rows.collect()}
    out = score_quality(rows).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in out} == want
    assert len(out) == len(want)
    assert not any(r.kept and r.base_failed for r in out)
    kept = {r.doc_id for r in keep_good_documents(rows.withColumnRenamed("doc_id", "words")
                                                  .selectExpr("words as doc_id", "text", "'x' as row", "1 as words")).collect()}
    assert {r.doc_id for r in out if r.kept} == {r.doc_id for r in out if r.doc_id in kept and not r.base_failed}
    assert kept.isdisjoint(r.doc_id for r in out if r.n_words == 0 or 2 * r.n_repeat_words > r.n_words)
    assert score_quality(rows.limit(0)).collect() == []


def test_quality_follows_labels(spark, sf001):
    out = score_quality(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    table = {(r.quality, r.kept): r["count"] for r in out.join(labels, "doc_id").where("n_words >= 50")
             .groupBy("quality", "kept").count().collect()}
    print(table)
    assert table.get((1, False), 0) <= 0.03 * table[1, True]
    assert table.get((0, False), 0) >= 0.8 * table.get((0, True), 0)


def test_good_documents_of_every_length_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    kept = keep_good_documents(docs).select("doc_id", F.lit(True).alias("kept"))
    short = F.size(F.split("text", " ")) < 50
    table = {tuple(r)[:3]: r["count"] for r in docs.join(labels, "doc_id").join(kept, "doc_id", "left")
             .groupBy("quality", short.alias("short"), F.col("kept").isNotNull().alias("kept")).count().collect()}
    print(table)
    assert table[1, True, True] > 0
    good = lambda kept: table.get((1, False, kept), 0) + table.get((1, True, kept), 0)
    assert good(False) <= 0.02 * good(True)
    assert table.get((0, False, False), 0) >= 0.8 * table.get((0, False, True), 0)


def test_texts_without_spaces_are_judged_by_characters(spark):
    """Invented texts in scripts that put no spaces between words."""
    texts = ["人人生而自由，在尊严和权利上一律平等。" * 3 + "50%", "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกัน", "人#*$%" * 40, "x" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_good_documents(docs).collect()) == [0, 1]


def test_rule_order_changes_no_verdict(spark, sf001):
    rows = rows_of(spark, sf001)
    rules = default_rules()
    assert sorted(order_rules(rows, rules)) == sorted(order_rules(rows, rules, counted=True)) == sorted(rules)
    text, words = F.col("text"), F.col("words")
    counts = counts_of(text, words)
    verdicts = [rejected(text, words, counts, rules, order) for order in (list(rules), list(rules)[::-1])]
    any_rule = F.greatest(*[F.coalesce(rule(text, words, counts), F.lit(False)) for rule in rules.values()])
    judged = rows.withColumn("words", words_of(text)).select(*[v.alias(f"v{k}") for k, v in enumerate([*verdicts, any_rule])])
    assert {tuple(r) for r in judged.distinct().collect()} == {(True,) * 3, (False,) * 3}
    assert sorted(order_rules(rows.limit(0), rules)) == sorted(rules)


def license_places(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_license_places_and_templates(spark, sf001):
    rows = rows_of(spark, sf001)
    texts = {r.doc_id: r.text for r in rows.collect()}
    out = {r.doc_id: r for r in scan_licenses(rows).collect()}
    assert {d: tuple(r)[1:6] for d, r in out.items()} == {d: license_places(t) for d, t in texts.items()}
    pairs_of = lambda words: list(zip(words, words[1:]))
    for d, text in texts.items():
        words = pairs_of(re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        found = set()
        for template, label in TEMPLATES.items():
            wanted = set(pairs_of(template.split()))
            places = [i for i, p in enumerate(words) if p in wanted]
            if any(10 * len(wanted & set(words[i:i + len(wanted)])) >= 9 * len(wanted) for i in places):
                found.add(label)
        assert set(filter(None, out[d].labels.split(","))) == found | set(filter(None, out[d].base_labels.split(","))), d
        assert 0 <= out[d].score <= 1
    assert scan_licenses(rows.limit(0)).collect() == []


def test_license_labels_are_of_the_row_and_the_notice(spark):
    texts = ["Licensed under CC BY-NC 4.0", "4 by 0 cc under the licensed umbrella", "licensed under cc-by 4.0", "nothing"]
    docs = spark.createDataFrame([(k, t) for k in (None, 7) for t in texts], "doc_id long, text string") \
        .selectExpr("*", "'x' as row", "'y' as places", "1 as label")
    found = [(r.doc_id, r.labels) for r in scan_licenses(docs).collect()]
    assert sorted(found, key=str) == sorted([(k, x) for k in (None, 7) for x in ("cc-by-nc", "", "cc-by", "")], key=str)


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_url_parts_and_rules(spark, sf001):
    odd = [None, "", "no scheme", "a://b://c/d", "http://NET/x", "http://www.Example.NET/en/1?x", "http://example.net/en",
           "http://badexample.net/en/1", "http://x.org#/fr/", "http://é.org/fr/ä?", "http:///fr/", "http://net", "u://a.net\n/b"]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url") \
        .union(spark.createDataFrame([(10**6 + k, u) for k, u in enumerate(odd)], "page_id long, url string"))
    out = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    for page, url in pages.collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        got = out[page]
        assert (got.host, got.path, got.rule) == (host, path, rule), url
        assert got.verdict == RULES[rule] if rule else got.verdict in ("allow", "block")
        if not rule and host:
            spam = re.search("casino|pills|bets|spam|ads-", host)
            assert (got.verdict == "block") == bool(spam), (url, got.score)
    assert filter_urls(pages.limit(0), RULES).collect() == []


def test_labelled_urls_teach_words_of_no_list(spark):
    """Made-up hosts: unseen mixes of the labelled words are judged as these."""
    good, bad = ("garden", "history", "museum", "library", "river"), ("replica", "jackpot", "cheaprx", "hotdeal", "freecash")
    urls = lambda words, k: f"http://{words[k % 5]}-{words[(k + k // 5) % 5]}{k}.org/page/{k}"
    examples = spark.createDataFrame([(urls(words, k), words is good) for k in range(0, 400) if k % 25 != 7 for words in (good, bad)]
                                     + [(None, True), ("no host", False), ("http://x.org", None)], "url string, accepted boolean")
    pages = spark.createDataFrame([(2 * k + (words is good), urls(words, k)) for k in range(7, 400, 25) for words in (good, bad)],
                                  "page_id long, url string")
    found = filter_urls(pages, {}, examples).collect()
    assert {(r.page_id % 2, r.verdict) for r in found} == {(1, "allow"), (0, "block")}
