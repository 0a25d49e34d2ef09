"""Find license notices: fixed phrases, and passages close to known templates.

Phrases are found where their words stand side by side. Templates are found
by an exact set-similarity join on pairs of neighbouring words. The templates'
pairs are ordered by how many documents hold them, rarest first; a passage with
enough of a template's pairs must hold one of its first few, so only passages
around those are compared, and length and position rule out most before the
full comparison.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

from feedpulse.llm.quality_rules import let

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening words of common notices, and the label of each.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
}
#: Share of a template's pairs of words that a passage of its length must hold, in percent.
CONTAINED = 90


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")


def phrase_starts(words: Column, phrase: str) -> Column:
    """Places in ``words``, from 0, where the phrase's words stand."""
    def stands(i: Column) -> Column:
        found = F.lit(True)
        for k, word in reversed(list(enumerate(phrase.split()))):
            found = (F.get(words, i + k) == word) & found
        return found

    places = F.transform(words, lambda w, i: F.when(w == phrase.split()[0], i))
    return F.filter(F.array_compact(places), stands)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) per row of ``docs``.

    n_base counts the places of all phrases, first_word and last_word are the
    smallest and largest of them. labels adds those of the templates found;
    score is 1 with a phrase, else the largest share of a template's pairs of
    words that a passage holds, 0 under the threshold. A null text is empty.
    Only doc_id and text are read. Each row is judged by its own text, also
    where its id is null or shared.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    lowered = lambda t: F.translate(t, UPPER, LOWER)
    # Phrases end in few different words; texts without any of these need no search.
    possible = F.lower("text").rlike("|".join(sorted({p.split()[-1] for p in phrases})))
    places = let(words_of(lowered(F.col("text"))), lambda words: F.flatten(F.array(*[
        F.transform(phrase_starts(words, p), lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))
        for p, label in phrases.items()])))
    base = texts.select("row", "doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
                        F.coalesce(F.when(possible, places), F.array().cast("array<struct<at:bigint,label:string>>"))
                        .alias("places"))
    found = template_matches(texts, templates).groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("share").alias("share"))
    labels = F.array_distinct(F.col("places.label"))
    joined = lambda x: F.array_join(F.array_sort(x), ",")
    return base.join(found, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.array_union(labels, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def template_matches(texts: DataFrame, templates: Mapping[str, str], percent: int = CONTAINED) -> DataFrame:
    """(row, label, share) for passages that hold ``percent`` of a template's pairs of neighbouring words.

    ``texts`` has row and text. A passage is as long as the template. It is
    looked for in blocks of twice the longest template's length that start
    every such length, so that each passage lies whole in one.
    """
    pairs = {t: [" ".join(p) for p in zip(t.split(), t.split()[1:])] for t in templates}
    vocabulary = sorted({p for ps in pairs.values() for p in ps})
    lowered = words_of(F.translate("text", UPPER, LOWER))

    def known(words: Column, among: list[str]) -> Column:
        """(at, pair) where two neighbouring words are one of the pairs."""
        starts = sorted({p.split()[0] for p in among})
        found = F.transform(words, lambda w, i: F.when(w.isin(starts), F.struct(
            i.cast("int").alias("at"), F.concat_ws(" ", w, F.get(words, i + 1)).alias("pair"))))
        return F.filter(F.array_compact(found), lambda x: x["pair"].isin(among))

    held = F.array_distinct(let(lowered, lambda words: known(words, vocabulary))["pair"])
    counts = dict(texts.select(F.explode(held).alias("pair")).groupBy("pair").count().collect())  # a row per pair at most
    order = {p: k for k, p in enumerate(sorted(vocabulary, key=lambda p: (counts.get(p, 0), p)))}
    prefixes = []
    for template, label in templates.items():
        ranked = sorted(set(pairs[template]), key=order.get)
        needed = ceil(len(ranked) * percent / 100)
        prefixes += [(pair, at, ranked, needed, len(pairs[template]), label)
                     for at, pair in enumerate(ranked[:len(ranked) - needed + 1])]
    table = texts.sparkSession.createDataFrame(
        prefixes, "prefix string, at int, template array<string>, needed int, length int, label string")
    first = sorted({p[0] for p in prefixes})
    length = max(len(t.split()) for t in templates)
    blocks = let(lowered, lambda words: let(
        F.array_distinct(F.flatten(F.transform(known(words, first), lambda x: let(
            F.floor(x["at"] / length).cast("int"), lambda b: F.array(F.greatest(b - 1, F.lit(0)), b))))),
        lambda numbers: F.transform(numbers, lambda b: F.slice(words, b * length + 1, 2 * length))))
    # No word is missed: the pattern also takes some that continue beyond ASCII.
    holds_first = F.lower("text").rlike(f"(^|[^0-9a-z])({'|'.join(sorted({p.split()[0] for p in first}))})([^0-9a-z]|$)")
    # The block's pairs that any template has, rarest first: both sides are then in one order.
    ranks = F.create_map(*[F.lit(x) for item in order.items() for x in item])
    ranked = F.array_sort(F.transform(known(F.col("block"), vocabulary), lambda x: F.struct(
        ranks[x["pair"]].alias("rank"), x["at"].alias("at"), x["pair"].alias("pair"))))
    candidates = texts.where(holds_first).select("row", F.explode(blocks).alias("block")).select("row", ranked.alias("known")) \
        .select("row", "known", F.posexplode("known.pair").alias("place", "prefix")).join(F.broadcast(table), "prefix")
    left = F.least(F.size("template") - F.col("at"), F.size("known") - F.col("place"))
    shared = F.filter("known", lambda x: F.array_contains("template", x["pair"]))
    # The most different pairs within the template's length from one of them on.
    most = let(shared, lambda pairs: F.array_max(F.transform(pairs, lambda x: F.size(F.array_distinct(F.filter(
        pairs, lambda y: (y["at"] >= x["at"]) & (y["at"] < x["at"] + F.col("length")))["pair"])))))
    return candidates.where((F.size("known") >= F.col("needed")) & (left >= F.col("needed"))) \
        .withColumn("matched", most).where("matched >= needed") \
        .select("row", "label", (F.col("matched") / F.size("template")).alias("share"))
