"""Document quality rules as a short-circuit cascade.

Every rule rejects texts by one condition. Which rule runs first changes
nothing in the outcome, only the work: a small sample measures how long each
rule takes and how much it rejects, and the cascade tries the rule with the
most rejections per second first. Later rules run only on what is left.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, functions as F

#: Rows that costs and selectivity are estimated on. They decide the order of rules only.
SAMPLE_ROWS = 1000
SYMBOLS = "#*$%&|<>"
#: All but the characters of scripts that put no spaces between words.
SPACED_SCRIPTS = "[^\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row.

    A column named in an earlier step can be inlined by the optimizer, which
    inside a function over array elements would compute it for each element.
    """
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def characters(text: Column, among: str) -> Column:
    """How many of the text's characters are among the given ones."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, among, ""))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside windows of three words that occur twice or more in the text.

    The windows are sorted by hash, so that equal ones are neighbours, and the
    places of repeated ones in text order then cover up to three words each.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.struct(F.xxhash64(w, words[i + 1], words[i + 2]).alias("h"), i.alias("i")))

    def places(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"]))
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3)))),
                           F.lit(0), lambda total, x: total + x)

    return let(F.array_sort(windows), lambda s: let(places(s), covered)).cast("long")


def _share(part: Column, whole: Column, percent: int) -> Column:
    return 100 * part > percent * whole


def _words_at_most(text: Column, words: Column) -> Column:
    """Number of words, with one for every two characters of scripts without spaces between words."""
    return F.size(words) + F.length(F.regexp_replace(text, SPACED_SCRIPTS, "")) / 2


#: A condition on a text, its words and its counts.
Rule = Callable[[Column, Column, Mapping[str, Column]], Column]


def counts_of(text: Column, words: Column) -> dict[str, Column]:
    """What rules count in a text. A rule that runs alone computes only what it uses."""
    return {"n_words": F.size(words).cast("long"), "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": characters(text, SYMBOLS), "n_dup_lines": duplicate_lines(text),
            "n_repeat_words": repeated_words(words)}


def default_rules() -> dict[str, Rule]:
    """Reasons to reject."""
    marked = lambda words, pattern: F.size(F.filter(words, lambda w: w.rlike(pattern)))
    return {
        "short": lambda text, words, n: n["n_words"] < 50,
        "repeats": lambda text, words, n: _share(n["n_repeat_words"], n["n_words"], 50),
        "symbols": lambda text, words, n: let(n["n_symbols"], lambda symbols: _share(symbols, n["n_words"], 10)
                                              & _share(symbols, _words_at_most(text, words), 10)),
        "word_length": lambda text, words, n: let(n["word_chars"], lambda size: (size < 3 * n["n_words"])
                                                  | (size > 12 * n["n_words"]) & (size > 12 * _words_at_most(text, words))),
        "duplicate_lines": lambda text, words, n: _share(n["n_dup_lines"], F.size(F.split(text, "\n")), 30),
        "few_letters": lambda text, words, n: _share(n["n_words"] - marked(words, "\\p{L}"), n["n_words"], 20),
        "shouting": lambda text, words, n: _share(marked(words, "^\\p{Lu}{2,}\\P{L}*$"), n["n_words"], 30),
    }


def order_rules(docs: DataFrame, rules: dict[str, Rule], counted: bool = False) -> list[str]:
    """Names of the rules, most rejections per second first, as measured on a sample of ``docs``.

    With ``counted``, the counts are there before the first rule runs and no part of its cost.
    """
    text, words = F.col("text"), F.col("words")
    now = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    sample = docs.select("text").sample(share, seed=0).withColumn("words", words_of(text))

    def steps(counts: Mapping[str, Column]) -> Column:
        timed = [now.alias("t0")]
        for k, rule in enumerate(rules.values(), 1):
            timed += [F.coalesce(rule(text, words, counts), F.lit(False)).alias(f"r{k}"), now.alias(f"t{k}")]
        return F.struct(*timed)

    counts = counts_of(text, words)
    run = let(F.struct(*[c.alias(n) for n, c in counts.items()]), lambda c: steps({n: c[n] for n in counts})) if counted \
        else steps(counts)
    measured = sample.select(run.alias("s")).agg(*[
        F.struct(F.sum(F.col(f"s.r{k}").cast("int")).alias("hits"),
                 F.sum(F.col(f"s.t{k}") - F.col(f"s.t{k - 1}")).alias("cost")).alias(name)
        for k, name in enumerate(rules, 1)]).first()
    gain = {name: (measured[name].hits or 0) / max(measured[name].cost or 1, 1) for name in rules}
    return sorted(rules, key=lambda name: (-gain[name], list(rules).index(name)))


def rejected(text: Column, words: Column, counts: Mapping[str, Column], rules: dict[str, Rule], order: list[str]) -> Column:
    """True if any rule rejects; a rule runs only where those before it did not."""
    chain = F.lit(False)
    for name in reversed(order):
        chain = F.when(F.coalesce(rules[name](text, words, counts), F.lit(False)), F.lit(True)).otherwise(chain)
    return chain


def score_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) per row.

    Counts cover whole texts; a null or empty text has none of anything and
    fails. base_failed marks texts under 50 words or with over half of their
    words in repeated windows; only the others meet the rest of the rules,
    which use the same counts, and kept ones pass them all. Only doc_id and
    text are read, and each row is judged by itself.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    every = default_rules()
    base = {k: every.pop(k) for k in ("short", "repeats")}
    order = order_rules(rows, every, counted=True)
    text = F.col("text")

    def judged(words: Column) -> Column:
        counts = counts_of(text, words)
        return let(F.struct(*[c.alias(n) for n, c in counts.items()]), lambda c: let(
            rejected(text, words, {n: c[n] for n in counts}, base, list(base)), lambda failed: F.struct(
                *[c[n].alias(n) for n in counts], failed.alias("base_failed"),
                F.when(failed, False).otherwise(~rejected(text, words, {n: c[n] for n in counts}, every, order)).alias("kept"))))

    return rows.select("doc_id", let(words_of(text), judged).alias("found")).select("doc_id", "found.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have a word and that no rule rejects, with their columns as they are.

    A short text is no bad one: its length alone rejects nothing.
    """
    rules = {k: r for k, r in default_rules().items() if k != "short"} | {"empty": lambda text, words, n: n["n_words"] == 0}
    text = F.col("text").cast("string")
    order = order_rules(docs.select(text.alias("text")), rules)
    return docs.where(let(words_of(text), lambda words: ~rejected(text, words, counts_of(text, words), rules, order)))
