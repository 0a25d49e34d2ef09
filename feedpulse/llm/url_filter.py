"""Accept or block web pages by their URL.

Explicit rules decide first. Any other URL is judged by two Markov models of
characters, one learned from accepted and one from rejected URLs. A character
is predicted from the two before it as far as these were seen, and from fewer
otherwise. The difference of both models' log-likelihoods, per character, is
held against a threshold calibrated on URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that the models tell apart; digits count as 0 and all others as one.
ALPHABET = LOWER + "0.-_/"
SIZE = len(ALPHABET) + 1
#: Words in host names of advertising, gambling and spam sites: the first rejected examples.
REJECTED_TERMS = ("ads", "adult", "bets", "betting", "casino", "loans", "lottery", "pills", "poker",
                  "porn", "spam", "viagra", "warez")
#: Weight of the shorter context's prediction, in observations.
BACKOFF = 5.0
#: Share of accepted URLs that may fall below the threshold.
FALSE_BLOCKS = 0.005


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds host (A-Z lower-cased) and path; both empty for a null or a URL without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(F.col("url").cast("string"), "(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule, like ``example.net/en/``, that fits host and path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Each character with the two before it, as one number; the start counts as other characters."""
    text = F.translate(F.concat(host, path), UPPER + "123456789", LOWER + "0" * 9)
    codes = F.transform(F.split(F.concat(F.lit("  "), text), ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.transform(F.array(codes), lambda c: F.transform(
        F.slice(c, 3, F.greatest(F.size(c) - 2, F.lit(0))),
        lambda x, i: (F.get(c, i) * SIZE + F.get(c, i + 1)) * SIZE + x))[0]


@dataclass(frozen=True)
class UrlModel:
    """Log-likelihood difference of every gram, and the score below which a URL is blocked."""

    differences: tuple[float, ...]
    threshold: float

    def score(self, found: Column) -> Column:
        """Mean difference over a URL's grams: above 0 like accepted, below like rejected ones."""
        table = F.split(F.lit(",".join(f"{x:.4f}" for x in self.differences)), ",").cast("array<double>")
        total = F.aggregate(found, F.lit(0.0), lambda t, g: t + F.get(table, g))
        return total / F.greatest(F.size(found), F.lit(1))


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Learn from the columns host, path and accepted (boolean).

    Counts cover all labelled URLs but a fifth, by hash, that sets the
    threshold. What leaves Spark is one number per gram, a fixed amount.
    """
    rows = labelled.where("accepted is not null").select(
        "accepted", grams(F.col("host"), F.col("path")).alias("grams"),
        (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("held"))
    seen = rows.where("not held").select("accepted", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    every = labelled.sparkSession.range(SIZE ** 3).select(F.col("id").cast("int").alias("gram")) \
        .join(seen, "gram", "left").fillna(0)
    total = seen.agg(F.coalesce(F.sum("yes"), F.lit(0)).alias("yes"), F.coalesce(F.sum("no"), F.lit(0)).alias("no")).first()
    last, middle, context = F.col("gram") % SIZE, F.floor(F.col("gram") / SIZE) % SIZE, F.floor(F.col("gram") / SIZE)
    every = every.withColumns({"last": last, "middle": middle, "context": context})

    def likelihood(n: str) -> Column:
        count = lambda *by: F.sum(n).over(Window.partitionBy(*by))
        alone = (count("last") + 1) / (F.lit(total[n]) + SIZE)
        after_one = (count("middle", "last") + BACKOFF * alone) / (count("middle") + BACKOFF)
        return (F.col(n) + BACKOFF * after_one) / (count("context") + BACKOFF)

    table = every.select(
        "gram", F.log(likelihood("yes") / likelihood("no")).alias("difference"))
    differences = table.agg(F.array_sort(F.collect_list(F.struct("gram", "difference"))).alias("t")).first().t
    model = UrlModel(tuple(x.difference for x in differences), 0.0)
    scores = rows.where("held").select("accepted", model.score(F.col("grams")).alias("score")).agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("score")), FALSE_BLOCKS, 10000).alias("yes"),
        F.percentile_approx(F.when(~F.col("accepted"), F.col("score")), 1 - FALSE_BLOCKS, 10000).alias("no")).first()
    if scores.yes is None or scores.no is None:
        return model
    return UrlModel(model.differences, (scores.yes + min(scores.yes, scores.no)) / 2)


def filter_urls(pages: DataFrame, rules: Mapping[str, str], examples: DataFrame | None = None,
                rejected_terms: tuple[str, ...] = REJECTED_TERMS) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages``.

    verdict is the longest matching rule's, else the models': ``block`` for a
    score under the threshold. The models learn from ``examples`` (url,
    accepted). Without these, they learn from the table itself: hosts with one
    of ``rejected_terms`` between dots or hyphens are the rejected examples,
    all others the accepted ones. Unless there are examples of both kinds, and for a URL without host, the verdict is ``allow``. Only page_id and url
    are read; equal URLs get equal results.
    """
    urls = with_host_and_path(pages.select("page_id", "url"))
    term = F.col("host").rlike(f"(^|[.-])({'|'.join(rejected_terms)})([.-]|$)")
    known = urls.withColumn("accepted", ~term) if examples is None else with_host_and_path(examples)
    labelled = known.where("host != '' and accepted is not null").select("host", "path", "accepted")
    kinds = labelled.agg(F.max("accepted").alias("yes"), F.min("accepted").alias("no")).first()
    model = fit_url_model(labelled) if kinds.yes and kinds.no is False else UrlModel((0.0,) * SIZE ** 3, 0.0)
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else None
    rule = matching_rule(rules)
    judged = urls.withColumn("grams", grams(F.col("host"), F.col("path"))).select(
        "page_id", "host", "path", rule.alias("rule"), model.score(F.col("grams")).alias("score"))
    own = F.when((F.col("host") != "") & (F.col("score") < model.threshold), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule",
                         (F.coalesce(verdicts[F.col("rule")], own) if rules else own).alias("verdict"), "score")
