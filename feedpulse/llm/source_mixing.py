"""Mix document sources to target weights by repeating documents at random.

A source that should make up a larger share than it does is repeated, one that
should make up less is thinned out. Each document's number of copies is a
Poisson draw whose mean is its source's repetition rate; the draw inverts the
distribution at a number hashed from the document, so it repeats in every run
and on every machine. The copies are then shuffled across the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from feedpulse.llm.storage import stored

#: Higher rates are split into equal parts of at most this one, and the parts' draws are added up.
DRAWN_RATE = 32


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, other: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Rows of ``docs``, each zero or more times, so that sources meet their weights.

    ``weights`` maps a source to its part of the characters of the result, in
    any unit; sources not named get ``other``, and a null source is a source
    of its own. The result is expected to be as long as the input. Sources
    without a character are left as they are. Equal rows get equal numbers of
    copies; columns stay as they are.
    """
    size = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0))
    sizes = docs.select(F.col("source").cast("string").alias("source"), size.alias("size")) \
        .groupBy("source").agg(F.sum("size").alias("size"))
    weight = F.lit(float(other))
    for name, value in (weights or {}).items():
        weight = F.when(F.col("source") == name, float(value)).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", weight), "source_sizes")
    total = sizes.where("size > 0").agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    rate = F.when(F.col("size") > 0, F.col("weight") / F.lit(total.weight or 1.0) * F.lit(total.size or 0)
                  / F.col("size")).otherwise(1.0)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / DRAWN_RATE)).cast("int")
    # One row per source: Spark broadcasts the table while its stored size allows.
    rates = stored(sizes.withColumn("rate", rate).select(
        F.col("source").alias("of"), parts.alias("parts"), poisson_steps(F.col("rate") / parts).alias("steps"), (F.col("size") == 0).alias("as_is")), "source_rates")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64("draw", part), 11) / F.lit(float(1 << 53))
    drawn = F.aggregate(F.transform(F.sequence(F.lit(1), "parts"), uniform), F.lit(0),
                        lambda total, u: total + F.size(F.filter("steps", lambda p: p <= u)))
    copies = F.when(F.col("as_is"), F.lit(1)).otherwise(drawn)
    repeated = rows.join(rates, F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("copies", copies.cast("int")).where("copies > 0") \
        .select("row", "draw", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "draw", "copy")
    return repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*")


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2 ... copies; beyond the last one is under 1e-15."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(4 * DRAWN_RATE)), start, step, lambda state: state["steps"])
