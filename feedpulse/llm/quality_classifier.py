"""Document quality scored by a factorisation machine.

A text is a set of features: its words, hashed into buckets, the ranges that
its structure falls into (length, share of capitals, repeated words ...) and
those of its metadata. Every feature has a weight and a short vector, and each
pair of features adds the product of their vectors, so that words can count
differently in long or shouting texts. The pairs are summed in linear time, as
half of the squared sum minus the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from feedpulse.llm.text_arrays import text_slices, word_hashes

#: At most so many labelled documents of each quality are learned from.
EXAMPLES = 3000
#: Buckets of words; numbers of ranges for each measure and of factors.
WORDS, RANGES, FACTORS = 1 << 14, 16, 8
#: Rounds over the examples, more where these are too few for so many steps.
EPOCHS, STEPS, BATCH, RATE, DECAY = 12, 300, 128, 0.02, 1e-4
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SCHEMA = "words binary, amounts binary, measures binary"


@dataclass(frozen=True)
class QualityModel:
    """Weights and vectors of words and then of ranges, whose upper ends are in ``edges``.

    A model without vectors knows only the ``constant``, the log odds of a good document.
    """

    constant: float
    edges: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def fit_quality_model(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (),
                      examples: int = EXAMPLES) -> QualityModel:
    """Learn from the columns doc_id and text, numeric ``metadata`` columns, and labels (doc_id, quality).

    Quality 1 stands for good documents, any other for bad ones; a null is no label.
    ``examples`` bounds the documents of each kind: those with the smallest
    hashes of their id. Their parts in all labels are restored by weights, so
    scores are chances. Whole texts count, and reach the driver as sums for at
    most ``WORDS`` buckets. Of labels or documents that share an id, one
    counts. Labels of a single kind, or none, give a constant score.
    """
    named = labels.where("doc_id is not null and quality is not null") \
        .groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"))
    counts = {r.good: r["count"] for r in named.groupBy("good").count().collect()}
    if len(counts) < 2:
        known = next(iter(counts), None)
        return QualityModel(0.0 if known is None else 4.0 if known else -4.0, *[np.zeros((0, 0))] * 3)
    chosen = [named.where(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for good in (0, 1)]
    inputs = _inputs(docs, metadata)
    # At most twice ``examples`` ids.
    texts = docs.select("doc_id", F.struct(*inputs).alias("row")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id") \
        .groupBy("doc_id", "good").agg(F.min("row").alias("row")).select("row.*", "good", "doc_id")
    sample = texts.mapInArrow(_feature_rows, f"{_SCHEMA}, good int, doc_id {docs.schema['doc_id'].dataType.simpleString()}") \
        .toPandas().sort_values("doc_id")
    good = sample["good"].to_numpy()
    if len(set(good)) < 2:
        return QualityModel(float(np.log(counts[1] / counts[0])), *[np.zeros((0, 0))] * 3)
    share = np.array([counts[0], counts[1]]) / sum(counts.values())
    weight = (share / np.bincount(good, minlength=2) * len(good))[good]
    words, amounts, measures = (
        [np.frombuffer(x, kind) for x in sample[name]]
        for name, kind in (("words", np.int32), ("amounts", np.float32), ("measures", np.float64)))
    return _learn(words, amounts, np.stack(measures), good, weight)


def score_documents(docs: DataFrame, model: QualityModel, metadata: Sequence[str] = ()) -> DataFrame:
    """(doc_id, score) for every row: the chance, from 0 to 1, that the document is good.

    Only doc_id, text and the ``metadata`` columns that the model was fitted
    with are read. Whole texts are scored; a null text counts as empty, and an
    empty one is scored by its length and metadata. Rows with equal texts and
    metadata get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: (WORDS + ranges) x FACTORS numbers
    rows = docs.select(*_inputs(docs, metadata), "doc_id")
    return rows.mapInArrow(lambda batches: _score_rows(batches, shared.value),
                           f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def _inputs(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    numbers = F.array(*[F.col(name).cast("double") for name in metadata]).cast("array<double>")
    return [F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), numbers.alias("numbers")]


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word buckets, their amounts, where each text's begin, measures) for runs of texts.

    Bucket 0 stands for the text itself, so that no text is without one. The
    squares of a text's amounts add up to 1.
    """
    numbers = np.array([[np.nan if x is None else x for x in row] for row in batch.column(1).to_pylist()], float)
    for row, data, offsets in text_slices(batch.column(0)):
        texts = len(offsets) - 1
        hashes, ranges = word_hashes(data, offsets)
        owner = np.repeat(np.arange(texts), np.diff(ranges))
        bucket = 1 + (hashes % np.uint64(WORDS - 1)).astype(np.int64)
        held, count = np.unique(np.concatenate((np.arange(texts) * WORDS, owner * WORDS + bucket)), return_counts=True)
        starts = np.searchsorted(held, np.arange(texts) * WORDS)
        amount = np.sqrt(count.astype(np.float32))
        amount /= np.repeat(np.sqrt(np.add.reduceat(count, starts)), np.diff(np.append(starts, len(held)))).astype(np.float32)

        def total(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marks)))[at])

        size, words = np.diff(offsets), np.diff(ranges)
        lines = total(data == 10, offsets)
        again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))) if len(hashes) else hashes
        measures = [np.log2(1 + words), size / np.maximum(words, 1), words / (lines + 1)]
        measures += [total(marks, offsets) / np.maximum(size, 1) for marks in (
            (data >= 65) & (data <= 90), (data >= 48) & (data <= 57), data >= 128, data == 33, SYMBOLS[data])]
        measures += [total(again, ranges) / np.maximum(words, 1),
                     (np.diff(np.append(starts, len(held))) - 1) / np.maximum(words, 1)]
        own = numbers[row:row + texts].reshape(texts, -1)
        yield row, (held % WORDS).astype(np.int32), amount, starts, np.column_stack((*measures, own))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words, amounts, starts, measures in _features(batch):
            parts = [[x.tobytes() for x in np.split(values, starts[1:])] for values in (words, amounts)]
            parts.append([x.tobytes() for x in measures])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(p, pa.binary()) for p in parts), *(c.slice(row, len(measures)) for c in batch.columns[2:])],
                names=["words", "amounts", "measures", "good", "doc_id"])


def _in_ranges(edges: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """The feature of each measure's range; a missing number has the last range."""
    found = [np.where(np.isnan(x), RANGES - 1, np.searchsorted(e, x)) for e, x in zip(edges, measures.T, strict=True)]
    return np.stack(found, axis=1) + WORDS + RANGES * np.arange(len(edges))


def _log_odds(model: QualityModel, words: np.ndarray, amounts: np.ndarray, starts: np.ndarray,
              ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's value, and the sum of its features' vectors."""
    vectors = model.factors[words] * amounts[:, None]
    near = model.factors[ranges]
    together = np.add.reduceat(vectors, starts) + near.sum(axis=1)
    squares = np.add.reduceat(vectors * vectors, starts) + (near * near).sum(axis=1)
    linear = np.add.reduceat(model.weights[words] * amounts, starts) + model.weights[ranges].sum(axis=1)
    return model.constant + linear + (together * together - squares).sum(axis=1) / 2, together


def _learn(words: list[np.ndarray], amounts: list[np.ndarray], measures: np.ndarray, good: np.ndarray,
           weight: np.ndarray) -> QualityModel:
    """Logistic loss, by Adam over shuffled batches."""
    rng = np.random.default_rng(0)
    known = [column[~np.isnan(column)] for column in measures.T]
    edges = np.stack([np.quantile(x if len(x) else np.zeros(1), np.linspace(0, 1, RANGES)[1:-1]) for x in known])
    ranges = _in_ranges(edges, measures)
    size = WORDS + RANGES * len(edges)
    share = float(np.average(good, weights=weight))
    model = QualityModel(float(np.log(share / (1 - share))), edges, np.zeros(size, np.float32),
                         rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32))
    values = (model.weights, model.factors)
    mean, spread = ([np.zeros_like(v) for v in values] for _ in range(2))
    step = 0
    for _ in range(max(EPOCHS, STEPS * BATCH // len(good))):
        order = rng.permutation(len(good))
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            at, x = np.concatenate([words[r] for r in rows]), np.concatenate([amounts[r] for r in rows])
            lengths = np.array([len(words[r]) for r in rows])
            odds, together = _log_odds(model, at, x, np.cumsum(lengths) - lengths, ranges[rows])
            pull = ((1 / (1 + np.exp(-odds)) - good[rows]) * weight[rows] / len(rows)).astype(np.float32)
            at = np.concatenate((at, ranges[rows].ravel()))
            x = np.concatenate((x, np.ones(ranges[rows].size, np.float32)))
            owner = np.concatenate((np.repeat(np.arange(len(rows)), lengths), np.repeat(np.arange(len(rows)), len(edges))))
            slope = pull[owner] * x
            vectors = slope[:, None] * (together[owner] - model.factors[at] * x[:, None])
            slopes = (np.bincount(at, slope, size),
                      np.stack([np.bincount(at, column, size) for column in vectors.T], axis=1))
            step += 1
            for value, grad, m, s in zip(values, slopes, mean, spread, strict=True):
                grad = grad + DECAY * value
                m += 0.1 * (grad - m)
                s += 0.001 * (grad * grad - s)
                value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def _score_rows(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        odds = np.full(batch.num_rows, model.constant)
        if len(model.factors):
            for row, words, amounts, starts, measures in _features(batch):
                odds[row:row + len(starts)] = _log_odds(model, words, amounts, starts, _in_ranges(model.edges, measures))[0]
        yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(1 / (1 + np.exp(-odds.clip(-30, 30))))],
                                         names=["doc_id", "score"])
