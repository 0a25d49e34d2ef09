"""Language identification with string kernels.

Two texts are as similar as the n-grams that both contain: a blended-spectrum
presence kernel over the byte n-grams of one to four bytes, normalised by the
texts' own numbers of n-grams. Landmark texts approximate the kernel, and one
ridge regression per language weighs the landmarks. Whole texts are scored as
matrix products over batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from feedpulse.llm.text_arrays import lower_ascii, text_slices

#: N-gram lengths in bytes, and the positions that their hashes share.
LENGTHS, FEATURES = (1, 2, 3, 4), 1 << 15
#: At most so many labelled texts per language are learned from, and in all, but of each language the fewest at least.
EXAMPLES, ALL_EXAMPLES, FEWEST = 150, 1200, 12
#: Landmark texts, at least so many and so many for each language.
LANDMARKS, OF_EACH, RIDGE = 256, 2, 1e-2
#: Scores are also taken from the first characters of labelled texts, as short texts score lower.
HEADS = (16, 64, 256)
#: A known language reaches this part of the score that 99% of so many labelled texts or more of its size reach.
LEEWAY, ENOUGH = 0.75, 20
UNDETERMINED = "und"
_ROWS, _SIZES = 128, FEATURES.bit_length()


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their weight for each n-gram position, and the least score of a known language.

    ``least`` has one score for each size of a text, the binary logarithm of its number of n-grams.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    least: np.ndarray


def fit_language_model(labelled: DataFrame, examples: int = EXAMPLES) -> LanguageModel:
    """Learn from the columns text and lang; rows with a null in either are left out.

    ``examples`` bounds the texts per language: those with the smallest hashes
    of their text, whatever the order of rows. Copies of a text count once.
    Each counts whole and reaches the driver as a bitmap of its n-grams, so its length does not matter.
    Every language that a label names is learned, so what reaches the driver grows with their number.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")) \
        .where("lang is not null and text rlike '\\\\p{L}'").withColumn("draw", F.xxhash64("text"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")) \
        .orderBy("lang").collect()
    if not counts:
        return LanguageModel((), np.zeros((FEATURES, 0), np.float32), np.zeros(_SIZES))
    examples = max(min(examples, FEWEST), min(examples, ALL_EXAMPLES // len(counts)))
    # More than the share that fills the bound, so that luck does not leave it short.
    share = F.create_map(*[F.lit(x) for r in counts for x in (r.lang, min(1.0, (2 * examples + 20) / max(r.texts, 1)))])
    drawn = rows.where((F.col("draw") / F.lit(float(1 << 64)) + 0.5) < share[F.col("lang")]).distinct()
    parts = F.array(*[F.substring("text", 1, n) for n in HEADS], "text")
    grams = drawn.select(F.posexplode(parts).alias("part", "text"), "lang", "draw").select("text", "lang", "draw", "part") \
        .where("text rlike '\\\\p{L}'").mapInArrow(_bitmaps, "grams binary, lang string, draw long, part int")
    place = F.row_number().over(Window.partitionBy("lang", "part").orderBy("draw"))
    sample = grams.withColumn("place", place).where(F.col("place") <= examples).toPandas().sort_values(["draw", "lang"])
    return _learn(sample["grams"].to_numpy(), sample["lang"].to_numpy(), sample["draw"].to_numpy() % 3,
                  sample["part"].to_numpy() == len(HEADS))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, known) for every row of ``docs``; only doc_id and text are read.

    known is false for texts that score lower than labelled texts of their size
    do, so that they are in none of the model's languages, and for texts
    without a letter. An empty model knows nothing better and calls all known.
    score is the winning regression's value, kept within 0 and 1. A null text,
    one without a letter, and every text under an empty model are ``und`` with
    score 0. Equal texts get equal results; ties go to the first language.
    """
    has_letter: Column = F.coalesce(F.col("text").cast("string").rlike("\\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id"), F.when(has_letter, F.col("text")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES numbers for each language
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _score_batches(batches, shared.value),
                           f"doc_id {kind}, lang_pred string, score double, known boolean")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` that ``identify_language`` calls known, with their columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text")).cast(pa.string())
            lettered = pc.if_else(pc.match_substring_regex(text, r"\p{L}"), text, pa.scalar(None, pa.string()))
            yield batch.filter(pa.array(_judged(lettered, shared.value)[2]))

    return docs.mapInArrow(kept, docs.schema)


def _presence(texts) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, texts x FEATURES) with a 1 for each n-gram that a text contains."""
    for row, data, offsets in text_slices(texts):
        for start in range(0, len(offsets) - 1, _ROWS):
            bounds = offsets[start:start + _ROWS + 1]
            part = lower_ascii(data[bounds[0]:bounds[-1]]).astype(np.uint32)
            ends = np.repeat(bounds[1:] - bounds[0], np.diff(bounds))
            base = np.repeat(np.arange(len(bounds) - 1) * FEATURES, np.diff(bounds))
            present = np.zeros((len(bounds) - 1) * FEATURES, np.uint8)
            code = np.zeros(len(part), np.uint32)
            for n in range(1, max(LENGTHS) + 1):
                if n > len(part):
                    break
                code = code[:len(part) - n + 1] * np.uint32(257) + part[n - 1:] + np.uint32(1)
                at = (code * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)
                at += base[:len(at)]
                present[at[np.arange(n, n + len(at)) <= ends[:len(at)]]] = 1
            yield row + start, present.reshape(-1, FEATURES)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, present in _presence(batch.column(0)):
            grams = pa.array([p.tobytes() for p in np.packbits(present, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [grams, *(c.slice(row, len(grams)) for c in batch.columns[1:])], names=["grams", "lang", "draw", "part"])


def _unit(present: np.ndarray) -> np.ndarray:
    present = present.astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def _unpacked(grams: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.stack([np.frombuffer(g, np.uint8) for g in grams]), axis=1)


def _sizes(present: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(present.sum(axis=1), 1)).astype(int)


def _learn(grams: np.ndarray, langs: np.ndarray, folds: np.ndarray, whole: np.ndarray) -> LanguageModel:
    """Weights from the whole texts' regression on landmarks, least scores from texts that a regression has not seen."""
    languages = tuple(sorted(set(langs[whole])))
    wanted = (langs[whole][:, None] == np.array(languages, object)[None, :]).astype(float)
    texts = grams[whole]
    # Every language has its part of the landmarks: first the first text of each, then the second ...
    _, own, counts = np.unique(langs[whole], return_inverse=True, return_counts=True)
    turn = np.empty(len(own), int)
    turn[np.argsort(own, kind="stable")] = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
    chosen = np.lexsort((own, turn))[:max(LANDMARKS, OF_EACH * len(languages))]
    landmarks = _unit(_unpacked(texts[chosen]))
    kernel = np.concatenate([_unit(_unpacked(texts[k:k + _ROWS])) @ landmarks.T for k in range(0, len(texts), _ROWS)])
    among = landmarks @ landmarks.T
    weights = (landmarks.T @ _ridge(kernel, among, wanted)).astype(np.float32)
    sizes, scores = [], []
    for fold in range(3):
        seen, unseen = folds[whole] != fold, np.flatnonzero(folds == fold)
        if not seen.any():
            continue
        dual = _ridge(kernel[seen], among, wanted[seen])
        for start in range(0, len(unseen), _ROWS):
            rows = unseen[start:start + _ROWS]
            present = _unpacked(grams[rows])
            values = _unit(present) @ landmarks.T @ dual
            right = np.array(languages, object)[values.argmax(axis=1)] == langs[rows]
            sizes.append(_sizes(present)[right])
            scores.append(values.max(axis=1)[right])
    least = np.zeros(_SIZES)
    sizes, scores = (np.concatenate(x) if x else np.zeros(0) for x in (sizes, scores))
    for size in range(_SIZES):
        own = scores[sizes == size]
        least[size] = LEEWAY * np.quantile(own, 0.01) if len(own) >= ENOUGH else least[max(size - 1, 0)]
    return LanguageModel(languages, weights, least)


def _ridge(kernel: np.ndarray, among: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The landmarks' regression weights."""
    penalty = RIDGE * len(kernel) / len(among) * among + 1e-6 * np.eye(len(among))
    return np.linalg.solve((kernel.T @ kernel + penalty).astype(float), kernel.T @ wanted)


def _judged(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The language's place in the model, the score, and whether it is known; a null has no language."""
    lettered = np.asarray(texts.is_valid())
    best, score = np.full(len(lettered), len(model.languages)), np.zeros(len(lettered))
    reached = lettered | (not model.languages)
    if model.languages:
        for row, present in _presence(texts):
            sizes, present = _sizes(present), present.astype(np.float32)
            values = present @ model.weights / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            best[row:row + len(values)] = values.argmax(axis=1)
            score[row:row + len(values)] = values.max(axis=1)
            reached[row:row + len(values)] &= values.max(axis=1) >= model.least[sizes]
        best[~lettered], score[~lettered] = len(model.languages), 0
    return best, score, reached


def _score_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    languages = np.array([*model.languages, UNDETERMINED], object)
    for batch in batches:
        best, score, reached = _judged(batch.column(1), model)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(languages[best], pa.string()), pa.array(score.clip(0, 1)), pa.array(reached)],
            names=["doc_id", "lang_pred", "score", "known"])
