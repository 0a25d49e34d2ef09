"""Fingerprints that stay alike when a document is edited in places.

A rolling hash over seven bytes decides where a text is cut, so an edit moves
only the cuts next to it. Each piece adds one character to a signature. The
coarseness of the cuts follows the text's length, and two texts are compared
by edit distance at a coarseness that both signatures have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from feedpulse.llm.text_arrays import mix

#: Pieces of a signature at most, bytes of the rolling hash, and the run of characters that alike signatures share.
PIECES, WINDOW, COMMON = 64, 7, 7
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: Characters of text that one range of documents should hold, and the most ranges, whose starts every task knows.
#: Ranges are read row by row, so larger ones take longer but no more memory.
RANGE_CHARACTERS, RANGES = 8_000_000, 8192


def fingerprint(text: bytes) -> str:
    """``level:signature:coarser signature``; a place is cut at a level with probability 1 / 2**level."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    rolled = np.zeros(len(data), np.uint64)
    for k in range(min(WINDOW, len(data))):
        rolled[k:] += data[:len(data) - k] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
    rolled = mix(rolled)
    lowest = rolled & (~rolled + np.uint64(1))
    levels = np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64)
    at_least = np.cumsum(np.bincount(levels, minlength=65)[::-1])[::-1]
    level = int(np.argmax(at_least < PIECES))
    return f"{level}:{_signature(rolled, levels, level)}:{_signature(rolled, levels, level + 1)}"


def _signature(rolled: np.ndarray, levels: np.ndarray, level: int) -> str:
    starts = np.flatnonzero(levels >= level) + 1
    starts = np.concatenate(([0], starts[starts < len(rolled)]))
    if not len(rolled):
        return ""
    return LETTERS[(mix(np.add.reduceat(rolled, starts)) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def likeness(pairs: list[tuple[str, str]]) -> np.ndarray:
    """0 to 1 for each pair of fingerprints: 1 for equal ones, 0 without a common run or level."""
    result = np.zeros(len(pairs))
    compared, left, right = [], [], []
    for at, (a, b) in enumerate(pairs):
        if a == b:
            result[at] = 1
            continue
        (level_a, *sides_a), (level_b, *sides_b) = a.split(":"), b.split(":")
        step = int(level_b) - int(level_a)
        if abs(step) > 1:
            continue
        a, b = sides_a[max(step, 0)], sides_b[max(-step, 0)]
        run = min(COMMON, len(a), len(b))
        if run and not {a[k:k + run] for k in range(len(a) - run + 1)}.isdisjoint(
                b[k:k + run] for k in range(len(b) - run + 1)):
            compared.append(at)
            left.append(a)
            right.append(b)
    if compared:
        longest = np.maximum(list(map(len, left)), list(map(len, right)))
        result[compared] = 1 - edit_distances(left, right) / longest
    return result


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Insertions, deletions and replacements between the strings of each pair."""
    a, b = (np.array([list(x.ljust(PIECES + 1).encode()) for x in side]) for side in (left, right))
    sizes = np.array([[len(x), len(y)] for x, y in zip(left, right)])
    places = np.arange(PIECES + 2)
    row = np.tile(places, (len(left), 1))
    result = sizes[:, 1].copy()
    for k in range(PIECES + 1):
        above = row + 1
        above[:, 1:] = np.minimum(above[:, 1:], row[:, :-1] + (a[:, k:k + 1] != b))
        row = np.minimum.accumulate(above - places, axis=1) + places  # insertions
        done = sizes[:, 0] == k + 1
        result[done] = row[done, sizes[done, 1]]
    return result


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text and its neighbour by doc_id.

    The edited text has its last quarter of characters replaced by the start
    of the next document's text; the last document is followed by the first.
    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next), one row per row of ``docs``. A null text is empty;
    a null doc_id comes first; rows that repeat an id are ordered by text.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.length("text")).alias("size"), F.min("doc_id").alias("first")).first()
    ranges = min(RANGES, 1 + (size.size or 0) // RANGE_CHARACTERS)
    cuts = rows.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    bounds = sorted({size.first, *(cuts or [])}) if ranges > 1 else [size.first]
    starts = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    # A range's first document also ends the range before it, as the neighbour of that one's last.
    own = range_of(F.col("doc_id"), starts, len(bounds))
    dealt = rows.withColumn("own", own).withColumn("range", F.explode(F.when(
        F.col("doc_id") == F.get(starts, F.col("own")),
        F.array(F.struct(F.col("own").alias("id"), F.lit(False).alias("follows")),
                F.struct(F.pmod(F.col("own") - 1, F.lit(len(bounds))).alias("id"), F.lit(True).alias("follows"))))
        .otherwise(F.array(F.struct(F.col("own").alias("id"), F.lit(False).alias("follows"))))))
    ordered = dealt.select("range.id", "range.follows", "doc_id", "text") \
        .repartitionById(len(bounds), F.col("id")).sortWithinPartitions("id", "follows", "doc_id", "text")
    out = ordered.mapInArrow(_compare_batches, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double")
    return out.withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(lowest)))


def range_of(value: Column, starts: Column, count: int) -> Column:
    """Index of the last start that is not above the value, by halving steps."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, count.bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step) <= value, at + step).otherwise(at))


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by range and id; each needs the one after it, maybe of the next batch."""
    waiting = None
    for batch in batches:
        rows, mine = [], []
        for row in zip(*(batch.column(k) for k in range(4))):
            row = tuple(x.as_py() for x in row)
            row = (*row, fingerprint(row[3].encode()))
            if waiting and waiting[0] == row[0] and not waiting[1]:
                rows.append(_edited(waiting, row))
                mine.append((waiting[4], row[4]))
            waiting = row
        if rows:
            yield _result(rows, mine)


def _edited(row: tuple, following: tuple) -> tuple:
    text = row[3]
    quarter = len(text) // 4
    edited = (text[:len(text) - quarter] + following[3][:quarter]).encode()
    return row[2], len(text), hashlib.sha256(edited).hexdigest(), row[4], fingerprint(edited)


def _result(rows: list[tuple], neighbours: list[tuple[str, str]]) -> pa.RecordBatch:
    columns = list(map(list, zip(*rows)))
    near = likeness([*zip(columns[3], columns[4]), *neighbours])
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), pa.array(near[:len(rows)]), pa.array(near[len(rows):])],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
