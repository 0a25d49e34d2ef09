"""Hard negatives for contrastive training, found exactly with an R-tree.

A hard negative of an anchor and one of its positives scores nearly as high as
the positive but has another label. Scores are inner products. The vectors are
packed by sort-tile-recursive order: coordinate after coordinate they are
sorted and cut into slabs, so that near vectors share a page. A page's bounding
box gives an interval for each coordinate's product with an anchor, and thus
bounds for every score in the page. A search takes the most promising page
first and leaves out those outside the wanted scores and those that lie
strictly below the k-th best row found so far.

The tree's upper level are tiles of the whole table, which are shared out over
the cluster in blocks; anchors travel only to tiles that can matter to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from feedpulse.llm.storage import stored
from feedpulse.llm.vectors import finite

#: About so many rows decide where tiles are cut, and give searches a first bound. They are no results by themselves.
SAMPLE_ROWS = 8192
#: At most so many tiles; bytes of vectors in a block of one; rows of a page.
TILES, BLOCK_BYTES, PAGE = 1024, 4 << 20, 256
#: Coordinates that are cut, those with the largest variance first.
CUT_COORDINATES = 4
#: Searches that meet a block in one task, and those that walk its pages together.
SEARCHES, TOGETHER = 20_000, 64
_QUERY = "anchor long, positive long, label long, same boolean, least double, most double, vector binary"


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        least: int = 80, most: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition on the rows of ``vectors``, of which vec_id,
    embedding and label are read. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. Each gets up to
    ``negatives`` rows of other labels whose scores are from ``least`` to
    ``most`` percent of the positive's. Higher scores come first, equal ones by
    vec_id. Scores are exact for whole numbers while they stay under 2^46.

    Rows without an id or label take no part, nor do those with a null or
    non-finite entry; a vector shorter than others counts as filled up with
    zeros. A repeated row takes part each time, but no row is a positive of an
    anchor with its own id. Of anchors that share an id one counts, and of
    positives that do the best.
    """
    entries = F.col("embedding").cast("array<double>")
    rows = vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()) \
        .select(F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("label"), entries.alias("embedding"),
                anchors.alias("is_anchor"))
    count, size = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    size = max(size or 0, 1)
    sample = rows.sample(min(1.0, SAMPLE_ROWS / max(count, 1)), seed=0).select("id", "label", "embedding").toArrow()
    tree = _Tree(sample, count, size)
    blocks = stored(tree.packed(rows), "vector_blocks")
    tree.bounded(blocks)

    own = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    own = stored(own.select(F.col("id").alias("anchor"), "row.*"), "anchors")
    everything = [F.lit(x).alias(name) for name, x in (("least", float("-inf")), ("most", float("inf")))]
    near = stored(tree.nearest(blocks, own.select("anchor", F.col("anchor").alias("positive"), "label", F.lit(True).alias("same"),
                                                  *everything, "embedding"), positives), "positives")
    windows = near.groupBy("anchor", F.col("id").alias("positive")).agg(F.max("score").alias("positive_score"))
    searches = windows.join(own, "anchor").select(
        "anchor", "positive", "label", F.lit(False).alias("same"), (least * F.col("positive_score")).alias("least"),
        (most * F.col("positive_score")).alias("most"), "embedding")
    found = tree.nearest(blocks, searches, negatives)
    return found.join(windows, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), size))
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and box, scores that no vector in the box goes below or above."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    rounding = 1e-13 * np.abs(vectors) @ np.maximum(np.abs(low), np.abs(high)).T
    return up @ low.T + down @ high.T - rounding, up @ high.T + down @ low.T + rounding


def _slabs(leaves: int, coordinates: int) -> int:
    """Into how many slabs the next coordinate is cut, so that all cuts together give the leaves."""
    return int(np.ceil(leaves ** (1 / max(coordinates, 1)) - 1e-9))


def _packed_order(vectors: np.ndarray, rows: np.ndarray, leaves: int, coordinates: np.ndarray) -> np.ndarray:
    """The rows in sort-tile-recursive order."""
    if leaves <= 1 or not len(coordinates):
        return rows
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    slabs = _slabs(leaves, len(coordinates))
    return np.concatenate([_packed_order(vectors, part, -(-leaves // slabs), coordinates[1:])
                           for part in np.array_split(rows, slabs)])


class _Tree:
    """Where the tiles are cut, how many blocks each has, and their boxes. Bounded by TILES and SAMPLE_ROWS."""

    def __init__(self, sample: pa.Table, count: int, size: int) -> None:
        self.size = size
        self.ids, self.labels = (sample[name].to_numpy() for name in ("id", "label"))
        self.vectors = _matrix(sample["embedding"].combine_chunks(), size)
        self.coordinates = np.argsort(-self.vectors.var(axis=0), kind="stable")[:CUT_COORDINATES] if len(self.ids) else np.arange(1)
        block_rows = max(PAGE, BLOCK_BYTES // (8 * size))
        self.leaves = max(1, min(TILES, -(-count // block_rows), len(self.ids) // 16))
        self.cuts: list = []
        self.cuts = self._cut(np.arange(len(self.ids)), self.leaves, 0)
        held = np.bincount(self.tile(self.vectors)) if len(self.ids) else np.ones(1)
        #: A tile with more rows than a block, such as copies that no cut parts, has several blocks.
        self.parts = np.maximum(1, np.ceil(held / max(len(self.ids), 1) * count / block_rows)).astype(int)
        self.low = self.high = np.zeros((0, size))

    def _cut(self, rows: np.ndarray, leaves: int, depth: int) -> list:
        """Nested lists of (upper ends of slabs, what each slab is cut into)."""
        if leaves <= 1 or depth == len(self.coordinates) or not len(rows):
            return []
        slabs = _slabs(leaves, len(self.coordinates) - depth)
        values = self.vectors[rows, self.coordinates[depth]]
        ends = np.unique(np.quantile(values, np.linspace(0, 1, slabs + 1)[1:-1]))
        slab = np.searchsorted(ends, values)
        return [ends, [self._cut(rows[slab == k], -(-leaves // slabs), depth + 1) for k in range(len(ends) + 1)]]

    def tile(self, vectors: np.ndarray) -> np.ndarray:
        """The tile of each vector."""
        found, following = np.zeros(len(vectors), int), [0]

        def place(cut: list, rows: np.ndarray, depth: int) -> None:
            if not cut:
                found[rows] = following[0]
                following[0] += 1
                return
            slab = np.searchsorted(cut[0], vectors[rows, self.coordinates[depth]])
            for k, inner in enumerate(cut[1]):
                place(inner, rows[slab == k], depth + 1)

        place(self.cuts, np.arange(len(vectors)), 0)
        return found

    def packed(self, rows: DataFrame) -> DataFrame:
        """One row for each page: its tile and block, box, ids, labels and vectors."""
        tree = rows.sparkSession.sparkContext.broadcast(self)

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _matrix(batch.column(2), tree.value.size)
                tile = tree.value.tile(vectors)
                order = (batch.column(0).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tile.astype(np.int32)), pa.array((order.astype(int) % tree.value.parts[tile]).astype(np.int32)),
                     batch.column(0), batch.column(1), pa.array([v.tobytes() for v in vectors], pa.binary())],
                    names=["tile", "part", "id", "label", "vector"])

        def paged(block: pd.DataFrame) -> pd.DataFrame:
            vectors = np.frombuffer(b"".join(block["vector"])).reshape(len(block), -1)
            pages = -(-len(block) // PAGE)
            order = _packed_order(vectors, np.arange(len(block)), pages, tree.value.coordinates)
            ids, labels = block["id"].to_numpy()[order], block["label"].to_numpy()[order]
            return pd.DataFrame([
                (block["tile"].iloc[0], block["part"].iloc[0], vectors[order[k]].min(axis=0), vectors[order[k]].max(axis=0),
                 ids[k], labels[k], vectors[order[k]].tobytes())
                for k in (slice(at, at + PAGE) for at in range(0, len(block), PAGE))],
                columns=["tile", "part", "low", "high", "ids", "labels", "vectors"])

        return rows.select("id", "label", "embedding") \
            .mapInArrow(dealt, "tile int, part int, id long, label long, vector binary") \
            .groupBy("tile", "part").applyInPandas(paged, "tile int, part int, low array<double>, high array<double>, "
                                                          "ids array<long>, labels array<long>, vectors binary")

    def bounded(self, blocks: DataFrame) -> None:
        """Learn the boxes of the tiles: at most TILES rows for each coordinate."""
        ends = blocks.select("tile", F.posexplode(F.arrays_zip("low", "high")).alias("at", "end")) \
            .groupBy("tile", "at").agg(F.min("end.low").alias("low"), F.max("end.high").alias("high")).toPandas()
        self.low, self.high = (np.full((len(self.parts), self.size), x) for x in (np.inf, -np.inf))
        self.low[ends["tile"], ends["at"]], self.high[ends["tile"], ends["at"]] = ends["low"], ends["high"]
        #: Tiles that hold a row.
        self.used = np.flatnonzero(np.isfinite(self.low).all(axis=1))

    def nearest(self, blocks: DataFrame, searches: DataFrame, k: int) -> DataFrame:
        """(anchor, positive, id, score, rank): the k best rows of each search.

        A search has a vector, a label that rows must share or not, and the
        least and most of 100 times the score.
        """
        tree, keys = searches.sparkSession.sparkContext.broadcast(self), ["tile", "part", "share"]
        searches = stored(searches, "searches")
        shares = max(1, -(-searches.count() // SEARCHES))

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    yield tree.value.routed(batch.slice(start, 512), k, shares)

        def answered(pages: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            parts = [x for x in _answers(pages, asked, k)] if len(pages) and len(asked) else []
            return pd.concat(parts) if parts else pd.DataFrame({n: [] for n in ("anchor", "positive", "id", "score")})

        asked = searches.mapInArrow(sent, f"tile int, part int, share int, bar double, {_QUERY}")
        there = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        found = there.groupBy(*keys).cogroup(asked.groupBy(*keys)) \
            .applyInPandas(answered, "anchor long, positive long, id long, score double")
        rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    def routed(self, searches: pa.RecordBatch, k: int, shares: int) -> pa.RecordBatch:
        """The searches, once for each block that they must see, with the k-th best score in the sample as a first bar."""
        vectors = _matrix(searches.column(6), self.size)
        anchor, label, same, least, most = (searches.column(i).to_numpy(zero_copy_only=False)[:, None] for i in (0, 2, 3, 4, 5))
        bar = np.full(len(vectors), -np.inf)
        if len(self.ids) >= k:
            scores = _fitting(vectors @ self.vectors.T, self.ids, self.labels, anchor, label, same, least, most)
            bar = np.partition(scores, -k, axis=1)[:, -k]
        below, above = _bounds(vectors, self.low[self.used], self.high[self.used])
        row, at = np.nonzero((100 * above >= least) & (100 * below <= most) & (above >= bar[:, None]))
        tile = self.used[at]
        parts = self.parts[tile]
        row, tile = np.repeat(row, parts), np.repeat(tile, parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        share = (anchor[row, 0] // 7) % shares
        taken = searches.take(pa.array(row))
        binary = pa.array([vectors[r].tobytes() for r in row], pa.binary())
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x.astype(np.int32)) for x in (tile, part, share)), pa.array(bar[row]), *taken.columns[:6], binary],
            names=["tile", "part", "share", "bar", "anchor", "positive", "label", "same", "least", "most", "vector"])


def _fitting(scores: np.ndarray, ids, labels, anchor, label, same, least, most) -> np.ndarray:
    """The scores, those of rows that a search may not return as minus infinity."""
    fits = ((labels == label) == same) & (ids != anchor) & (100 * scores >= least) & (100 * scores <= most)
    return np.where(fits, scores, -np.inf)


def _answers(pages: pd.DataFrame, asked: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k best rows of the pages for each search, which visits pages from the most promising one on."""
    low, high = (np.stack(pages[name]) for name in ("low", "high"))
    held = [(np.frombuffer(v).reshape(len(i), -1), np.asarray(i), np.asarray(g))
            for v, i, g in zip(pages["vectors"], pages["ids"], pages["labels"], strict=True)]
    asked = asked.sort_values(["anchor", "positive"])
    for start in range(0, len(asked), TOGETHER):
        part = asked.iloc[start:start + TOGETHER]
        vectors = np.frombuffer(b"".join(part["vector"])).reshape(len(part), -1)
        anchor, label, same, least, most = (part[n].to_numpy()[:, None] for n in ("anchor", "label", "same", "least", "most"))
        below, above = _bounds(vectors, low, high)
        wanted = (100 * above >= least) & (100 * below <= most)
        bar = part["bar"].to_numpy().copy()
        score, found = np.full((len(part), k), -np.inf), np.full((len(part), k), np.iinfo(np.int64).max)
        queue = [(-above[wanted[:, p], p].max(), p) for p in np.flatnonzero(wanted.any(axis=0))]
        heapify(queue)
        while queue:
            best, page = heappop(queue)
            if -best < bar.min():
                break
            rows = np.flatnonzero(wanted[:, page] & (above[:, page] >= bar))
            if not len(rows):
                continue
            there, ids, labels = held[page]
            new = _fitting(vectors[rows] @ there.T, ids, labels, anchor[rows], label[rows], same[rows], least[rows], most[rows])
            limit = np.maximum(bar[rows], np.partition(new, -k, axis=1)[:, -k] if len(ids) > k else -np.inf)
            row, at = np.nonzero((new >= limit[:, None]) & (new > -np.inf))
            # What each search has, k entries, and what the page adds: the first k of both stay.
            owner = np.concatenate((np.repeat(np.arange(len(rows)), k), row))
            scores, names = np.concatenate((score[rows].ravel(), new[row, at])), np.concatenate((found[rows].ravel(), ids[at]))
            order = np.lexsort((names, -scores, owner))
            first = order[np.searchsorted(owner[order], np.arange(len(rows)))[:, None] + np.arange(k)]
            score[rows], found[rows] = scores[first], names[first]
            bar[rows] = np.maximum(bar[rows], score[rows, -1])
        row, at = np.nonzero(score > -np.inf)
        yield pd.DataFrame({"anchor": anchor[row, 0], "positive": part["positive"].to_numpy()[row],
                            "id": found[row, at], "score": score[row, at]})
