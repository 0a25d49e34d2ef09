"""Near-duplicate documents by similarity sketches of their word shingles.

Each document's shingles are thrown into the coordinates of a fixed-size
sketch, round after round with new hash functions, until every coordinate
holds one; the last rounds aim at one coordinate each, so none stays empty.
One or two rounds fill the sketch of a long text, and the share of equal
coordinates is concentrated around the true similarity. Bands of coordinates
then name the candidates, and full shingle sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from feedpulse.llm.components import components
from feedpulse.llm.storage import stored
from feedpulse.llm.text_arrays import mix, shingle_sets, text_slices

#: A pair at similarity 0.8 shares none of the 42 bands with probability 3e-6.
BANDS, BAND_ROWS = 42, 6
#: Documents and shingles compared in one step; larger families are dealt out in blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 400_000
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when their shingle sets have at least
    ``percent`` of their union in common; component_id is the smallest doc_id
    reachable over links, and kept marks that document. Only doc_id and text
    are read. A document without words or without an id is linked with
    nothing and kept; rows that repeat an id share its component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(
        lambda batches: _sketch_batches(batches, shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    # Equal shingle sets are one text from here on, whatever the number of copies.
    classes = stored(sketches.where("set_a is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")), "classes")
    families = _families(classes)
    linked = _linked(texts, families, shingle_words, percent)
    member = classes.select("set_a", "set_b", "node").join(linked, "node", "left") \
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.drop("bands").join(member, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _families(classes: DataFrame) -> DataFrame:
    """(node, component, n_shingles) of texts that share a band with another, directly or over others."""
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    edges = bands.join(shared, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return stored(components(edges).join(classes.select("node", "n_shingles"), "node"), "families")


def _linked(texts: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, component) of the texts that are connected by similarity within each family.

    Small families are compared whole. A large one is cut into blocks, and one
    block meets all others first. That connects most copies of one text; only
    the texts outside the family's largest component then have to meet all
    others, as two texts of one component need no further link.
    """
    sizes = stored(families.groupBy("component").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
        .withColumn("blocks", _blocks("members", "shingles")), "sizes")
    small = F.col("blocks") == 1
    total = sizes.agg(F.sum(F.when(small, F.col("members"))).alias("members"),
                      F.sum(F.when(small, F.col("shingles"))).alias("shingles"), F.max("blocks").alias("blocks")).first()
    bins = 1 + max((total.members or 0) // BLOCK_DOCUMENTS, (total.shingles or 0) // BLOCK_SHINGLES)
    dealt = families.join(sizes.drop("members", "shingles"), "component").select(
        "node", F.when(small, -1 - F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("family"),
        _dealt("blocks").alias("own"), F.lit(1).alias("first"), "blocks")
    links = stored(_confirmed_links(texts, dealt, shingle_words, percent), "links")
    linked = components(links)
    if (total.blocks or 0) <= 2:  # every text has met all others of its family
        return linked
    large = families.join(sizes.where("blocks > 2").select("component"), "component")
    apart = stored(_those_apart(large, linked), "apart")
    if apart.isEmpty():
        return linked
    return components(links.union(stored(_confirmed_links(texts, apart, shingle_words, percent), "more_links")))


def _blocks(members: str, shingles: str) -> Column:
    return F.greatest(F.ceil(F.col(members) / BLOCK_DOCUMENTS), F.ceil(F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def _dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def _those_apart(families: DataFrame, linked: DataFrame) -> DataFrame:
    """Families with texts outside their largest component, whose blocks come first."""
    members = families.select("node", "n_shingles", F.col("component").alias("family")).join(linked, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    parts = members.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    main = F.max(F.struct("n", "component", "shingles"))
    sizes = parts.groupBy("family").agg(main.alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles")) \
        .where("n > main.n").select(
            "family", F.col("main.component").alias("main"), F.col("main.n").alias("main_n"),
            F.col("main.shingles").alias("main_shingles"), (F.col("n") - F.col("main.n")).alias("n"),
            (F.col("shingles") - F.col("main.shingles")).alias("shingles")) \
        .withColumns({"first": _blocks("n", "shingles"), "others": _blocks("main_n", "main_shingles")})
    own = F.when(F.col("component") != F.col("main"), _dealt("first")).otherwise(F.col("first") + _dealt("others"))
    return members.join(sizes.drop("n", "shingles"), "family").select(
        "node", "family", own.alias("own"), "first", (F.col("first") + F.col("others")).alias("blocks"))


def _confirmed_links(texts: DataFrame, dealt: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) found where each family's ``first`` blocks meet all its blocks.

    ``dealt`` has (node, family, own, first, blocks), own being the node's
    block. No task gets more than two blocks at a time.
    """
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))) \
        .when(F.col("own") < F.col("first"), F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))) \
        .otherwise(F.sequence(F.lit(0), F.col("first") - 1))
    meetings = dealt.select("node", "family", "own", F.explode(others).alias("other"))
    wanted = texts.join(dealt.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = meetings.join(wanted, meetings.node == wanted.doc_id).select(
        "node", "text", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return groups.groupBy("family", "i", "j").applyInArrow(
        lambda table: _links_of_block(table, shingle_words, percent), "a long, b long")


def _sketch_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for row, data, offsets in text_slices(batch.column(1)):
            own = ids.slice(row, len(offsets) - 1)
            flat, ranges = shingle_sets(data, offsets, shingle_words)
            sizes = np.diff(ranges)
            usable = (sizes > 0) & np.asarray(own.is_valid())
            bands = band_hashes(sketch(flat, ranges))
            sums = [_set_sums(flat, ranges, np.uint64(seed)) for seed in (1, 2)]
            nulls = pa.array(~usable)
            yield pa.RecordBatch.from_arrays([
                own, pa.array(sizes), *(pa.array(s.view(np.int64), mask=~usable) for s in sums),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)),
                    pa.array(bands.ravel().view(np.int64)), mask=nulls),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _set_sums(flat: np.ndarray, ranges: np.ndarray, seed: np.uint64) -> np.ndarray:
    """One number for each whole set; two of them with different seeds name it."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(flat + seed))))
    return total[ranges[1:]] - total[ranges[:-1]]


def sketch(flat: np.ndarray, ranges: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The ``size`` coordinates of every set; sets without elements stay empty."""
    sizes = np.diff(ranges)
    cells = np.full(len(sizes) * size, _EMPTY)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    elements = flat
    for turn in range(2 * size):
        value = mix(elements ^ np.uint64((turn + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1))
        if turn < size:  # a coordinate by hash
            at = ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:  # this turn's own coordinate
            at = turn - size
        at = owner * size + at
        free = cells[at] == _EMPTY
        np.minimum.at(cells, at[free], mix(value[free]) >> np.uint64(1))
        open_sets = (cells.reshape(-1, size) == _EMPTY).any(axis=1)
        if turn < 8 or turn % 16 == 0:
            keep = open_sets[owner]
            elements, owner = elements[keep], owner[keep]
        if not len(owner):
            break
    return cells.reshape(-1, size)


def band_hashes(cells: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates, different for different bands."""
    parts = cells.reshape(len(cells), -1, BAND_ROWS)
    out = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out


def _links_of_block(table: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Compare the full sets of one block's texts and link each to the first of its component."""
    ids = table.column("node").to_numpy()
    sets, owners = [], []
    for row, data, offsets in text_slices(table.column("text")):
        flat, ranges = shingle_sets(data, offsets, shingle_words)
        sets.append(flat)
        owners.append(np.repeat(np.arange(len(ranges) - 1) + row, np.diff(ranges)))
    common = _intersections(np.concatenate(sets), np.concatenate(owners), len(ids))
    sizes = np.diag(common)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    labels = np.arange(len(ids))
    while True:
        least = np.where(linked, labels[None, :], len(ids)).min(axis=1)
        if (least == labels).all():
            break
        labels = least
    moved = labels != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[labels[moved]]},
                    schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _intersections(elements: np.ndarray, owners: np.ndarray, n: int, width: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections; the diagonal has each set's own size."""
    order = np.argsort(elements)
    elements, owners = elements[order], owners[order]
    first = np.concatenate(([True], elements[1:] != elements[:-1]))
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1  # others meet nothing
    common = np.zeros((n, n), np.int64)
    column = np.cumsum(first[shared]) - 1
    rows = owners[shared]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        block = np.zeros((n, width), np.float32)
        block[rows[a:b], column[a:b] - start] = 1
        common += np.rint(block @ block.T).astype(np.int64)
    np.fill_diagonal(common, np.bincount(owners, minlength=n))
    return common
