"""Pack tokenized documents into training sequences of a fixed length.

Each task packs its documents as they come and keeps a fixed number of
sequences open. A document goes to the open sequence that it fills best. If it
fits none, the fullest one takes the document's beginning, is full and leaves.
What is open at the end is merged with the leftovers of other tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from feedpulse.llm.storage import stored
from feedpulse.llm.text_arrays import text_slices
from feedpulse.llm.token_pieces import encoder_for, tokenizer_json

LENGTH, OPEN_WINDOWS, END_ID = 4096, 16, 2
#: Tasks whose leftovers are merged together: at most so many times OPEN_WINDOWS sequences.
MERGED_TASKS = 64
COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
           "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary()}
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Window:
    """Pieces (doc_id, start, ids, doc_tokens) of one open sequence."""

    def __init__(self) -> None:
        self.pieces, self.filled = [], 0

    def add(self, piece: tuple) -> None:
        self.pieces.append(piece)
        self.filled += len(piece[2])


class Packer:
    """Sequences numbered upward from ``first``; finished pieces gather in ``rows``."""

    def __init__(self, first: int):
        self.next, self.open, self.rows = first, [], []

    def place(self, doc_id: int | None, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= LENGTH:
            self.emit([(doc_id, start, ids[start:start + LENGTH], total)])
            start += LENGTH
        while start < total:
            size = total - start
            fitting = [w for w in self.open if LENGTH - w.filled >= size]
            if fitting:
                window = max(fitting, key=lambda w: w.filled)
            elif len(self.open) < OPEN_WINDOWS:
                window = Window()
                self.open.append(window)
            else:
                window = max(self.open, key=lambda w: w.filled)
                size = LENGTH - window.filled
            window.add((doc_id, start, ids[start:start + size], total))
            start += size
            if window.filled == LENGTH:
                self.open.remove(window)
                self.emit(window.pieces)

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids), total, self.next, offset, None))
            offset += len(ids)
        self.next += 1

    def leave(self) -> None:
        """Rows of the open windows, with their ids and without a sequence."""
        self.rows += [(doc_id, start, len(ids), 0, total, None, 0, ids.tobytes())
                      for window in self.open for doc_id, start, ids, total in window.pieces]

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(COLUMNS)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COLUMNS.values())], names=list(COLUMNS))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of all rows of ``docs``, each with its place in a sequence.

    A document's ids are those of its whole text and a closing id 2; a null
    text is empty and has only that. Returns (doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset). All sequences are full but
    the last of each merged group of leftovers, whose rest is cut into
    lengths that are powers of two, as these need no padding. Only doc_id and
    text are read; rows that repeat an id are packed each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path, "word_bpe_49k.json"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value, ignore_case_and_space=True)
        packer = Packer(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                ids, ranges = encoder.encode(data, offsets)
                ids = np.insert(ids, ranges[1:], END_ID).astype("<u4")
                ranges = ranges + np.arange(len(ranges))
                for k, doc_id in enumerate(batch.column(0).slice(row, len(ranges) - 1).to_pylist()):
                    packer.place(doc_id, ids[ranges[k]:ranges[k + 1]])
                yield packer.take()
        packer.leave()
        yield packer.take()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = rows.mapInArrow(pack, SCHEMA + ", ids binary").withColumn("task", F.spark_partition_id())
    pieces = stored(pieces, "pieces")
    full = pieces.where("sequence_id is not null").drop("ids", "task")
    left = pieces.where("sequence_id is null").withColumn("merged", F.floor(F.col("task") / MERGED_TASKS))
    return full.union(left.groupBy("merged").applyInArrow(_merge, SCHEMA))


def _merge(table: pa.Table) -> pa.Table:
    """Fill sequences from leftovers in order; the rest ends in lengths that are powers of two."""
    table = table.sort_by([("task", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
    packer = Packer((1 << 62) + (table.column("merged")[0].as_py() << 32))
    rest = sum(table.column("length").to_pylist())
    window, room = [], _sequence_length(rest)
    for row in table.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist():
        ids, at = np.frombuffer(row["ids"], "<u4"), 0
        while at < len(ids):
            part = ids[at:at + room]
            window.append((row["doc_id"], row["start"] + at, part, row["doc_tokens"]))
            at, room, rest = at + len(part), room - len(part), rest - len(part)
            if not room:
                packer.emit(window)
                window, room = [], _sequence_length(rest)
    return pa.Table.from_batches([packer.take()]).drop_columns(["ids"])


def _sequence_length(rest: int) -> int:
    return LENGTH if rest >= LENGTH else 1 << max(rest.bit_length() - 1, 0)
