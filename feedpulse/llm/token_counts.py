"""Token counts of whole documents, huge ones by overlapping chunks.

A huge text is never encoded in one call. Chunks that overlap are encoded with
character offsets, and two neighbours are spliced at a place where both have a
token boundary and white space follows another character: the tokenizer always
splits there, so what comes before does not depend on what comes after. Where
the overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedpulse.llm.text_arrays import text_slices
from feedpulse.llm.token_pieces import encoder_for, tokenizer_json

#: Characters of a chunk and of its first overlap. Texts up to a chunk are not cut.
CHUNK, OVERLAP = 65_536, 512
#: Characters at either end of an overlap where no splice is made: longer than any special token's string.
MARGIN = 32


def count_tokens(docs: DataFrame, limit: int = 512, tokenizer_path: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    Counts are those of the whole text without begin or end tokens; over_limit
    marks more than ``limit`` tokens. A null text is empty and has none. Only
    doc_id and text are read; the tokenizer file is read on the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path, "byte_bpe_50k.json"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                sizes = np.diff(offsets)
                tokens = np.zeros(len(sizes), np.int64)
                huge = sizes > CHUNK
                for k in np.flatnonzero(huge):
                    text = data[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8")
                    tokens[k] = count_by_chunks(text, encoder.tokenizer)
                if huge.any():  # the others, without them
                    data = data[np.repeat(~huge, sizes)]
                    offsets = np.concatenate(([0], np.cumsum(sizes[~huge])))
                tokens[~huge] = encoder.count(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def count_by_chunks(text: str, tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, encoding about ``chunk`` characters at a time where splices allow."""
    total, done, end = 0, 0, chunk  # tokens up to the character ``done`` are in the total
    left = _token_ends(text, 0, end, tokenizer)
    while end < len(text):
        splice, wide = None, overlap
        while splice is None:
            start = max(end - wide, done)
            right = _token_ends(text, start, end + chunk, tokenizer)
            splice = _last_common(text, left, right, start + MARGIN, end - MARGIN)
            if splice is None and start == done:  # no splice in all that is open: read on instead
                end += max(chunk, end - done)
                left = _token_ends(text, done, end, tokenizer)
                break
            wide *= 2
        else:
            total += int(np.count_nonzero((left > done) & (left <= splice)))
            done, end, left = splice, end + chunk, right
    return total + int(np.count_nonzero(left > done))


def _token_ends(text: str, start: int, end: int, tokenizer) -> np.ndarray:
    """Where the tokens of a part of the text end, in characters of the whole text."""
    offsets = tokenizer.encode(text[start:end], add_special_tokens=False).offsets
    return np.fromiter((b for _, b in offsets), np.int64, len(offsets)) + start


def _last_common(text: str, left: np.ndarray, right: np.ndarray, low: int, high: int) -> int | None:
    """The last place within the range where both encodings split and the tokenizer must."""
    for at in np.intersect1d(left[(left >= low) & (left <= high)], right)[::-1].tolist():
        if text[at] in " \n\t\r" and not text[at - 1].isspace():
            return at
    return None
