"""Token ids of whole text columns, encoding each distinct piece of text once.

A byte-pair tokenizer first splits a text by a pattern and then encodes each
part by itself. Both supported patterns always split where white space follows
another character, and where one of ``.,!?;:`` follows a letter or digit.
Texts cut there give the same ids in pieces as in one, and most pieces are
words that were seen before.
"""

from __future__ import annotations

import os

import numpy as np

from feedpulse.llm.text_arrays import is_space, lower_ascii, span_hashes

#: Pieces remembered by one Python worker before it starts afresh.
REMEMBERED = 1_500_000
_SLOTS = 1 << 22
_encoders: dict = {}


def tokenizer_json(path: str | None, name: str) -> str:
    """Content of a tokenizer file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoder_for(definition: str, ignore_case_and_space: bool = False) -> PieceEncoder:
    """This worker's encoder for a tokenizer; it keeps what it learned for later tasks."""
    key = (hash(definition), ignore_case_and_space)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(definition, ignore_case_and_space)
    return _encoders[key]


class PieceEncoder:
    """``ignore_case_and_space``: the tokenizer lower-cases and drops white space."""

    def __init__(self, definition: str, ignore_case_and_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ignore = ignore_case_and_space
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entries = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        self.counts, self.starts, self.size, self.used = np.zeros(1, np.int32), np.zeros(1, np.int64), 1, 0
        self.ids = np.zeros(1 << 16, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a slice of texts, and each text's range in them."""
        entries, ranges = self._pieces(data, offsets)
        counts = self.counts[entries]
        ends = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        at = np.repeat(self.starts[entries] - ends[:-1], counts) + np.arange(ends[-1])
        return self.ids[at], ends[ranges]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text of a slice."""
        entries, ranges = self._pieces(data, offsets)
        return np.diff(np.concatenate(([0], np.cumsum(self.counts[entries], dtype=np.int64)))[ranges])

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        space = is_space(data)
        lower = lower_ascii(data)
        word = ((lower >= 97) & (lower <= 122)) | ((data >= 48) & (data <= 57))
        stop = np.isin(data, np.frombuffer(b".,!?;:", np.uint8))
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | (stop[1:] & word[:-1])
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        if self.ignore and len(data):
            # White space leads its piece; the piece begins after it.
            solid = np.concatenate((np.flatnonzero(~space), [len(data)]))
            starts = np.minimum(solid[np.searchsorted(solid, starts)], ends)
            starts, ends = starts[starts < ends], ends[starts < ends]
        # The strings of special tokens tell cases apart.
        same = self.ignore and not ((data[1:] == 124) & (data[:-1] == 60)).any()
        return self._lookup(data, starts, ends, span_hashes(lower if same else data, starts, ends)), \
            np.searchsorted(starts, offsets)

    def _lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        if self.size > REMEMBERED:
            self._forget()
        slots = (hashes >> np.uint64(20)).astype(np.int64) & (_SLOTS - 1)
        entries = self.entries[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            whole = data.tobytes()
            texts = [whole[a:b].decode("utf-8") for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            found = [e.ids for k in range(0, len(texts), 4096)
                     for e in self.tokenizer.encode_batch_fast(texts[k:k + 4096], add_special_tokens=False)]
            entries[missing] = back + self.size
            self._remember(found)
            self.keys[slots[first]] = new
            self.entries[slots[first]] = np.arange(self.size - len(new), self.size)
        return entries

    def _remember(self, found: list[list[int]]) -> None:
        counts = np.fromiter(map(len, found), np.int32, len(found))
        total = int(counts.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(len(self.ids), np.uint32)))
        self.ids[self.used:self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        while self.size + len(found) > len(self.counts):
            self.counts = np.concatenate((self.counts, np.zeros(len(self.counts), np.int32)))
            self.starts = np.concatenate((self.starts, np.zeros(len(self.starts), np.int64)))
        self.counts[self.size:self.size + len(found)] = counts
        self.starts[self.size:self.size + len(found)] = self.used + np.cumsum(counts) - counts
        self.size += len(found)
        self.used += total
