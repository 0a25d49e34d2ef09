"""Token counts and packed sequences against the tokenizer library, called on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedpulse.llm.packing import pack_documents
from feedpulse.llm.token_counts import count_by_chunks, count_tokens

#: Made up for the tests, deliberately broken in places.
ODD_TEXTS = [
    None, "", " ", "  \n ", "a", "A.b,c!  d's 'S x'll.", "<|endoftext|>", "x<|ENDOFTEXT|>y <|endoftext|>.z", "é ́.",
    "tab\t\ttab   x　 ", "İstanbul ΣΑΣ ß ﬁ", "😀😀 👩‍👩‍👧 1234 5.6,7", "\x00\x01", "word " * 30000, "x" * 70000,
    "a.b" * 30000, "?!.,;:" * 50, "Foo foo FOO foo. Foo.\r\n\r\nfoo",
]


def rows_of(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = [(10**6 + k, t) for k, t in enumerate(ODD_TEXTS)]
    return docs.union(spark.createDataFrame(odd, "doc_id long, text string"))


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_equal_the_library(spark, sf001):
    rows = rows_of(spark, sf001)
    library = tokenizer("byte_bpe_50k.json")
    out = {r.doc_id: tuple(r)[1:] for r in count_tokens(rows).collect()}
    for doc_id, text in rows.collect():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert out[doc_id] == (len((text or "").encode()), n, n > 512), repr((text or "")[:40])
    assert count_tokens(rows.limit(0)).collect() == []


@pytest.mark.parametrize("chunk", [100, 1000])
def test_chunks_equal_the_whole(spark, sf001, chunk):
    library = tokenizer("byte_bpe_50k.json")
    texts = [r.text[:20000] for r in rows_of(spark, sf001).where("length(text) > 3000").limit(40).collect()]
    for text in texts + ["ab" * 3000 + " c" * 500, "é 😀" * 2000, "x <|endoftext|> y" * 400, " " * 5000 + "a"]:
        assert count_by_chunks(text, library, chunk, 70) == len(library.encode(text, add_special_tokens=False).ids)


def test_packed_sequences(spark, sf001):
    rows = rows_of(spark, sf001)
    library = tokenizer("word_bpe_49k.json")
    ids = {d: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for d, t in rows.collect()}
    pieces = pack_documents(rows.repartition(3)).collect()
    ends, sequences = dict.fromkeys(ids, 0), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert (p.start, p.doc_tokens) == (ends[p.doc_id], len(ids[p.doc_id])), rows.where(f"doc_id={p.doc_id}").first()
        ends[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:ends[p.doc_id]].tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert ends == {d: len(x) for d, x in ids.items()}
    lengths = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        lengths.append(end)
    assert all(n <= 4096 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 4096 for n in lengths) <= 12
    assert pack_documents(rows.limit(0)).collect() == []
