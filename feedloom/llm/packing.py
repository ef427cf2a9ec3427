"""Packing of documents into training sequences of equal size and equal attention cost."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import text_batches
from feedloom.llm.encoding import encoder


def attention_cost(tokens: np.ndarray | int, width: int = 2048):
    """Estimated cost of a piece: a linear part, and a quadratic part of equal weight at ``width`` tokens."""
    return tokens + tokens * tokens / width


def pack(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``sizes`` tokens as (document, start, length, sequence, offset).

    Whole sequences are cut off documents that are longer. What is left goes, longest first,
    to the cheapest sequence with room for it; if none has room, a part fills the cheapest
    sequence that isn't full, and the rest is placed next. All sequences but one end up full.
    """
    placed, rest, sequence = [], [], 0
    for doc, size in enumerate(sizes.tolist()):
        whole = size - size % capacity
        for start in range(0, whole, capacity):
            placed.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if size > whole:
            rest.append((size - whole, doc, whole))
    total = sum(size for size, _, _ in rest)
    room = np.full(-(-total // capacity), capacity)
    if total % capacity:
        room[-1] = total % capacity
    cost = np.zeros(len(room))
    for size, doc, start in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        while size:
            fits = room >= size
            if not fits.any():
                fits = room > 0
            best = int(np.where(fits, cost, np.inf).argmin())
            part = min(size, int(room[best]))
            last = len(room) - 1
            full = capacity if best < last or total % capacity == 0 else total % capacity
            placed.append((doc, start, part, sequence + best, full - int(room[best])))
            room[best] -= part
            cost[best] += attention_cost(part, capacity)
            size, start = size - part, start + part
    return placed


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents in sequences of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``start``, ``length``, ``ids`` (binary: unsigned little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset``. A document's tokens are its text's ids by the
    tokenizer at ``tokenizer_path`` (default: ``word_bpe_49k.json`` in $TOKENIZER_DIR), then ``end_id``;
    a null or empty text has only that. Each task packs the documents that it reads, some
    megabytes at a time, so no text is shuffled; only the last sequence of such a batch isn't full.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in text_batches(batches):
            ids, counts = encoder(path).encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            sizes = counts + 1
            begin = np.cumsum(sizes) - sizes
            doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pack(sizes, capacity)))
            cut = [ids[a:b].tobytes() for a, b in zip((begin[doc] + start).tolist(), (begin[doc] + start + length).tolist())]
            columns = [start, length, cut, sizes[doc], first + sequence, offset]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(doc)), *map(pa.array, columns)], names=names)
            first += int(sequence.max()) + 1
        encoder(path).memory.forget()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
