"""Token counts with a tokenizer file, as an Arrow-batched iterator UDF.

The file's content is broadcast and loaded once per Python worker, so files of one name
from several folders can be used side by side; texts are encoded whole, some at a time, with
truncation and padding off.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that is encoded at once: its tokens take many times as much memory.
ENCODED_BYTES = 1 << 20
_LOADED = {}


def _tokenizer(name: str, content):
    tok = _LOADED.get(name)
    if tok is None:
        from tokenizers import Tokenizer

        tok = Tokenizer.from_str(content.value)
        tok.no_truncation()
        tok.no_padding()
        _LOADED[name] = tok
    return tok


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where to cut ``texts`` so that those encoded at once take about ``ENCODED_BYTES``; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + ENCODED_BYTES, side="right")))
        yield start, stop
        start = stop


def token_counter(spark, tokenizer_path: str):
    """A column function: the total token count of an ``array<string>`` column with
    ``tokenizer_path`` (a tokenizer.json). Null elements and null arrays count 0."""
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    name, content = hashlib.sha256(text.encode()).hexdigest(), spark.sparkContext.broadcast(text)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tok = _tokenizer(name, content)
        for lists in batches:
            texts, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
            totals = np.zeros(len(lists), np.int64)
            for start, stop in _pieces(texts):
                own = texts[start:stop]
                real = own.is_valid().to_numpy(zero_copy_only=False)
                found = tok.encode_batch_fast(own.drop_null().to_pylist(), add_special_tokens=False)
                np.add.at(totals, owner[start:stop][real], [len(enc) for enc in found])
            yield pa.array(totals)

    return count_tokens


def count_tokens(df: DataFrame, col: str, tokenizer_path: str, out: str = "tokens") -> DataFrame:
    """Add ``out``, the token count of string column ``col`` (null counts 0)."""
    counter = token_counter(df.sparkSession, tokenizer_path)
    return df.withColumn(out, counter(F.array(F.col(col))))


def count_message_tokens(df: DataFrame, tokenizer_path: str, messages: str = "messages", out: str = "tokens") -> DataFrame:
    """Add ``out``, the tokens over all message contents of each row (no chat-template tokens)."""
    counter = token_counter(df.sparkSession, tokenizer_path)
    return df.withColumn(out, counter(F.transform(F.col(messages), lambda m: m["content"])))
