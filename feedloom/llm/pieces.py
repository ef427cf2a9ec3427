"""SentencePiece encoding and decoding with the tokenizers library.

The model file is parsed here and rebuilt as a tokenizer: normaliser, space marker,
scores or merges, and byte fallback. Texts are encoded run by run (spaces and what follows them),
as no piece goes on after a space marker within it. Every new run is also encoded by the
sentencepiece library, and texts with a run on which the two differ are marked.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import text_batches
from feedloom.llm.encoding import Learnt, Memory, each

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls([])
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
            elif number == 3:
                normalizer = dict(_fields(value))
                model.charsmap = normalizer.get(2, b"")
                model.dummy_prefix = bool(normalizer.get(3, 1))
                model.single_spaces = bool(normalizer.get(4, 1))
        return model

    def tokenizer(self):
        """The same model for the tokenizers library; it takes runs that begin with their spaces."""
        from tokenizers import Tokenizer, models, normalizers

        if self.kind not in (UNIGRAM, BPE) or any(kind == USER for *_, kind in self.pieces):
            raise ValueError("only unigram and BPE models without user-defined pieces are supported")
        unknown = next(i for i, (*_, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback)
        else:
            ids = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind == NORMAL}
            ranked = sorted(ids, key=lambda p: (-self.pieces[ids[p]][1], ids[p]))
            merges = [(p[:i], p[i:]) for p in ranked for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids]
            model = models.BPE(
                {p: i for i, (p, *_) in enumerate(self.pieces)}, merges, unk_token=self.pieces[unknown][0],
                fuse_unk=True, byte_fallback=self.byte_fallback,
            )
        tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        return tokenizer


class PieceCodec:
    """Encodes and decodes batches of texts. ``threads``: of the tokenizers library, for new runs."""

    def __init__(self, path: str, threads: int = 1):
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            data = file.read()
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        self.original = SentencePieceProcessor(model_proto=data)
        apart = not any(re.search(f"[^{MARK}]{MARK}", p) for p, _, kind in self.model.pieces if kind == NORMAL)
        self.runs = re.compile(r" *[^ ]+| +" if apart else r"(?s).+")
        self.differing: set[str] = set()
        self.memory = Memory(self._learn)
        texts = [
            bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN
            else p.replace(MARK, " ").encode()
            for p, _, kind in self.model.pieces
        ]
        self.stops = np.r_[0, np.cumsum([len(t) for t in texts])]
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _learn(self, runs: list[str]) -> list[Learnt]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        plain = [r[1:] for r in runs] if self.model.dummy_prefix else runs
        expected = self.original.encode(plain, num_threads=1)
        # A lone space ends its text; alone it would be the empty text.
        lead = len(self.original.encode("x"))
        expected = [e if r != " " else self.original.encode("x ")[lead:] for r, e in zip(runs, expected)]
        self.differing.update(r for r, a, b in zip(runs, ids, expected) if a != b)
        return [each(runs, ids)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """All ids, how many each text has, and whether both libraries agree on each text."""
        if self.model.single_spaces:
            texts = [re.sub(" +", " ", t).strip(" ") for t in texts]
        runs = [self.runs.findall(" " * (self.model.dummy_prefix and t != "") + t) for t in texts]
        ids, counts = self.memory.encode(pa.array((r for some in runs for r in some), pa.string()), np.array([len(r) for r in runs], np.int64))
        return ids, counts, [not self.differing or self.differing.isdisjoint(r) for r in runs]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        sizes = self.stops[ids + 1] - self.stops[ids]
        begin = np.cumsum(sizes) - sizes
        text = self.bytes[np.arange(sizes.sum()) + np.repeat(self.stops[ids] - begin, sizes)].tobytes()
        return (text[1:] if self.model.dummy_prefix and text[:1] == b" " else text).decode("utf-8", "replace")


_codecs: dict[tuple[str, int], PieceCodec] = {}


def codec(path: str, threads: int = 1) -> PieceCodec:
    """The worker's own codec for the file at ``path``, kept between tasks."""
    if (path, threads) not in _codecs:
        _codecs[path, threads] = PieceCodec(path, threads)
    return _codecs[path, threads]


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model_path: str | None = None, threads: int = 1) -> DataFrame:
    """``doc_id``, ``ids`` (array), and ``parity``: whether the sentencepiece library agrees on every run.

    ``model_path`` must be readable on every executor (default: ``piece_bpe_32k.model`` in
    $TOKENIZER_DIR). A null or empty text has no ids.
    """
    path = _model_path(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids, counts, parity = codec(path, threads).encode(batch.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), ids.astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), lists, pa.array(parity)], names=["doc_id", "ids", "parity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, parity boolean")


def decoded(encodings: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encodings`` (doc_id, ids, parity) with the ``text`` of their ids; null ids give an empty text."""
    path = _model_path(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [codec(path).decode(x.values.to_numpy()) if x.is_valid else "" for x in part.column("ids")]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    columns = encodings.select("doc_id", "ids", "parity")
    return columns.mapInArrow(run, "doc_id long, ids array<int>, parity boolean, text string")
