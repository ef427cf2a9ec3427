"""Alignment of two tokenizers by the bytes that their tokens cover, with corpus-wide counts.

Both tokenizers cut the same bytes. All tokens of either are sorted by where they start; the running maximum
of their ends shows where both cut, and there a new group begins. Every token of a group is linked with every
token of the other tokenizer in it.

Texts are encoded run by run (white space and what follows it), as neither tokenizer joins across such a cut. How many
documents hold a pair of linked ids is counted over all of them; the counts of the most frequent pairs are sent
to every task and those of the others are joined, so no count is left out.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import stored, text_batches
from feedloom.llm.encoding import REMEMBERED
from feedloom.llm.pieces import BYTE, CONTROL, MARK, UNKNOWN, PieceModel

#: Stands for the ids of a run whose bytes the tokens don't give back.
UNLIKE = 2**32 - 1
#: Pairs of ids, at most, whose counts are sent to every task.
FREQUENT = 1 << 20
#: White space, as the byte-level tokenizer's splitter knows it, beyond ASCII.
WIDE = "\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_wide = [[int.from_bytes(c.encode(), "big") for c in WIDE if len(c.encode()) == n] for n in (2, 3)]


#: How byte-level tokenizers part texts before they merge: contractions, then words, numbers or signs with the space before them.
SPLITTER = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take, in order, those from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


def runs_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``texts`` cut before every space or line feed that follows other than white space, and each text's number of runs."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
    cut = (data == 32) | (data == 10)
    cut[1:] &= ~_space[data[:-1]]
    wide = np.flatnonzero(cut[3:] & (data[2:-1] >= 128)) + 3
    last = [sum(data[wide - i].astype(np.int64) << 8 * (i - 1) for i in range(1, n + 1)) for n in (2, 3)]
    cut[wide[np.isin(last[0], _wide[0]) | np.isin(last[1], _wide[1])]] = False
    starts = offsets[:-1][np.diff(offsets) > 0]
    cut[: offsets[0]] = False
    cut[starts] = True
    begin = np.flatnonzero(cut).astype(np.int32)
    stops = np.r_[begin, offsets[-1]].astype(np.int32)
    runs = pa.StringArray.from_buffers(len(begin), pa.py_buffer(stops), texts.buffers()[2])
    return runs, np.diff(np.searchsorted(begin, offsets)).astype(np.int64)


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``sizes`` of them, one after another."""
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


class PairEncoder:
    """Encodes runs with a byte-level ``tokenizer.json`` and a SentencePiece model that keeps white space."""

    def __init__(self, byte_path: str, piece_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_path, encoding="utf-8") as file:
            first = json.load(file)
        splitter, codes = first["pre_tokenizer"] or {}, byte_characters()
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex") or splitter.get("add_prefix_space") or first["normalizer"]:
            raise ValueError("the first tokenizer must be byte-level, with the usual splitter and no space before texts")
        # Special tokens are left out: in texts their strings are plain text.
        special = {t["id"] for t in first["added_tokens"]}
        ranks = {bytes(codes[c] for c in token): i for token, i in first["model"]["vocab"].items() if i not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in first["model"]["merges"])
        merged = [first["model"]["vocab"][a + b] for a, b in pairs]
        if any(a > b for a, b in zip(merged, merged[1:])):
            raise ValueError("the first tokenizer must number its tokens in the order in which they were merged")
        self.first = tiktoken.Encoding("bytes", pat_str=SPLITTER, mergeable_ranks=ranks, special_tokens={})
        with open(piece_path, "rb") as file:
            data = file.read()
        model = PieceModel.parse(data)
        self.second = SentencePieceProcessor(model_proto=data)
        joins = any(re.search(f".\n|[^{MARK}]{MARK}", p, re.S) for p, _, kind in model.pieces if kind not in (CONTROL, UNKNOWN))
        if joins or model.charsmap or not model.dummy_prefix or model.single_spaces:
            raise ValueError("the second tokenizer must keep texts as they are, put a space before them and join no words")
        first = np.zeros(max(ranks.values()) + 1, np.int64)
        first[list(ranks.values())] = [len(token) for token in ranks]
        #: Bytes of each token.
        self.lengths = [first, np.array([1 if kind == BYTE else len(p.replace(MARK, " ").encode()) for p, _, kind in model.pieces])]
        self.mark = self.second.piece_to_id(MARK)
        self.forget()

    def forget(self) -> None:
        """Drop all runs, and hand free memory back to the system."""
        self.rows: dict[str, int] = {}
        self.ids, self.sizes = ([np.zeros(0, np.uint32)] * 2, [np.zeros(0, np.int64)] * 2)
        pa.default_memory_pool().release_unused()

    def _pieces(self, runs: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of some runs, encoded as one text, and how many each run has."""
        text = "".join(runs)
        first = self.first.encode_ordinary(text)
        # The model puts a space before each text: the run's own, or one that is taken off again.
        second = [self.mark] if text == " " else self.second.encode(text[1:]) if text[0] == " " else self.second.encode(text)[1:]
        stops = np.cumsum([len(r.encode()) for r in runs])
        out = []
        for ids, lengths in zip((first, second), self.lengths):
            ends = np.cumsum(lengths[ids])
            last = np.searchsorted(ends, stops)
            if not len(ends) or ends[-1] != stops[-1] or (ends[last] != stops).any():
                if len(runs) == 1:
                    return [(np.array([UNLIKE], np.uint32), np.ones(1, np.int64)), (np.zeros(0, np.uint32), np.zeros(1, np.int64))]
                each = [self._pieces([r]) for r in runs]
                return [tuple(np.concatenate(c) for c in zip(*(e[side] for e in each))) for side in (0, 1)]
            out.append((np.array(ids, np.uint32), np.diff(last, prepend=-1)))
        return out

    def _add(self, runs: list[str]) -> None:
        # White space at the end of a run would join that of the next; marks come back as spaces.
        alone = [r for r in runs if r[-1].isspace() or MARK in r]
        plain = sorted(set(runs).difference(alone)) if alone else runs
        found = [self._pieces(plain[i : i + 500]) for i in range(0, len(plain), 500)] + [self._pieces([r]) for r in alone]
        self.rows.update(zip([*plain, *alone], range(len(self.rows), len(self.rows) + len(runs))))
        for side in (0, 1):
            self.ids[side] = np.concatenate([self.ids[side], *(f[side][0] for f in found)])
            self.sizes[side] = np.concatenate([self.sizes[side], *(f[side][1] for f in found)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a space and each text, and how many each text has.

        Texts that are empty, or whose bytes the tokens don't give back, have none.
        """
        runs, counts = runs_of(pc.binary_join_element_wise(pa.scalar(" "), texts, pa.scalar("")))
        coded = runs.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.rows) > REMEMBERED:
            self.forget()
        if new := [r for r in distinct if r not in self.rows]:
            self._add(new)
        rows = np.fromiter((self.rows[r] for r in distinct), np.int64, len(distinct))[coded.indices.to_numpy(zero_copy_only=False)]
        owner = np.repeat(np.arange(len(texts)), counts)
        keep = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        begin = [np.cumsum(sizes) - sizes for sizes in self.sizes]
        unlike = self.ids[0][np.minimum(begin[0][rows], len(self.ids[0]) - 1)] == UNLIKE
        keep[owner[unlike]] = False
        rows, owner = rows[keep[owner]], owner[keep[owner]]
        out = []
        for ids, sizes, start in zip(self.ids, self.sizes, begin):
            out += [ids[_ranges(start[rows], sizes[rows])].astype(np.int64), np.bincount(owner, sizes[rows], len(texts)).astype(np.int64)]
        return tuple(out)


_encoders: dict[tuple[str, str], PairEncoder] = {}


def _encoder(paths: tuple[str, str]) -> PairEncoder:
    """The worker's own encoder for two files, kept between tasks."""
    if paths not in _encoders:
        _encoders[paths] = PairEncoder(*paths)
    return _encoders[paths]


def coalesced(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, given both tokenizers' token lengths over the same bytes.

    A group ends where a token starts at or past the end of all before it.
    """
    ends = np.r_[np.cumsum(first), np.cumsum(second)]
    starts = ends - np.r_[first, second]
    side = np.repeat([0, 1], [len(first), len(second)])
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.r_[False, starts[order][1:] >= reach[:-1]][: len(order)])
    return group[: len(first)], group[len(first) :]


class _Numerals:
    """The decimal digits of all numbers below a bound, one after another."""

    def __init__(self, bound: int):
        self.digits = np.frombuffer(("".join(map(str, range(bound))) + " ").encode(), np.uint8)
        self.sizes = np.char.str_len(np.arange(bound).astype(str)).astype(np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes

    def written(self, numbers: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each number followed by its byte of ``after``, and where each ends."""
        sizes = self.sizes[numbers] + 1
        stops = np.cumsum(sizes)
        out = self.digits[_ranges(self.begin[numbers], sizes)]
        out[stops - 1] = after
        return out, stops


def _links(coder: PairEncoder, numerals: _Numerals, batch: pa.RecordBatch, row: int) -> pa.RecordBatch:
    """The columns of :func:`aligned` for some texts, numbered from ``row`` on."""
    a, n_a, b, n_b = coder.encode(batch.column("text"))
    in_a, in_b = coalesced(coder.lengths[0][a], coder.lengths[1][b])
    groups = int(in_a[-1]) + 1 if len(a) else 0
    size_a, size_b = np.bincount(in_a, minlength=groups), np.bincount(in_b, minlength=groups)
    begin_b = np.cumsum(size_b) - size_b
    text_of = np.repeat(np.arange(len(n_a)), n_a)

    # Groups as text: the tokens of either tokenizer stand together.
    ids, after = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + begin_b[in_a]] = a
    ids[np.arange(len(b)) + np.cumsum(size_a)[in_b]] = b
    ends = np.cumsum(size_a + size_b)
    after[ends - 1], after[ends - size_b - 1] = ord(";"), ord("|")
    data, stops = numerals.written(ids, after)
    bounds = np.r_[0, stops][np.r_[0, np.cumsum(n_a + n_b)]]
    view = memoryview(data)
    texts = [str(view[i : max(j - 1, i)], "ascii") for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    # Distinct linked pairs of each text, and how often each occurs in it.
    times = size_b[in_a]
    width = len(coder.lengths[1])
    link = np.repeat((text_of * len(coder.lengths[0]) + a) * width, times) + b[_ranges(begin_b[in_a], times)]
    link, times = np.unique(link, return_counts=True)
    owner, pair = np.divmod(link, width * len(coder.lengths[0]))
    links = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (pair // width, pair % width, times)], names=["a", "b", "n"])
    stops = np.searchsorted(owner, np.arange(len(n_a) + 1)).astype(np.int32)
    last = np.r_[0, np.cumsum(n_a)]
    columns = {
        "row": pa.array(row + np.arange(len(n_a))),
        "doc_id": batch.column("doc_id"),
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(np.diff(np.r_[0, in_a + 1][last])),
        "groups": pa.array(texts, pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(stops), links),
    }
    return pa.record_batch(list(columns.values()), names=list(columns))


def _aligned(paths: tuple[str, str], most: int = 1 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(paths)
        numerals = _Numerals(max(map(len, coder.lengths)))
        row = TaskContext.get().partitionId() << 33
        for batch in text_batches(batches, most):
            # All that a batch takes besides its result is free again before the next one.
            yield _links(coder, numerals, batch, row)
            row += batch.num_rows
        coder.forget()

    return run


def aligned(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Tokens of both tokenizers in each text, cut into groups where both end.

    Columns: ``row`` (a key), ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``links``: the distinct pairs of ids that share a group, with how often (``n``) they do.
    Null and empty texts, and texts that the tokens don't give back byte by byte, have no tokens. Repeated rows stay.
    Both files (defaults: in $TOKENIZER_DIR) must be readable on every executor.
    """
    folder = "" if byte_path and piece_path else os.environ["TOKENIZER_DIR"]
    paths = (byte_path or os.path.join(folder, "byte_bpe_50k.json"), piece_path or os.path.join(folder, "piece_bpe_32k.model"))
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_aligned(paths), schema)


def _most_frequent(counts: DataFrame) -> pa.Table:
    """The pairs in most documents, at most ``FREQUENT`` of them, all above one count."""
    level = F.floor(F.log2("docs") * 8)
    sizes = counts.groupBy(level.alias("level")).count().collect()  # a few hundred levels
    cut, room = 1 << 30, FREQUENT
    for at, size in sorted(sizes, reverse=True):
        room -= size
        if room < 0:
            break
        cut = at
    return counts.where(level >= cut).toArrow()


def with_pair_counts(found: DataFrame) -> DataFrame:
    """The documents of :func:`aligned` with what their links weigh over all of them.

    A pair's count is the number of documents that hold it linked. ``found`` must be a stored table. Adds ``n_links``,
    ``n_best`` (links whose count is the highest of their first id) and ``count_sum`` (the sum of all links' counts).
    """
    pair = found.select(F.inline("links"))
    counts = stored(pair.groupBy("a", "b").agg(F.count("*").alias("docs")), "pair-counts")
    best = counts.groupBy("a").agg(F.max("docs").alias("docs")).toArrow()  # a row for each id of the vocabulary
    most = np.zeros(int(np.max(best["a"].to_numpy(), initial=0)) + 1, np.int64)
    most[best["a"].to_numpy()] = best["docs"].to_numpy()
    top = _most_frequent(counts)
    keys = top["a"].to_numpy().astype(np.int64) << 32 | top["b"].to_numpy()
    order = np.argsort(keys)
    shared = found.sparkSession.sparkContext.broadcast((keys[order], top["docs"].to_numpy()[order], most))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, most = shared.value
        for batch in batches:
            links = batch.column("links")
            stops = np.r_[0, np.cumsum(pc.list_value_length(links).to_numpy(zero_copy_only=False))].astype(np.int64)
            a, b, n = (links.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
            pair = a << 32 | b
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            known = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            weight = np.where(known, docs[at], 0) if len(keys) else np.zeros(len(pair), np.int64)
            sums = [np.diff(np.r_[0, np.cumsum(x)][stops]) for x in (n, n * (known & (weight == most[a])), n * weight)]
            rest = np.flatnonzero(~known)
            others = pa.StructArray.from_arrays([pa.array(c[rest]) for c in (a, b, n, most[a])], names=["a", "b", "n", "most"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, stops).astype(np.int32)), others)
            kept = [c for c in batch.schema.names if c != "links"]
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), *map(pa.array, sums), lists], names=[*kept, "n_links", "n_best", "count_sum", "others"]
            )

    plain = [f for f in found.schema.fields if f.name != "links"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain)
    schema += ", n_links long, n_best long, count_sum long, others array<struct<a: long, b: long, n: long, most: long>>"
    weighed = stored(found.mapInArrow(weigh, schema), "pair-weights")
    more = (
        weighed.select("row", F.inline("others"))
        .join(counts, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("docs") == F.col("most"), F.col("n"))).alias("best"), F.sum(F.col("n") * F.col("docs")).alias("sum"))
    )
    added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return weighed.join(more, "row", "left").select(
        *(f.name for f in plain), "n_links", added("n_best", "best"), added("count_sum", "sum")
    )
