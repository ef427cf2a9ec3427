"""Removal of long repeated strings from a corpus, by a distributed suffix array.

Sorting every suffix of a large corpus would shuffle hundreds of times its size, so
only suffixes that can matter are sorted. Each window of ``length`` bytes has an
anchor: the position in it whose next ``ANCHOR`` bytes hash lowest. Equal windows have
equal anchors at the same place, so a window can repeat only if its anchor's bytes
do. Neighbouring windows with one anchor form a segment.

1. Segments whose anchor occurs once in the corpus are dropped.
2. Segments that are equal as a whole repeat with all their windows; they are merged
   before the sort, with their number.
3. The different segments around one anchor are sorted as suffixes from the anchor
   on: sampled splitters range-partition them by their leading bytes, and each bucket is
   sorted by multikey quicksort, eight bytes at a time. The text before the anchors is sorted alike,
   reversed. A window repeats if another has the same rank in both orders, down to
   the lengths that it reaches on either side. Splitters cut between different leading bytes
   only, so no match crosses the boundary of two buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import RollingHash, stored, text_batches

#: Bytes at an anchor that must be equal. Strings to find must be longer; see ``repeated_spans``.
ANCHOR = 48
#: Different segments of one anchor that are sorted in one task; those of a more common anchor
#: are dealt out window by window.
CROWD = 50_000
#: Segments that are sorted at once, but for those of one anchor, which stay together.
SORTED = 8_192

_KEY = ["doc_id", "version"]
_PLACE = "doc_id long, version int, start long, span int, windows int, lead int, anchor long, body long"


def _segments(data: np.ndarray, length: int, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """start, span, windows, lead, anchor hash, body hash of each run of windows with one anchor.

    ``lead`` counts the bytes from the first window's start to the anchor. Equal
    segments that follow each other (as in periodic text) come as one, whose ``span`` counts all their windows.
    """
    prefix = rolling.prefix(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = rolling.between(prefix, at, at + ANCHOR)
    place = np.uint64((1 << 28) - 1)
    least = (hashes & ~place) | (at.astype(np.uint64) & place)
    width, step = length - ANCHOR + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    windows = np.diff(np.r_[start, len(least)])
    lead = ((least[start] - start.astype(np.uint64)) & place).astype(np.int64)
    body = rolling.between(prefix, start, start + windows + length - 1)
    first = np.flatnonzero(np.r_[True, (body[1:] != body[:-1]) | (windows[1:] != windows[:-1])])
    span = np.add.reduceat(windows, first)
    start, windows, lead = start[first], windows[first], lead[first]
    return start, span, windows, lead, hashes[start + lead].view(np.int64), body[first].view(np.int64)


def _segment_rows(length: int) -> Callable:
    names = [c.split()[0] for c in _PLACE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in text_batches(batches):
            found, owner = [], []
            for i, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) >= length:
                    found.append(_segments(data, length, rolling))
                    owner.append(np.full(len(found[-1][0]), i))
            if found:
                owner = pa.array(np.concatenate(owner))
                columns = [np.concatenate(c) for c in zip(*found)]
                columns = [c.astype(np.int32) if 1 <= i <= 3 else c for i, c in enumerate(columns)]
                yield pa.record_batch([*(batch.column(k).take(owner) for k in _KEY), *map(pa.array, columns)], names=names)

    return run


def _bodies(length: int) -> Callable:
    """Cuts the listed segments out of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = batch.column("text")
            rows = []
            for i, segments in enumerate(batch.column("segments").to_pylist()):
                data = texts[i].as_buffer().to_pybytes()
                doc = {k: batch.column(k)[i].as_py() for k in _KEY}
                rows += [doc | s | {"bytes": data[s["start"] : s["start"] + s["windows"] + length - 1]} for s in segments]
            for s in rows:
                s["head"] = s["bytes"][s["lead"] : s["lead"] + ANCHOR]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _BODY)

    return run


_BODY = pa.schema(
    [("doc_id", pa.int64()), ("version", pa.int32()), ("start", pa.int64()), ("windows", pa.int32())]
    + [("lead", pa.int32()), ("copies", pa.int64()), ("bytes", pa.binary()), ("head", pa.binary())]
)
_BODY_SQL = "doc_id long, version int, start long, windows int, lead int, copies long, bytes binary, head binary"


def multikey_order(group: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of strings by (group, words) and the bytes each shares with the one before it.

    ``words`` holds a row of big-endian 8-byte characters per string. Multikey
    quicksort, all parts of a depth at a time: strings are ordered by one character,
    and only those still equal go on to the next. Strings of different groups share -1.
    """
    order = np.argsort(group, kind="stable")
    shared = np.full(len(group), 8 * words.shape[1])
    shared[np.r_[True, np.diff(group[order]) != 0]] = -1
    for depth in range(words.shape[1]):
        equal = shared == 8 * words.shape[1]
        tied = np.flatnonzero(equal | np.r_[equal[1:], False])
        if not len(tied):
            break
        part = np.cumsum(~equal)[tied]
        sub = np.lexsort((words[order[tied], depth], part))
        order[tied] = order[tied][sub]
        differ = words[order[tied[1:]], depth] ^ words[order[tied[1:] - 1], depth]
        new = (differ != 0) & equal[tied[1:]]
        high = differ[new].astype(">u8").view(np.uint8).reshape(-1, 8) != 0
        shared[tied[1:][new]] = 8 * depth + high.argmax(axis=1)
    return order, shared


def _characters(strings: list[bytes], length: int) -> np.ndarray:
    width = -(-length // 8) * 8
    return np.frombuffer(b"".join(s[:width].ljust(width, b"\0") for s in strings), ">u8").reshape(len(strings), -1).astype(np.uint64)


def repeated_windows(head: list[bytes], lead: np.ndarray, windows: np.ndarray, body: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (segment, number) that occur in more than one of the segments around equal anchors."""
    _, group = np.unique(np.array(head, dtype=object), return_inverse=True)
    ranks = []
    for strings in ([b[a:] for a, b in zip(lead.tolist(), body)], [b[:a][::-1] for a, b in zip(lead.tolist(), body)]):
        ranks.append(multikey_order(group, _characters(strings, length)))
    segments, numbers = [], []
    for before in range(int((lead - windows + 1).min()), int(lead.max()) + 1):
        rows = np.flatnonzero((before <= lead) & (lead - windows < before))
        if len(rows) < 2:
            continue
        pair = np.zeros(len(lead), np.int64)
        for (order, shared), reach in zip(ranks, (length - before, before)):
            rank = np.empty(len(lead), np.int64)
            rank[order] = np.cumsum(shared < reach)
            pair = pair * (len(lead) + 1) + rank
        order = rows[np.argsort(pair[rows], kind="stable")]
        same = pair[order[1:]] == pair[order[:-1]]
        found = order[np.r_[same, False] | np.r_[False, same]]
        segments.append(found)
        numbers.append(lead[found] - before)
    if not segments:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(segments), np.concatenate(numbers)


_SPAN = "doc_id long, version int, start long, stop long"


def _spans(batch: pa.Table | pa.RecordBatch, segment: np.ndarray, number: np.ndarray, length: int) -> pa.RecordBatch:
    """Merge repeated windows into byte ranges of their documents, one row per run."""
    order = np.lexsort((number, segment))
    segment, number = segment[order], number[order]
    new = np.flatnonzero(np.r_[len(segment) > 0, (np.diff(segment) != 0) | (np.diff(number) != 1)])
    last = np.r_[new[1:], len(segment)][: len(new)] - 1
    rows = pa.array(segment[new])
    start = batch.column("start").take(rows).to_numpy(zero_copy_only=False)
    columns = [batch.column(k).take(rows) for k in _KEY]
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return pa.record_batch([*columns, pa.array(start + number[new]), pa.array(start + number[last] + length)], names=[c.split()[0] for c in _SPAN.split(", ")])


def _sorted_buckets(length: int) -> Callable:
    def solve(table: pa.Table) -> pa.RecordBatch:
        lead, windows = (table[k].to_numpy().astype(np.int64) for k in ("lead", "windows"))
        segment, number = repeated_windows(table["head"].to_pylist(), lead, windows, table["bytes"].to_pylist(), length)
        alone = table["copies"].to_numpy()[segment] == 1
        return _spans(table, segment[alone], number[alone], length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                kept.append(batch)
            if sum(b.num_rows for b in kept) < SORTED:
                continue
            table = pa.Table.from_batches(kept)
            head = table["head"]
            cut = len(head) - 1
            while cut and head[cut - 1] == head[len(head) - 1]:
                cut -= 1
            if cut:
                yield solve(table.slice(0, cut))
                kept = table.slice(cut).to_batches()
        if kept:
            yield solve(pa.Table.from_batches(kept))

    return run


def _window_rows(length: int) -> Callable:
    """Two 64-bit hashes of each window: for anchors too common for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rollings = RollingHash(1), RollingHash(2)
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                windows = part.column("windows").to_numpy()
                rows = pa.array(np.repeat(np.arange(len(windows)), windows))
                hashes = []
                for rolling in rollings:
                    each = []
                    for body, n in zip(part.column("bytes"), windows.tolist()):
                        at = np.arange(n)
                        each.append(rolling.between(rolling.prefix(np.frombuffer(body.as_buffer(), np.uint8)), at, at + length))
                    hashes.append(np.concatenate(each).view(np.int64))
                number = np.concatenate([np.arange(n) for n in windows.tolist()])
                start = part.column("start").take(rows).to_numpy() + number
                yield pa.record_batch(
                    [*(part.column(k).take(rows) for k in _KEY), pa.array(start), part.column("copies").take(rows), *map(pa.array, hashes)],
                    names=[*_KEY, "start", "copies", "a", "b"],
                )

    return run


def _crowded_spans(bodies: DataFrame, length: int) -> DataFrame:
    windows = bodies.select(*_KEY, "start", "windows", "copies", "bytes").mapInArrow(
        _window_rows(length), "doc_id long, version int, start long, copies long, a long, b long"
    )
    twice = windows.groupBy("a", "b").count().where("count > 1").select("a", "b")
    return windows.where("copies = 1").join(twice, ["a", "b"], "left_semi").select(
        *_KEY, "start", (F.col("start") + length).alias("stop")
    )


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte ranges (doc_id, version, start, stop) covered by ``length``-byte strings that start anywhere else too.

    ``version`` is a hash of the text, which tells rows with one doc_id apart. Ranges may
    overlap. ``length`` must be at least 64 and at most 300 bytes.
    """
    if not ANCHOR + 16 <= length <= 300:
        raise ValueError("length must be between 64 and 300 bytes")
    texts = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")
    segments = texts.mapInArrow(_segment_rows(length), _PLACE)
    within = F.when(F.col("span") > F.col("windows"), 2).otherwise(1)
    common = segments.groupBy("anchor").agg(F.sum(within).alias("n")).where("n > 1").select("anchor")
    shared = stored(segments.join(common, "anchor"), "suffixes")
    place = F.struct("doc_id", "version", "start", "windows", "lead")
    bodies = stored(shared.groupBy("anchor", "body").agg(F.sum(within).alias("copies"), F.min(place).alias("first")), "suffixes")
    several = bodies.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > CROWD).alias("crowded"))
    whole = shared.join(bodies.where("copies > 1").select("anchor", "body"), ["anchor", "body"], "left_semi").select(
        *_KEY, "start", (F.col("start") + F.col("span") + (length - 1)).alias("stop")
    )
    listed = (
        bodies.join(several, "anchor")
        .select("first.*", "copies")
        .groupBy(*_KEY)
        .agg(F.collect_list(F.struct("start", "windows", "lead", "copies")).alias("segments"))
    )
    cut = stored(
        texts.join(listed, _same(texts, listed)).select(texts["doc_id"], texts["version"], "text", "segments")
        .mapInArrow(_bodies(length), _BODY_SQL),
        "suffixes",
    )
    busy = cut.groupBy("head").count().where(F.col("count") > CROWD).select("head")
    ranged = cut.join(busy, "head", "left_anti").select(cut.columns)
    partly = ranged.repartitionByRange("head").sortWithinPartitions("head").mapInArrow(_sorted_buckets(length), _SPAN)
    crowded = _crowded_spans(cut.join(busy, "head", "left_semi"), length)
    return whole.unionByName(partly).unionByName(crowded)


def _cut_rows(decode: bool) -> Callable:
    """Cuts the listed spans out of the texts; what is left is text again if ``decode``, without characters cut in two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts, out = batch.column("text"), []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                data = texts[i].as_buffer().to_pybytes()
                kept, at, removed, runs = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    removed += max(0, stop - max(start, at))
                    at = max(at, stop)
                kept.append(data[at:])
                left = b"".join(kept)
                out.append((len(data), removed, runs, left.decode(errors="ignore") if decode else left))
            columns = zip(*out)
            types = pa.int64(), pa.int64(), pa.int64(), pa.string() if decode else pa.binary()
            yield pa.record_batch(
                [batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``docs`` as ``row`` (a struct without its text), with the text's bytes that are left.

    Columns: ``row``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (binary; a removed run may start or end within a character). Texts are judged as given,
    so every copy of a repeated string goes. Null texts count as empty; matches
    never cross documents.
    """
    return _without_repeats(docs, length, decode=False)


def _without_repeats(docs: DataFrame, length: int, decode: bool) -> DataFrame:
    spans = repeated_spans(docs, length)
    spans = spans.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    rest = [F.col(c) for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*rest).alias("row"), F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")
    joined = texts.join(spans, _same(texts, spans), "left").select("row", "text", "spans")
    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(
        _cut_rows(decode), f"row {row}, n_bytes long, n_removed long, n_spans long, kept {'string' if decode else 'binary'}"
    )


def cut_texts(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with every repeated string cut out of its texts; characters cut in two are dropped."""
    cut = _without_repeats(docs, length, decode=True)
    return cut.select(*(F.col("kept").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
