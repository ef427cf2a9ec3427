"""Near-duplicate documents by SimHash, compared on bit planes.

A fingerprint has 64 bits, one from the majority of its shingles' hashes. Two
fingerprints that differ in at most r bits agree on two of r + 2 blocks of bits,
so those sharing two blocks meet in a bucket. There, the fingerprints stand
vertically: one bit plane per position, 64 fingerprints to a machine word. Each
fingerprint is held against 64 others at once; carry-save adders count the
differing planes, and a block is given up once all its 64 counts exceed r.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import stored, text_batches, words_of
from feedloom.llm.components import connected_components

#: Distinct fingerprints that one bucket may hold before it is dealt out as pairs of tiles.
TILE = 50_000


def fingerprint_batch(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of every text (uint64); 0 for one without words."""
    words, counts = words_of(pc.ascii_lower(texts))
    out = np.zeros(len(texts), np.uint64)
    if not len(words):
        return out
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    stops = np.cumsum(sizes + 1) - 1
    starts = stops - sizes
    joined = memoryview(pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py().encode())
    have = np.flatnonzero(counts)
    counts = counts[have]
    first = np.cumsum(counts) - counts
    shingles = np.maximum(counts - shingle + 1, 1)
    begin = np.cumsum(shingles) - shingles
    at = np.arange(shingles.sum()) + np.repeat(first - begin, shingles)
    last = np.minimum(at + shingle, np.repeat(first + counts, shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[at].tolist(), stops[last].tolist())), np.uint64, len(at)
    )
    for i, (a, n) in enumerate(zip(begin.tolist(), shingles.tolist())):
        set_bits = np.zeros(64, np.int64)
        for part in range(a, a + n, 1 << 20):
            some = hashes[part : min(a + n, part + (1 << 20))].astype("<u8").view(np.uint8).reshape(-1, 8)
            set_bits += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[have[i]] = np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every document.

    Words are runs other than ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; without words (or null) it gives 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small parts: the shingles of a text take many times its size.
        for batch in text_batches(batches, 1 << 20):
            bits = fingerprint_batch(batch.column("text"), shingle).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits)], names=["doc_id", "bits"])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: the sum and the carry of three words of bits."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def close_pairs(bits: np.ndarray, stop: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j < stop[i] whose ``bits`` differ in at most ``radius`` (up to 7) places."""
    n = len(bits)
    rows = bits.astype("<u8").view(np.uint8).reshape(-1, 8)
    padded = np.zeros((64, (n // 64 + 3) * 64), np.uint8)
    padded[:, :n] = np.unpackbits(rows, axis=1, bitorder="little").T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    full, one = np.uint64(2**64 - 1), np.uint64(1)
    own = np.arange(n)
    offset = 1
    while True:
        own = own[own + offset < stop[own]]
        if not len(own):
            return
        for part in range(0, len(own), 1 << 16):
            i = own[part : part + (1 << 16)]
            left = np.minimum(stop[i] - i - offset, 64).astype(np.uint64)
            over = np.where(left < 64, full << (left & np.uint64(63)), np.uint64(0))
            ones, twos, fours = (np.zeros(len(i), np.uint64) for _ in range(3))
            for plane in range(0, 64, 4):
                word, shift = (i + offset) >> 6, ((i + offset) & 63).astype(np.uint64)
                x = []
                for p in range(plane, plane + 4):
                    others = (planes[p][word] >> shift) | ((planes[p][word + 1] << one) << (np.uint64(63) - shift))
                    x.append(others ^ (np.uint64(0) - ((bits[i] >> np.uint64(p)) & one)))
                ones, carry = _add(ones, x[0], x[1])
                ones, other = _add(ones, x[2], x[3])
                twos, carry = _add(twos, carry, other)
                over |= fours & carry
                fours |= carry
                for count in range(radius + 1, 8):
                    over |= (
                        (ones if count & 1 else ~ones) & (twos if count & 2 else ~twos) & (fours if count & 4 else ~fours)
                    )
                if plane % 8 == 4:
                    live = over != full
                    if not live.all():
                        i, over, ones, twos, fours = (a[live] for a in (i, over, ones, twos, fours))
                    if not len(i):
                        break
            if len(i):
                for few in range(0, len(i), 4096):
                    near = np.unpackbits((~over[few : few + 4096]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    row, lane = np.nonzero(near)
                    yield i[few + row], i[few + row] + offset + lane
        offset += 64


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of ``root`` (each entry names its tree's least index) along the pairs a, b."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def _bucket_links(radius: int):
    """Links within whole buckets: each fingerprint's node to one node of its cluster there."""

    def links(table: pa.Table) -> pa.RecordBatch:
        bucket, tile = table["bucket"].to_numpy(), table["tile"].to_numpy()
        node, bits = table["node"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
        new = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])])
        stop = np.repeat(np.r_[new[1:], len(bucket)], np.diff(np.r_[new, len(bucket)]))
        root = np.arange(len(bits))
        for a, b in close_pairs(bits, stop, radius):
            root = _join_up(root, a, b)
        linked = root != np.arange(len(bits))
        return pa.record_batch([pa.array(node[linked]), pa.array(node[root[linked]])], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append(batch)
            if sum(b.num_rows for b in kept) < TILE:
                continue
            table = pa.Table.from_batches(kept)
            bucket, tile = table["bucket"].to_numpy(), table["tile"].to_numpy()
            last = np.flatnonzero((bucket != bucket[-1]) | (tile != tile[-1]))
            if len(last):
                yield links(table.slice(0, last[-1] + 1))
                kept = table.slice(last[-1] + 1).to_batches()
        if kept:
            yield links(pa.Table.from_batches(kept))

    return run


def link_fingerprints(nodes: DataFrame, radius: int) -> DataFrame:
    """Edges (u, v) that connect all ``nodes`` (node, bits: distinct) within ``radius`` bits.

    Every pair in reach is compared; a cluster of a bucket is returned as a star,
    so the edges grow with the nodes and not with the pairs.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must be between 0 and 7 bits")
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [
        F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(signed(a | b)).cast("long")))
        for k, (a, b) in enumerate(combinations(blocks, 2))
    ]
    keyed = nodes.select("node", "bits", F.explode(F.array(*keys)).alias("bucket"))
    crowded = keyed.groupBy("bucket").count().where(F.col("count") > TILE)
    # A crowded bucket is cut into tiles, and every pair of tiles is compared somewhere.
    tiles = F.ceil(2 * F.coalesce("count", F.lit(0)) / TILE).cast("int")
    own = F.pmod(F.hash("node"), F.greatest("tiles", F.lit(1)))
    dealt = (
        keyed.join(crowded, "bucket", "left")
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn(
            "tile",
            F.explode(
                F.when(F.col("tiles") == 0, F.array(F.lit(0).cast("long"))).otherwise(
                    F.transform(
                        F.sequence(F.lit(0), F.greatest("tiles", F.lit(1)) - 1),
                        lambda t: F.least(t, F.col("own")).cast("long") * F.col("tiles") + F.greatest(t, F.col("own")),
                    )
                )
            ),
        )
    )
    return (
        dealt.select("bucket", "tile", "node", "bits")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(_bucket_links(radius), "u long, v long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links. All texts without
    words share fingerprint 0 and so one component; repeated rows stay repeated.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash")
    linked = connected_components(link_fingerprints(nodes.where("node IS NOT NULL"), max_bits))
    named = nodes.join(linked, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each group of near duplicates.

    All columns stay as they are. Of repeated rows with that doc_id each is kept. Documents without a doc_id
    come after all others: one of them is kept if no document of its group has a doc_id.
    """
    named = docs.where("doc_id IS NOT NULL")
    # The key is stored, so that it names the same row in both uses.
    nameless = stored(
        docs.where("doc_id IS NULL").select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")),
        "simhash",
    )
    keyed = fingerprints(nameless.select(F.col("key").alias("doc_id"), "row.text"), shingle)
    none = F.lit(None).cast("long")
    prints = fingerprints(named, shingle).select("bits", "doc_id", none.alias("key")).unionAll(
        keyed.select("bits", none, "doc_id")
    )
    least = [F.min(c).alias(c) for c in ("doc_id", "key")]
    nodes = stored(prints.groupBy("bits").agg(*least), "simhash")
    linked = connected_components(link_fingerprints(nodes.select(F.col("bits").alias("node"), "bits"), max_bits))
    group = F.coalesce("component", "bits").alias("group")
    best = stored(nodes.join(linked, F.col("bits") == F.col("node"), "left").groupBy(group).agg(*least), "simhash")
    return named.join(best.select("doc_id"), "doc_id", "left_semi").select(docs.columns).unionAll(
        nameless.join(best.where("doc_id IS NULL"), "key", "left_semi").select("row.*")
    )
