"""Near-duplicate documents by the similarity of their sets of shingles, found with SetSketch registers.

A register holds the least of the exponentially distributed values that one hash function gives a set's members, on a
scale of powers of ``BASE`` cut off at both ends. Registers of a union are the registers' maxima, and equal ones tell of
similar sets. Sets that agree on a band of registers meet in a bucket. There, the numbers of registers that are
higher, lower and equal are judged together by their likelihood given both sets' sizes, and the pairs
that pass are confirmed on the full sets.

Sets in a bucket are first held against the one that meets most others, so that a large group costs no more than its
size. Only sets that are then still unconnected are compared with each other, and such pairs are never listed: a set is
sent to the groups that may hold one like it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import RollingHash, bitmap, mixed, stored, text_batches, with_keys_in
from feedloom.llm.components import connected_components

#: Registers of a sketch, and how many of them make a band: of sets with similarity 0.8, one pair in 10^8 shares no band.
REGISTERS, BAND = 240, 5
#: The registers' scale: value k stands for BASE ** -k, and a set's members draw from an exponential distribution of this rate.
BASE, RATE = 1.001, 20.0
#: Standard errors by which an estimate may fall short before a pair is given up unconfirmed.
MARGIN = 5
#: Sets of a bucket whose registers are compared in one task; larger buckets are dealt out.
TILE = 4096
#: Texts, or so, that are confirmed together against others.
STAR = 256
_rolling = RollingHash(17)
_gaps = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_rng = np.random.default_rng(19)
_factors = _rng.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_terms = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``sizes`` of them, one after another."""
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (50 bits, ascending) of each text's distinct shingles, one text after another, and how many each has.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    if len(texts) > 1 << 14:
        parts = [shingle_sets(texts.slice(i, 1 << 14), shingle) for i in range(0, len(texts), 1 << 14)]
        return tuple(np.concatenate(p) for p in zip(*parts))
    texts = pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar(" "), pa.scalar(""))
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: ends[-1]]
    gap = _gaps[data]
    starts, stops = np.flatnonzero(~gap & np.r_[True, gap[:-1]]), np.flatnonzero(gap & np.r_[False, ~gap[:-1]])
    words = _rolling.between(_rolling.prefix(data), starts, stops)
    bounds = np.searchsorted(starts, ends)
    counts = np.diff(bounds)
    sizes = np.maximum(counts - shingle + 1, np.minimum(counts, 1))
    at, owner = _ranges(bounds[:-1], sizes), np.repeat(np.arange(len(counts)), sizes)
    keys = mixed(words[at] + np.uint64(1))
    for i in range(1, shingle):
        more = at + i < bounds[1:][owner]
        keys[more] = mixed(keys[more] * np.uint64(0x9E3779B97F4A7C15) + words[at[more] + i])
    keys = np.sort(owner.astype(np.uint64) << np.uint64(50) | keys >> np.uint64(14))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    sizes = np.diff(np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(50)))
    return keys & np.uint64(2**50 - 1), sizes


def sketches(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of registers (uint16) for each set of ``sizes`` members; empty sets give zeros."""
    have = np.flatnonzero(sizes)
    begin = (np.cumsum(sizes) - sizes)[have]
    members, out = keys.astype(np.uint32), np.zeros((len(sizes), REGISTERS), np.uint16)
    drawn, least = np.empty_like(members), np.empty((REGISTERS, len(have)), np.uint32)
    for i in range(REGISTERS if len(have) else 0):
        np.multiply(members, _factors[i], out=drawn)
        np.add(drawn, _terms[i], out=drawn)
        least[i] = np.minimum.reduceat(drawn, begin)
    values = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
    out[have] = np.clip(1 - np.log(values) / np.log(BASE), 0, 2**16 - 1)
    return out


def may_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the likeliest similarity of sets with registers ``a`` and ``b`` comes close to ``similarity``.

    The log-likelihood is concave in the similarity, so its maximum lies at or above a value where it doesn't fall.
    """
    at = similarity - MARGIN * np.sqrt(similarity * (1 - similarity) / REGISTERS)
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    scale = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-scale * x) / np.log(BASE)
    slope = lambda x: scale / (1 - scale * x) / np.log(BASE)
    x, y = np.maximum(u - v * at, 1e-12), np.maximum(v - u * at, 1e-12)
    equal = REGISTERS - above - below
    rise = equal * (v * slope(x) + u * slope(y)) / np.maximum(1 - chance(x) - chance(y), 1e-12)
    rise = rise - above * v * slope(x) / chance(x) - below * u * slope(y) / chance(y)
    return (rise >= 0) & (np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b) - 1e-9)


def _sketched(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in text_batches(batches, 1 << 20):
            keys, sizes = shingle_sets(batch.column("text"), shingle)
            sums = [np.r_[np.uint64(0), np.cumsum(mixed(keys + np.uint64(i)))] for i in (1, 2)]
            stops = np.cumsum(sizes)
            own = [(s[stops] - s[stops - sizes]).view(np.int64) for s in sums]
            registers = pa.array([r.tobytes() for r in sketches(keys, sizes)], pa.binary())
            columns = [pa.array(row + np.arange(len(sizes))), batch.column("doc_id"), batch.column("text"), pa.array(sizes), *map(pa.array, own), registers]
            yield pa.record_batch(columns, names=["row", "doc_id", "text", "n", "key", "other", "registers"])
            row += len(sizes)
        pa.default_memory_pool().release_unused()

    return run


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bucket of every band of every set."""
    for batch in batches:
        registers = _registers(batch.column("registers")).reshape(batch.num_rows, -1, BAND).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, registers.shape[1] + 1, dtype=np.uint64), registers.shape[:2])
        for i in range(BAND):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, i])
        nodes = np.repeat(batch.column("node").to_numpy(), registers.shape[1])
        yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(nodes)], names=["bucket", "node"])


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (u, v) of ``nodes`` whose estimated similarity may reach ``similarity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_registers(batch.column(c)) for c in ("registers_u", "registers_v"))
            near = may_reach(a, b, batch.column("n_u").to_numpy(), batch.column("n_v").to_numpy(), similarity)
            yield batch.select(["u", "v"]).filter(pa.array(near))

    for end in "uv":
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("registers").alias(f"registers_{end}")), end)
    return pairs.mapInArrow(run, "u long, v long")


def _confirmed(rows: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links (u, v) between texts of like sets in the same ``part`` of a ``team``.

    ``rows`` (team, part, node, asks) name texts. Those that ask are held against all others of the part, on full sets,
    and linked with one that is similar enough.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, nodes, index = None, [], [], None
        for batch in text_batches(batches, 1 << 20):
            keys, sizes = shingle_sets(batch.column("text"), shingle)
            stops, links = np.cumsum(sizes), []
            columns = (batch.column(c).to_pylist() for c in ("team", "part", "node", "asks"))
            for stop, size, team, part, node, asks in zip(stops.tolist(), sizes.tolist(), *columns):
                own = keys[stop - size : stop]
                if place != (team, part):
                    place, held, nodes, index = (team, part), [], [], None
                if not asks:
                    held.append(own)
                    nodes.append(node)
                    continue
                if not held:
                    continue
                if index is None:
                    counts = np.array([len(h) for h in held])
                    known, ids = np.unique(np.concatenate(held), return_inverse=True)
                    index, marks = (known, ids, counts, np.cumsum(counts) - counts), np.zeros(len(known), np.int64)
                known, ids, counts, begin = index
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                at = at[known[at] == own]
                marks[at] = 1
                both = np.add.reduceat(marks[ids], begin)
                marks[at] = 0
                near = np.flatnonzero(both >= similarity * (counts + size - both) - 1e-9)
                if len(near):
                    links.append((node, nodes[near[0]]))
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["u", "v"])

    rows = rows.join(texts.withColumnRenamed("row", "node"), "node").repartition("team", "part")
    return rows.sortWithinPartitions("team", "part", "asks").mapInArrow(run, "u long, v long")


def _around_centres(keyed: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Every set of a bucket asks the one that meets most others, if that is likely to be similar enough."""
    met = keyed.groupBy("node").agg(F.sum("size").alias("met"))
    centres = keyed.join(met, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("u"))
    pairs = keyed.join(centres, "bucket").where("node <> u").select("u", F.col("node").alias("v")).distinct()
    pairs = stored(_likely(pairs, nodes, similarity), "shingle-pairs")
    parts = pairs.groupBy("u").agg(F.ceil(F.count("*") / STAR).alias("parts"))
    asking = pairs.join(parts, "u").select(F.col("u").alias("team"), F.pmod(F.xxhash64("v"), "parts").alias("part"), F.col("v").alias("node"), F.lit(True).alias("asks"))
    return asking.unionAll(asking.select("team", "part", F.col("team").alias("node"), F.lit(False)).distinct())


def _unconnected(members: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Sets (``node``) and other components (``team``) with which they share a bucket and that may hold a similar one.

    ``members`` are the buckets' sets with their components. Those of a bucket's largest component needn't ask.
    """
    sizes = members.groupBy("bucket", "component").count()
    several = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("largest")
    )
    several = several.where(F.col("all") > F.col("largest")).select(
        "bucket", "main", F.ceil(F.col("all") / TILE).alias("across"), F.ceil((F.col("all") - F.col("largest")) / TILE).alias("down")
    )
    deal = lambda n: F.pmod(F.xxhash64("node"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    members = members.join(several, "bucket")
    held = members.select("bucket", "node", "component", deal("across").alias("x"), every("down").alias("y"), F.lit(False).alias("asks"))
    asking = members.where(F.col("component") != F.col("main")).select(
        "bucket", "node", "component", every("across").alias("x"), deal("down").alias("y"), F.lit(True).alias("asks")
    )
    rows = (
        held.unionAll(asking)
        .join(nodes.select("node", "n", "registers"), "node")
        .repartition("bucket", "x", "y")
        .sortWithinPartitions("bucket", "x", "y", "asks")
    )

    def near(table: pa.Table) -> pa.RecordBatch:
        node, component, n, asks = (table[c].to_numpy() for c in ("node", "component", "n", "asks"))
        registers = _registers(table["registers"].combine_chunks())
        places = [table[c].to_numpy() for c in ("bucket", "x", "y")]
        tile = np.cumsum(np.r_[True, np.any([p[1:] != p[:-1] for p in places], axis=0)])
        asking = np.flatnonzero(asks)
        begin = np.searchsorted(tile, tile[asking])
        held = np.searchsorted(tile * 2 + asks, tile[asking] * 2 + 1) - begin
        found = [np.zeros((2, 0), np.int64)]
        step = max((1 << 14) // int(np.max(held, initial=1)), 1)
        for part in range(0, len(asking), step):
            sizes = held[part : part + step]
            a, b = np.repeat(asking[part : part + step], sizes), _ranges(begin[part : part + step], sizes)
            apart = component[a] != component[b]
            a, b = a[apart], b[apart]
            close = may_reach(registers[a], registers[b], n[a], n[b], similarity)
            found.append(np.unique(np.stack([node[a[close]], component[b[close]]]), axis=1))
        return pa.record_batch([pa.array(c) for c in np.concatenate(found, axis=1)], names=["node", "team"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept.append(batch)
            if sum(b.num_rows for b in kept) < TILE:
                continue
            table = pa.Table.from_batches(kept)
            last = np.flatnonzero(np.any([table[c].to_numpy() != table[c][-1].as_py() for c in ("bucket", "x", "y")], axis=0))
            if len(last):
                yield near(table.slice(0, last[-1] + 1))
                kept = table.slice(last[-1] + 1).to_batches()
        if sum(b.num_rows for b in kept):
            yield near(pa.Table.from_batches(kept))

    return rows.mapInArrow(run, "node long, team long").distinct()


def _against_components(labels: DataFrame, asked: DataFrame) -> DataFrame:
    """Every ``node`` of ``asked`` asks all members of its ``team``, a component of ``labels``."""
    held = labels.select(F.col("component").alias("team"), "node").join(asked.select("team").distinct(), "team")
    parts = held.groupBy("team").agg(F.ceil(F.count("*") / STAR).alias("parts"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    return asked.join(parts, "team").select("team", each, "node", F.lit(True).alias("asks")).unionAll(
        held.join(parts, "team").select("team", F.pmod(F.xxhash64("node"), "parts"), "node", F.lit(False))
    )


def similar_documents(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the sets of their distinct shingles (of lower-cased words) have at least this
    similarity: shared shingles over all shingles of both. ``component_id`` is the smallest doc_id reachable over links,
    and ``kept`` tells whether that is the document itself. Documents without words are linked with nothing. Repeated rows stay, each
    with its component. A document without a doc_id is kept if its component has none either.
    """
    table = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _sketched(shingle), "row long, doc_id long, text string, n long, key long, other long, registers binary"
        ),
        "shingle-sets",
    )
    filled = table.where(F.col("n") > 0)
    same = stored(filled.groupBy("key", "other").agg(F.min("row").alias("node"), F.min("doc_id").alias("doc_id")), "shingle-sets")
    nodes = stored(filled.join(same.select(F.col("node").alias("row")), "row").select(F.col("row").alias("node"), "n", "registers"), "shingle-sets")
    bands = nodes.mapInArrow(_bands, "bucket long, node long")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    keyed = stored(bands.join(shared, "bucket"), "shingle-bands")
    met = same.join(keyed.select("node").distinct(), "node")
    texts = stored(with_keys_in(table.select("key", "row", "text"), bitmap(met)).join(met.select(F.col("node").alias("row")), "row").drop("key"), "shingle-texts")

    links = stored(_confirmed(_around_centres(keyed, nodes, similarity), texts, shingle, similarity), "shingle-links")
    components = connected_components(links)
    component = F.coalesce("component", "node").alias("component")
    members = stored(keyed.join(components, "node", "left").select("bucket", "node", component), "shingle-bands")
    asked = stored(_unconnected(members, nodes, similarity), "shingle-pairs")
    more = stored(_confirmed(_against_components(members.drop("bucket").distinct(), asked), texts, shingle, similarity), "shingle-links")
    if not more.isEmpty():
        components = connected_components(links.unionAll(more))

    named = same.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("key", "other", "component_id")
    with_words = filled.select("doc_id", "n", "key", "other").join(named, ["key", "other"]).drop("key", "other")
    alone = table.where(F.col("n") == 0).select("doc_id", "n", F.col("doc_id").alias("component_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return with_words.unionAll(alone).select("doc_id", F.col("n").alias("n_shingles"), "component_id", kept.alias("kept"))
