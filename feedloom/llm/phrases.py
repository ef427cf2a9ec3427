"""Collocations: phrases of two or three words that occur together far more often than their parts suggest.

Words are counted first, as only phrases of frequent words can be frequent; which words those are is sent to the tasks as a
bitmap of fixed size. Then the texts are read once more: the three words from every position on are dealt out by the first two.
Each part of them is counted by a double-array trie of the phrases that may be frequent there. All its windows move through the
trie at once, digit by digit, and the accepting states that they reach are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import RollingHash, bitmap, in_map, mixed, stored, text_batches

#: Phrases of the texts, or so, that one trie counts; further ones are counted by further tries.
PHRASES = 1 << 19
#: Parts of a language that are ranked on their own before the best of each are ranked together.
PARTS = 64
#: What stands in the place of a third word in phrases of two.
NONE = 0
_rolling = RollingHash(13)
_breaks = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_gaps = _breaks | np.isin(np.arange(256), [9, 32])


@dataclass
class Positions:
    """The words of some texts, one after another.

    ``words`` are hashes that tell languages apart, ``piece`` the piece of text that each lies in.
    """

    words: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, langs: np.ndarray) -> Positions:
        texts = pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar("\n"), pa.scalar(""))
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: ends[-1]]
        gap = _gaps[data]
        starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
        stops = np.flatnonzero(gap & np.r_[False, ~gap[:-1]])
        text = np.searchsorted(ends, starts, side="right") - 1
        words = mixed(_rolling.between(_rolling.prefix(data), starts, stops) + langs[text]) | np.uint64(1)
        return cls(words, np.cumsum(_breaks[data])[starts], text, starts, stops, data)

    def follows(self, n: int) -> np.ndarray:
        """Positions whose next ``n`` words lie in the same piece."""
        last = max(len(self.piece) - n, 0)
        return np.flatnonzero(self.piece[:last] == self.piece[n:])


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * np.uint64(0x9E3779B97F4A7C15) + b)


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Positions, np.ndarray]]:
    """The words of all texts, some texts at a time, and the texts' languages."""
    for batch in text_batches(batches, 1 << 20):
        langs = batch.column("lang_key").to_numpy()
        yield Positions.of(batch.column("text"), langs.view(np.uint64)), langs


def _words(docs: DataFrame) -> DataFrame:
    """``lang_key``, ``key``, ``word`` and its number ``n`` of occurrences, for every word of every language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, langs in _positions(batches):
            words, first, n = np.unique(at.words, return_index=True, return_counts=True)
            places = zip(at.starts[first].tolist(), at.stops[first].tolist())
            texts = pa.array([at.data[i:j].tobytes() for i, j in places], pa.binary()).cast(pa.string())
            columns = [pa.array(langs[at.text[first]]), pa.array(words.view(np.int64)), texts, pa.array(n)]
            yield pa.record_batch(columns, names=["lang_key", "key", "word", "n"])

    return docs.mapInArrow(run, "lang_key long, key long, word string, n long").groupBy("lang_key", "key", "word").agg(F.sum("n").alias("n"))


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``sizes`` of them, one after another."""
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


def _bases(symbols: np.ndarray, sizes: np.ndarray, radix: int) -> tuple[np.ndarray, int]:
    """Where each node's children begin in the double array, and how long that is.

    Node i has ``sizes[i]`` children, whose ``symbols`` (below ``radix``) stand one node after another. No two children
    share a slot. Nodes with most children come first; all of like size are tried at once at drawn places,
    and the array grows when few of them fit.
    """
    begin, bases = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
    used = np.zeros(2 * len(symbols) + 2 * radix, bool)
    rng = np.random.default_rng(7)
    classes = np.frexp(sizes)[1]
    for size in range(int(np.max(classes, initial=0)), 0, -1):
        nodes = np.flatnonzero((classes == size) & (sizes > 0))
        while len(nodes):
            base = rng.integers(1, len(used) - radix, len(nodes))
            owner = np.repeat(np.arange(len(nodes)), sizes[nodes])
            slots = base[owner] + symbols[_ranges(begin[nodes], sizes[nodes])]
            lost = np.ones(len(slots), bool)
            lost[np.unique(slots, return_index=True)[1]] = False
            fits = np.bincount(owner, lost | used[slots], len(nodes)) == 0
            used[slots[fits[owner]]] = True
            bases[nodes[fits]] = base[fits]
            if 8 * fits.sum() < len(nodes):
                used = np.r_[used, np.zeros(len(used) // 4 + radix, bool)]
            nodes = nodes[~fits]
    return bases, len(used)


@dataclass
class Trie:
    """A double-array trie over phrases, in which each word is two digits.

    From the state s a digit d leads to the state base[s] + d, if that one's ``check`` is s. ``phrase`` is the number of
    the phrase that ends in a state, or -1.
    """

    vocabulary: np.ndarray
    radix: int
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray) -> Trie:
        """The trie of distinct ``phrases``: rows of word hashes, filled up with ``NONE``."""
        vocabulary = np.unique(phrases[phrases != NONE])
        radix = isqrt(len(vocabulary)) + 1
        ids = np.searchsorted(vocabulary, phrases)
        digits = np.stack([ids // radix, ids % radix], axis=2).reshape(len(phrases), 2 * phrases.shape[1])
        there = np.repeat(phrases != NONE, 2, axis=1)
        node, parents, symbols, count = np.zeros(len(phrases), np.int64), [], [], 1
        for level in range(digits.shape[1]):
            live = there[:, level]
            edges, child = np.unique(node[live] * radix + digits[live, level], return_inverse=True)
            parents.append(edges // radix)
            symbols.append(edges % radix)
            node[live] = count + child
            count += len(edges)
        # Nodes are numbered level by level, so the edges stand in the order of their parents.
        parent, symbol = np.concatenate(parents), np.concatenate(symbols)
        bases, length = _bases(symbol, np.bincount(parent, minlength=count), radix)
        slots = np.r_[0, bases[parent] + symbol]
        base, check, phrase = np.zeros(length, np.int32), np.full(length, -1, np.int32), np.full(length, -1, np.int32)
        base[slots] = bases
        check[slots[1:]] = slots[parent]
        phrase[slots[node]] = np.arange(len(phrases))
        return cls(vocabulary, radix, base, check, phrase)

    def _walks(self, words: np.ndarray, piece: np.ndarray, where: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words from the positions ``where`` on: the positions at which phrases begin, and their numbers."""
        if not len(self.vocabulary):
            return
        ids = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == words
        high, low = np.divmod(ids, self.radix)
        state = np.zeros(len(where), np.int64)
        for n in range(longest):
            inside = where + n < len(ids)
            where, state = where[inside], state[inside]
            inside = known[where + n] & (piece[where + n] == piece[where])
            where, state = where[inside], state[inside]
            for digit in (high, low):
                after = self.base[state] + digit[where + n]
                moves = self.check[after] == state
                where, state = where[moves], after[moves]
            ends = self.phrase[state]
            yield where[ends >= 0], ends[ends >= 0]

    def reached(self, at: Positions, longest: int = 3) -> np.ndarray:
        """The number of the phrase of every occurrence in the texts, overlapping ones included."""
        found = [ends for _, ends in self._walks(at.words, at.piece, np.arange(len(at.words)), longest)]
        return np.concatenate([np.zeros(0, np.int64), *found])

    def totals(self, windows: np.ndarray, n: np.ndarray, phrases: int) -> np.ndarray:
        """How often each of the ``phrases`` begins one of the ``windows`` (rows of words), which occur ``n`` times each."""
        rows, width = windows.shape
        out = np.zeros(phrases, np.int64)
        for where, ends in self._walks(windows.ravel(), np.repeat(np.arange(rows), width), np.arange(rows) * width, width):
            np.add.at(out, ends, n[where // width])
        return out


def _windows(docs: DataFrame, bits: np.ndarray, parts: int) -> DataFrame:
    """The three words from every position on, with how often they occur, packed by ``part``.

    Only words that ``bits`` allows count; ``NONE`` stands for a third one that is missing. All windows that begin with the same
    two words have the same part, so that each phrase is counted in one place.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, _ in _positions(batches):
            w, common = at.words, in_map(shared.value, at.words)
            i, follow = at.follows(1), at.follows(2)
            i, follow = i[common[i] & common[i + 1]], follow[common[follow + 2]]
            third = np.full(len(w), NONE, np.uint64)
            third[follow] = w[follow + 2]
            third = third[i]
            pair = _pair_key(w[i], w[i + 1])
            _, first, n = np.unique(_pair_key(pair, third), return_index=True, return_counts=True)
            part = (pair[first] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            i = i[first][order]
            rows = np.stack([w[i], w[i + 1], third[first][order], n[order].astype(np.uint64)], axis=1)
            stops = np.cumsum(np.bincount(part, minlength=parts))
            some = np.flatnonzero(np.diff(np.r_[0, stops]))
            packed = [rows[k:m].tobytes() for k, m in zip(np.r_[0, stops][some], stops[some])]
            yield pa.record_batch([pa.array(some), pa.array(packed, pa.binary())], names=["part", "windows"])

    return docs.mapInArrow(run, "part long, windows binary")


def _frequent(keys: np.ndarray, n: np.ndarray, least: int) -> np.ndarray:
    """One place of each key whose ``n`` may add up to ``least``. Keys share a few million sums, so some others are among them."""
    slots = (keys % np.uint64(1 << 22)).astype(np.int64)
    may = np.flatnonzero(np.bincount(slots, n)[slots] >= least) if len(keys) else slots
    return may[np.unique(keys[may], return_index=True)[1]]


def _counted(docs: DataFrame, common: DataFrame, least: int) -> DataFrame:
    """Phrases (``a``, ``b``, ``c``) of two or three ``common`` words and their number ``n`` of occurrences, if that is ``least`` or more.

    The texts are read once. Each part of their windows is counted by a trie of its own, and there are more parts where there are more words.
    """
    parts = common.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // PHRASES + 1

    def count(table: pa.Table) -> pa.Table:
        packed = b"".join(x.as_buffer() for x in table["windows"])
        rows = np.frombuffer(packed, np.uint64).reshape(-1, 4)
        windows, n = rows[:, :3], rows[:, 3].astype(np.int64)
        pair = _pair_key(windows[:, 0], windows[:, 1])
        pairs = windows[_frequent(pair, n, least)]
        pairs[:, 2] = NONE
        whole = np.flatnonzero(windows[:, 2] != NONE)
        triples = windows[whole[_frequent(_pair_key(pair[whole], windows[whole, 2]), n[whole], least)]]
        phrases = np.concatenate([pairs, triples])
        totals = Trie.build(phrases).totals(windows, n, len(phrases))
        met = np.flatnonzero(totals >= least)
        return pa.table([*(pa.array(phrases[met, k].view(np.int64)) for k in range(3)), pa.array(totals[met])], names=["a", "b", "c", "n"])

    return _windows(docs, bitmap(common), parts).groupBy("part").applyInArrow(count, "a long, b long, c long, n long")


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a^2 / (left right)), in decimals, as the products may pass 64 bits."""
    a, left, right = (f"CAST({c} AS DECIMAL(18, 0))" for c in (a, left, right))
    return F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * {a} * {a}) DIV ({left} * {right})")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its parts), n (words of the language), score.
    Texts are lower-cased (A-Z) and split into pieces at . , ; : ! ? and line ends, and those into words at spaces and tabs.
    Phrases have two or three words and occur ``least`` times or more within pieces, overlaps included. The
    score is floor(1000000 a^2 / (l r)) at the cut where that is lowest (the first of equal ones). A pair
    within a triple that has at least ``covered`` percent of its occurrences is left out. Ties go to the higher a, then to the
    phrase that comes first. A null text is empty and a null lang is ``und``; repeated rows count each. No texts: no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    langs = texts.groupBy("lang", "lang_key").count().drop("count")
    texts = texts.select("text", "lang_key")
    words = stored(_words(texts), "phrase-words")
    common = words.where(F.col("n") >= least)
    found = stored(_counted(texts, common, least), "phrase-counts")

    pairs, triples = found.where(F.col("c") == NONE).drop("c"), found.where(F.col("c") != NONE)
    inside = triples.select(F.inline(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), "n"))))
    longest = inside.groupBy("a", "b").agg(F.max("n").alias("longer"))
    single = lambda key, n: common.select(F.col("key").alias(key), F.col("n").alias(n), F.col("word").alias(f"word_{key}"))
    two = (
        pairs.join(longest, ["a", "b"], "left")
        .where(100 * F.coalesce("longer", F.lit(0)) < covered * F.col("n"))
        .join(single("a", "l"), "a")
        .join(single("b", "r"), "b")
        .select("a", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n", "l", "r", _score("n", "l", "r").alias("score"))
    )
    cuts = [F.struct(_score("n", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, left, right in ((1, "n_a", "n_bc"), (2, "n_ab", "n_c"))]
    three = (
        triples.join(pairs.withColumnRenamed("n", "n_ab"), ["a", "b"])
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
        .join(single("a", "n_a"), "a")
        .join(single("b", "n_b"), "b")
        .join(single("c", "n_c"), "c")
        .select("a", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n", F.least(*cuts).alias("cut"))
        .select("a", "phrase", "n", "cut.l", "cut.r", "cut.score")
    )
    sizes = words.groupBy("lang_key").agg(F.sum("n").alias("words")).join(langs, "lang_key")
    ranked = two.unionAll(three).join(common.select(F.col("key").alias("a"), "lang_key"), "a")
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for keys in (["lang_key", part], ["lang_key"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("n"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang_key").select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score"
    )
