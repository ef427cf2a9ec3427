"""Log-probabilities of texts by a small causal self-attention model, beside a word-unigram base.

The model reads subword ids. One attention layer predicts the class of the next id:
frequent ids are classes of their own, the others share bands of like frequency, within
which the ids' counts in all training texts give the rest of the probability. This is mixed
with how often the id follows the one before it in all training texts. Texts are cut into overlapping
windows; each window scores its second half, so that every id is scored once, with at least half a window before it.

The weights start from excerpts of some texts. Tasks then train them further on every id of
all training texts, and the mean of their weights is the model.

The counts of frequent words and pairs of ids are sent to every task; those of the others are joined,
so no count is left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import RollingHash, small_batches, stored, text_batches, words_of
from feedloom.llm.encoding import encoder

WINDOW, SIZE, CLASSES, BANDS = 32, 16, 128, 16
#: Words, and pairs of ids, whose counts are sent to every task; the others' are joined.
FREQUENT = 300_000
#: Windows of one training step, ids that train in one task, and windows from which shares of the model are learnt at once.
BATCH, TRAINED, GROUP = 128, 1 << 22, 16_384
#: The hash that stands for the end of a text among the words.
END = 0
#: What stands in the place of the id before in the counts of words.
WORD = -1
_rolling = RollingHash()


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


#: What turns an exponent x into (1 + x / 256) / 2**0.5, from which :func:`_raised` starts.
SCALE, SHIFT = np.float32(0.5**0.5 / 256), np.float32(0.5**0.5)


def _raised(x: np.ndarray) -> np.ndarray:
    """e to the power of exponents given as ``SCALE * exponent + SHIFT``, in place; to 0.3 % within 10 of zero.

    (1 + y + y²/2) ** 256 for y = exponent / 256 takes only products, which cost a quarter of an exponential.
    """
    low, high = SHIFT - 80 * SCALE, SHIFT + 80 * SCALE
    if x.min(initial=high) < low or x.max(initial=low) > high:
        np.clip(x, low, high, out=x)
    np.square(x, out=x)
    x += np.float32(0.5)
    for _ in range(8):
        np.square(x, out=x)
    return x


@dataclass
class AttentionModel:
    """Weights of the model, and class and share within the class of every id.

    Two further ids mark the begin and the end of a text.
    """

    classes: np.ndarray
    shares: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray) -> AttentionModel:
        """An untrained model for ids that occur ``counts`` times."""
        smooth = np.append(counts + 0.1, [1e-6, max(counts.sum() / 1000, 1.0)])
        order = np.argsort(-smooth, kind="stable")
        classes = np.zeros(len(smooth), np.int64)
        single = min(CLASSES - BANDS, len(order))
        classes[order[:single]] = np.arange(single)
        mass = np.cumsum(smooth[order[single:]])
        classes[order[single:]] = single + np.minimum(mass / max(mass[-1], 1e-9) * BANDS, BANDS - 1).astype(int) if len(mass) else 0
        shares = np.log10(np.maximum(smooth, 1e-9) / np.bincount(classes, smooth, CLASSES)[classes])
        rng = np.random.default_rng(5)
        draw = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
        weights = {"embed": draw(len(smooth), SIZE), "near": np.zeros(WINDOW, np.float32), "out": draw(SIZE, CLASSES)}
        weights |= {k: draw(SIZE, SIZE) + np.eye(SIZE, dtype=np.float32) / 2 for k in ("query", "key", "value")}
        weights["bias"] = np.log(np.bincount(classes, smooth, CLASSES) / smooth.sum() + 1e-6).astype(np.float32)
        return cls(classes, shares.astype(np.float32), weights)

    def forward(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Logits of the class of what follows each id of the windows ``ids``, and all steps."""
        w = self.weights
        x = w["embed"][ids]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        apart = np.arange(ids.shape[1])[:, None] - np.arange(ids.shape[1])
        mask = np.where(apart >= 0, w["near"][np.maximum(apart, 0)], np.float32(-1e9)).astype(np.float32)
        seen = _softmax(q @ k.transpose(0, 2, 1) / np.float32(SIZE**0.5) + mask)
        hidden = seen @ v + x
        return hidden @ w["out"] + w["bias"], hidden, seen, q, k, v, x, apart

    def gradients(self, ids: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of the targets' classes."""
        return self.lessons(ids, targets)[1]

    def lessons(self, ids: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The probability of each target's class, and the :meth:`gradients`."""
        w, root = self.weights, np.float32(SIZE**0.5)
        joint = np.concatenate([w["query"] / root, w["key"], w["value"]], axis=1)
        apart = np.arange(ids.shape[1])[:, None] - np.arange(ids.shape[1])
        near = np.where(apart >= 0, np.exp(w["near"])[np.maximum(apart, 0)], 0).astype(w["near"].dtype)
        x = w["embed"].take(ids, axis=0)
        q, k, v = np.split(x @ joint, 3, axis=2)
        seen = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(seen, -80, 80, out=seen), out=seen)
        seen *= near
        seen /= seen.sum(axis=-1, keepdims=True)
        passed = seen @ v
        hidden = passed + x
        wrong = hidden @ w["out"]
        wrong += w["bias"]
        np.exp(np.clip(wrong, -80, 80, out=wrong), out=wrong)
        wrong *= 1 / (wrong @ np.ones(CLASSES, wrong.dtype))[..., None]
        hit = np.arange(targets.size), self.classes[targets].ravel()
        flat = wrong.reshape(targets.size, -1)
        chance = flat[hit]
        flat[hit] -= 1
        d_hidden = wrong @ w["out"].T
        d_score = d_hidden @ v.transpose(0, 2, 1)
        d_score -= (d_hidden * passed).sum(axis=-1, keepdims=True)
        d_score *= seen
        d_joint = np.concatenate([d_score @ k, d_score.transpose(0, 2, 1) @ q, seen.transpose(0, 2, 1) @ d_hidden], axis=2)
        d_x = (d_hidden + d_joint @ joint.T).reshape(-1, SIZE)
        order = np.argsort(ids, axis=None, kind="stable")
        first = np.flatnonzero(np.diff(ids.ravel()[order], prepend=-1))
        embed = np.zeros_like(w["embed"])
        embed[ids.ravel()[order[first]]] = np.add.reduceat(d_x[order], first)
        query, key, value = np.split((x.transpose(0, 2, 1) @ d_joint).sum(axis=0), 3, axis=1)
        sums = {
            "embed": embed, "near": np.bincount(np.maximum(apart, 0).ravel(), d_score.sum(axis=0).ravel(), WINDOW), "query": query / root,
            "key": key, "value": value, "out": (hidden.transpose(0, 2, 1) @ wrong).sum(axis=0), "bias": (np.ones(ids.shape[1], wrong.dtype) @ wrong).sum(axis=0),
        }
        return chance.reshape(targets.shape), {name: g / targets.size for name, g in sums.items()}

    def train(self, ids: np.ndarray, steps: int = 1200, batch: int = 64) -> None:
        """Fit the weights to marked texts, one after another, by Adam on random windows."""
        if len(ids) <= WINDOW + 1:
            return
        rng = np.random.default_rng(6)
        drawn = (ids[rng.integers(0, len(ids) - WINDOW, batch)[:, None] + np.arange(WINDOW + 1)] for _ in range(steps))
        for _ in self.fit(drawn):
            pass

    def fit(self, batches: Iterable[np.ndarray], rate: float = 0.01) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Fit the weights to batches of windows, each with the id after it, by Adam.

        Of the ids' weights, a step changes those of the ids that it meets. After each step its windows follow, with the
        probability that each id after another had before the weights learnt from it.
        """
        means = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step, windows in enumerate(batches, 1):
            met, ids = np.unique(windows[:, :-1], return_inverse=True)
            some = AttentionModel(self.classes, self.shares, self.weights | {"embed": self.weights["embed"][met]})
            chance, gradients = some.lessons(ids.reshape(len(windows), -1), windows[:, 1:])
            for name, g in gradients.items():
                at = met if name == "embed" else slice(None)
                m, v = (mean[at] for mean in means[name])
                m = m + 0.1 * (g - m)
                v = v + 0.01 * (g * g - v)
                means[name][0][at], means[name][1][at] = m, v
                self.weights[name][at] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            yield windows, chance * 10 ** self.shares[windows[:, 1:]]

    def rows(self) -> np.ndarray:
        """All weights in rows of ``SIZE``, those of the ids first."""
        return np.concatenate([w.ravel() for w in self.weights.values()]).reshape(-1, SIZE)

    def moved(self, change: np.ndarray) -> AttentionModel:
        """The model with ``change`` added to its :meth:`rows`."""
        flat = (self.rows() + change).astype(np.float32).ravel()
        parts = np.split(flat, np.cumsum([w.size for w in self.weights.values()])[:-1])
        return AttentionModel(self.classes, self.shares, {k: p.reshape(w.shape) for (k, w), p in zip(self.weights.items(), parts)})

    def score(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability of every id of marked texts after those before it, but for the begin marks."""
        w, half = self.weights, WINDOW // 2
        # What each id asks, offers and passes on, whatever the window it stands in. No product here is large, but for stacks of
        # small ones: for large ones numpy takes several threads, which spend more time waiting than they save.
        asks, offers, passes = (np.einsum("ij,jk->ik", w["embed"], w[k]) for k in ("query", "key", "value"))
        asks *= SCALE / np.float32(SIZE**0.5)
        out_weights, bias = w["out"] * SCALE, w["bias"] * SCALE + SHIFT
        apart = np.arange(half, WINDOW)[:, None] - np.arange(WINDOW)
        near = np.where(apart >= 0, np.exp(w["near"])[np.maximum(apart, 0)], 0).astype(w["near"].dtype)
        begin = np.cumsum(counts) - counts
        blocks = -(-(counts - 1) // half)
        text = np.repeat(np.arange(len(counts)), blocks)
        block = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        out = np.zeros(len(ids))
        mark = len(self.classes) - 2
        for part in range(0, len(text), 64):
            t, b = text[part : part + 64], block[part : part + 64]
            # A window is half context and half ids whose successors it scores; begin marks fill it up.
            at = b[:, None] * half - half + np.arange(WINDOW + 1)
            inside = (at >= 0) & (at < counts[t][:, None])
            place = np.minimum(begin[t][:, None] + np.maximum(at, 0), len(ids) - 1)
            windows = np.where(inside, ids[place], mark)
            context, own = windows[:, :-1], windows[:, half:-1]
            seen = asks.take(own, axis=0) @ offers.take(context, axis=0).transpose(0, 2, 1)
            seen += SHIFT
            seen = _raised(seen) * near
            hidden = seen @ passes.take(context, axis=0)
            hidden /= seen.sum(axis=-1, keepdims=True)
            hidden += w["embed"].take(own, axis=0)
            logits = hidden @ out_weights
            logits += bias
            targets, scored = windows[:, half + 1 :].ravel(), inside[:, half + 1 :].ravel()
            # The class and the sum come from the same powers, so the chances of all classes add up to one.
            powers = _raised(logits)
            total = (powers @ np.ones(CLASSES, powers.dtype)).ravel()
            chance = self.shares[targets] + np.log10(powers.reshape(-1, CLASSES)[np.arange(len(targets)), self.classes[targets]] / total)
            out[place[:, half + 1 :].ravel()[scored]] = chance[scored]
        return np.delete(out, begin)


def marked(ids: np.ndarray, counts: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with a begin and an end mark around each text of ``counts`` ids, and the new counts."""
    ends = np.cumsum(counts)
    places = np.stack([ends - counts, ends], axis=1).ravel()
    return np.insert(ids.astype(np.int64), places, np.tile([vocabulary, vocabulary + 1], len(counts))), counts + 2


def _pairs(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id of marked texts but the begin marks, after the id before it."""
    begin = np.cumsum(counts) - counts
    return np.delete(ids, np.cumsum(counts) - 1), np.delete(ids, begin)


@dataclass
class Table:
    """Counts by key, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Table:
        order = np.argsort(keys)
        return cls(keys[order], counts[order])

    @cached_property
    def slots(self) -> tuple[int, np.ndarray, np.ndarray]:
        """How far hashes are shifted to give a slot, a key's place for each slot, and whether several keys share it."""
        shift = 64 - (4 * len(self.keys)).bit_length()
        at = _slot(self.keys, shift)
        places = np.zeros(1 << 64 - shift, np.int32)
        places[at] = np.arange(len(at))
        return shift, places, np.bincount(at, minlength=len(places)) > 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key; -1 for those that the table lacks."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        shift, places, shared = self.slots
        slot = _slot(keys, shift)
        at = places.take(slot)
        found = np.where(self.keys.take(at) == keys, self.counts.take(at), -1)
        # Only where keys share a slot does it take a search, which costs four times as much.
        rest = np.flatnonzero((found < 0) & shared.take(slot))
        at = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
        found[rest] = np.where(self.keys[at] == keys[rest], self.counts[at], -1)
        return found


def _slot(keys: np.ndarray, shift: int) -> np.ndarray:
    """The upper bits of a hash of each key."""
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(shift)).view(np.int64)


def _trust(before: np.ndarray, attention: np.ndarray, follows: np.ndarray, size: int) -> np.ndarray:
    """The share of the attention model after each id, by expectation maximisation.

    ``attention`` and ``follows`` hold the probabilities by the model and by the pair's count. Ids that are seldom met
    tend to the mean.
    """
    share, met = np.full(size, 0.5), np.bincount(before, minlength=size)
    for _ in range(15 if len(before) else 0):
        own = share[before] * attention
        own /= own + (1 - share[before]) * follows + 1e-300
        share = np.clip((np.bincount(before, own, size) + 5 * own.mean()) / (met + 5), 0.02, 0.98)
    return share


def _coded_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words, and each word's number among them."""
    coded = words.dictionary_encode()
    stops = np.cumsum(pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64))
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(stops)], coded.dictionary), "")
    data = np.frombuffer(joined[0].as_buffer(), np.uint8)
    hashes = _rolling.between(_rolling.prefix(data), np.r_[0, stops][:-1], stops).view(np.int64)
    return hashes, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _coded(path: str):
    """Every text as hashes of its words and an end, and as marked ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        row = TaskContext.get().partitionId() << 33
        for batch in text_batches(batches):
            words, size = words_of(pc.ascii_lower(batch.column("text")))
            hashes, codes = _coded_words(words)
            ids, sizes = marked(*coder.encode(batch.column("text")), coder.tokenizer.get_vocab_size())
            lists = [
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n)].astype(np.int32)), pa.array(flat))
                for n, flat in ((size + 1, np.insert(hashes[codes], np.cumsum(size), END)), (sizes, ids.astype(np.int32)))
            ]
            rows = pa.array(row + np.arange(len(size)))
            yield pa.record_batch([rows, batch.column("doc_id"), batch.column("learnt"), *lists], names=["row", "doc_id", "learnt", "words", "ids"])
            row += len(size)
        coder.memory.forget()

    return run


def _parts(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[tuple]:
    """Batches cut to about ``most`` ids each, with their words, ids and how many of either each text has."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")))
            part = batch.slice(start, stop - start)
            flat = [part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("words", "ids")]
            sizes = [pc.list_value_length(part.column(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("words", "ids")]
            yield part, flat[0], sizes[0], flat[1], sizes[1]
            start = stop


def _counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _, ids, sizes in _parts(batches):
            before, after = _pairs(ids, sizes)
            (words, n), (pairs, m) = (np.unique(x, return_counts=True) for x in (words, before * width + after))
            columns = np.r_[np.full(len(words), WORD), pairs // width], np.r_[words, pairs % width], np.r_[n, m]
            yield pa.record_batch([pa.array(c) for c in columns], names=["before", "item", "n"])

    return run


def _by_id(counts: DataFrame, column: str, size: int) -> np.ndarray:
    """Sums of the pairs' counts by one of their ids: at most one row for each id of the vocabulary."""
    found = counts.where(F.col("before") != WORD).groupBy(F.col(column).alias("id")).agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(found["id"].to_numpy(), found["n"].to_numpy(), size)


def _windows(ids: np.ndarray) -> np.ndarray:
    """Every id of marked texts in one window, each window with the id after it; the last one is filled up from the begin."""
    return ids[(np.arange(0, len(ids), WINDOW)[:, None] + np.arange(WINDOW + 1)) % len(ids)]


def _lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """All windows of the texts for one training step after another, in a mixed order."""
    rng = np.random.default_rng(7)
    for batch in batches:
        ids = batch.column("ids").flatten().to_numpy(zero_copy_only=False)
        if len(ids):
            windows = _windows(ids)
            order = rng.permutation(len(windows))
            yield from (windows[order[i : i + BATCH]].astype(np.int64) for i in range(0, len(order), BATCH))


def _trained(learnt: DataFrame, model: AttentionModel, pairs: Table, after: np.ndarray) -> tuple[AttentionModel, np.ndarray]:
    """The model trained on all texts, and its share of the probability after each id, beside the counts of ``pairs``."""
    width, names = len(after), [f"v{i}" for i in range(SIZE + 1)]
    shared = learnt.sparkSession.sparkContext.broadcast((model, pairs, after))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, pairs, after = shared.value
        start = first.rows()
        own = first.moved(np.zeros_like(start))
        met, trust = np.zeros(width), np.zeros(width)
        steps = own.fit(_lessons(batches), 0.003)
        while some := list(islice(steps, GROUP // BATCH)):
            windows, chance = (np.concatenate(c) for c in zip(*some))
            # Nothing is asked of what follows the end of a text.
            inside = windows[:, :-1] != width - 1
            before, item = windows[:, :-1][inside], windows[:, 1:][inside]
            # These texts were counted, so each pair is left out of its own count.
            follows = np.maximum(pairs.get(before * width + item) - 1, 0) / np.maximum(after[before] - 1, 1)
            n = np.bincount(windows[:, :-1].ravel(), minlength=width)
            trust += n * _trust(before, chance[inside], follows, width)
            met += n
        weight = np.full(len(start), met.sum())
        weight[:width] = met
        have = np.flatnonzero(weight)
        values = (own.rows() - start)[have] * weight[have, None]
        columns = [*values.T, np.append(trust, np.zeros(len(start) - width))[have]]
        yield pa.record_batch([have, weight[have], *(c.astype(np.float32) for c in columns)], names=["row", "n", *names])

    schema = ", ".join(["row long, n double", *(f"{c} float" for c in names)])
    tasks = int(after.sum() // TRAINED) + 1
    sums = learnt.select("ids").coalesce(tasks).mapInArrow(run, schema).groupBy("row")
    with small_batches(learnt.sparkSession):
        found = sums.agg(*((F.sum(c) / F.sum("n")).alias(c) for c in names)).toArrow()
    means = np.full((len(model.rows()), SIZE + 1), np.nan)
    means[found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in names], axis=1)
    trust = means[:width, SIZE]
    met = np.isfinite(trust)
    return model.moved(np.nan_to_num(means[:, :SIZE])), np.where(met, trust, trust[met].mean() if met.any() else 0.5)


_OTHERS = "array<struct<before: bigint, item: bigint, own: double, scale: double>>"


def scored(docs: DataFrame, training: Column, tokenizer_path: str | None = None, sample: int = 800, max_ids: int = 2_000) -> DataFrame:
    """The log10 probability of every text by the model (``score``) and by a word unigram (``base_score``).

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score``, ``score``. Rows where ``training`` is true are learnt from: all of them for the counts of words,
    subword ids and pairs of ids. The attention weights start from excerpts (at most ``max_ids``) of ``sample`` texts, in the
    order of a hash of their id, and are then trained on all texts. Null texts count as empty: only their end is scored. Repeated rows are scored each.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    width = encoder(path).tokenizer.get_vocab_size() + 2
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("learnt"))
    coded = stored(
        texts.mapInArrow(_coded(path), "row long, doc_id long, learnt boolean, words array<bigint>, ids array<int>"), "text-ids"
    )
    learnt = coded.where("learnt")
    counts = stored(
        learnt.select("words", "ids")
        .mapInArrow(_counts(width), "before long, item long, n long")
        .groupBy("before", "item")
        .agg(F.sum("n").alias("n")),
        "text-counts",
    )
    is_word = F.col("before") == WORD
    total, distinct = counts.where(is_word).select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = np.log10(total + 0.1 * (distinct + 1))

    def frequent(kind: Column) -> pa.Table:
        return counts.where(kind).orderBy(F.desc("n"), "before", "item").limit(FREQUENT).toArrow()

    top = frequent(is_word)
    words = Table.of(top["item"].to_numpy(), top["n"].to_numpy())
    top = frequent(~is_word)
    pairs = Table.of(top["before"].to_numpy() * width + top["item"].to_numpy(), top["n"].to_numpy())
    after = np.maximum(_by_id(counts, "before", width), 1)

    model = AttentionModel.start(_by_id(counts, "item", width)[:-2])
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.size("ids") - max_ids, F.lit(0)) + 1).cast("int") + 1
    some = learnt.orderBy(F.xxhash64("doc_id"), "row").limit(sample).select(F.slice("ids", start, max_ids).alias("ids")).toArrow()
    model.train(some["ids"].combine_chunks().flatten().to_numpy().astype(np.int64))

    model, trust = _trained(learnt, model, pairs, after)
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs, after, model, trust))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, after, model, trust = shared.value
        for batch, keys, size, ids, sizes in _parts(batches, 1 << 18):
            n = words.get(keys)
            base = np.where(n >= 0, np.log10(np.maximum(n, 0) + 0.1), 0) - floor

            before, item = _pairs(ids, sizes)
            own, scale = trust[before] * 10.0 ** model.score(ids, sizes), (1 - trust[before]) / after[before]
            m = pairs.get(before * width + item)
            chance = np.where(m >= 0, np.log10(own + scale * np.maximum(m, 0) + 1e-300), 0)

            rows = np.arange(len(size))
            owners = np.repeat(rows, size), np.repeat(rows, sizes - 1)
            rest = n < 0, m < 0
            owner = np.r_[owners[0][rest[0]], owners[1][rest[1]]]
            order = np.argsort(owner, kind="stable")
            parts = (
                np.r_[np.full(rest[0].sum(), WORD), before[rest[1]]],
                np.r_[keys[rest[0]], item[rest[1]]],
                np.r_[np.full(rest[0].sum(), 0.1), own[rest[1]]],
                np.r_[np.ones(rest[0].sum()), scale[rest[1]]],
            )
            others = pa.StructArray.from_arrays([pa.array(p[order]) for p in parts], names=["before", "item", "own", "scale"])
            stops = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(size)))].astype(np.int32)
            columns = {
                "row": batch.column("row"),
                "doc_id": batch.column("doc_id"),
                "n_tokens": size,
                "seen": np.bincount(owners[0], n > 0, len(size)).astype(np.int64),
                "base": np.bincount(owners[0], base, len(size)),
                "chance": np.bincount(owners[1], chance, len(size)),
                "others": pa.ListArray.from_arrays(pa.array(stops), others),
            }
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], names=list(columns))

    schema = f"row long, doc_id long, n_tokens long, seen long, base double, chance double, others {_OTHERS}"
    scores = stored(coded.drop("learnt").mapInArrow(score, schema), "text-scores")
    n = F.coalesce("n", F.lit(0))
    value = F.log10(F.col("own") + F.col("scale") * n + 1e-300)
    others = (
        scores.select("row", F.inline("others"))
        .join(counts, ["before", "item"], "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(is_word, value).otherwise(0.0)).alias("more_base"),
            F.sum(F.when(is_word, 0.0).otherwise(value)).alias("more_chance"),
            F.count(F.when(is_word & (n > 0), 1)).alias("also"),
        )
    )
    added = lambda column, more: F.col(column) + F.coalesce(more, F.lit(0))
    return scores.drop("others").join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        added("seen", "also").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        added("base", "more_base").alias("base_score"),
        added("chance", "more_chance").alias("score"),
    )
