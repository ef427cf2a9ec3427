"""Toxicity of texts by a small convolutional classifier, trained in numpy.

Every word has an embedding with one part for the whole word and one for each of
its first 4 to 7 bytes, all looked up by hash, so that unseen compounds of a known word count too.
Filters of several widths sum the embeddings of neighbouring words, weigh the
parts, and keep their largest response in the text (max pooling); a logistic layer
turns the responses into a score. The language is told from the text's own function
words, and the threshold of each language is set where the training texts part best.

All labelled texts are learnt from, whatever their number and length: embeddings come from counts over all of them, every
training step adds up the slopes of all of them, and so do the thresholds. Only sums of fixed size reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import RollingHash, bitmap, stored, text_batches, with_keys_in

#: Bits of a hashed embedding's row number.
ROWS = 22
PREFIXES = (4, 5, 6, 7)
WIDTHS = (1, 4, 16, 64, 256)
FILTERS = 2
#: Thresholds are set to one part in ``LEVELS``, up to ``REACH`` on either side of zero.
LEVELS, REACH = 512, 32
#: Function words that tell a text's language; a text with none of them has a language of its own.
LANGUAGES = {
    "en": "the of and to is that it was for on with as".split(),
    "de": "der die und den das von zu mit sich auf für nicht".split(),
    "fr": "le et les des du une pour est qui dans sur au".split(),
    "es": "el los las y del se por con su para una no".split(),
}

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_rolling = RollingHash()


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (parts, words) of all words' embeddings, and the number of words of each text.

    Words are runs of letters, digits and bytes beyond ASCII, with A-Z lower-cased.
    """
    stops = np.cumsum(np.array([len(t.as_buffer()) for t in texts], np.int64)) if len(texts) else np.zeros(0, np.int64)
    data = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    letter = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[stops] = edge[0] = True
    before, after = np.r_[False, letter], np.r_[letter, False]
    begin = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    prefix = _rolling.prefix(_LOWER[data])
    parts = [_rolling.between(prefix, begin, end)]
    parts += [_rolling.between(prefix, begin, np.minimum(begin + n, end)) for n in PREFIXES]
    rows = np.stack(parts) >> np.uint64(64 - ROWS)
    return rows.astype(np.int32), np.diff(np.r_[0, np.searchsorted(begin, stops)])


def _language_rows() -> np.ndarray:
    table = np.zeros(1 << ROWS, np.uint8)
    for k, words in enumerate(LANGUAGES.values(), 1):
        table[word_rows(pa.array([" ".join(words)]))[0][0]] = k
    return table


def _languages(table: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The language whose function words are most frequent in each text; 0 without any."""
    owner = np.repeat(np.arange(len(counts)), counts)
    hits = np.bincount(owner * 8 + table[rows[0]], minlength=8 * len(counts)).reshape(-1, 8)[:, 1:]
    return np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, 0)


@dataclass
class Known:
    """The words of some texts that have an embedding: their vectors, places and texts."""

    vectors: np.ndarray
    at: np.ndarray
    text: np.ndarray
    texts: int

    def windows(self, width: int) -> np.ndarray:
        """The sum of the vectors in the ``width`` words from each known word on, within its text."""
        sums = np.concatenate([np.zeros((1, self.vectors.shape[1])), np.cumsum(self.vectors, axis=0, dtype=np.float64)])
        stop = np.searchsorted(self.at, self.at + width)
        stop = np.minimum(stop, np.searchsorted(self.text, self.text, side="right"))
        return sums[stop] - sums[:-1]

    def pooled(self, filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each text, and the window sum behind it.

        ``filters`` (widths, filters, parts). A window without a known word gives 0, so none of
        them is looked at; texts without known words have 0 throughout.
        """
        best = np.zeros((self.texts, *filters.shape[:2]))
        behind = np.zeros((self.texts, *filters.shape))
        has, first, sizes = np.unique(self.text, return_index=True, return_counts=True)
        if len(has):
            for w, width in enumerate(WIDTHS):
                window = self.windows(width)
                for f, response in enumerate((window @ filters[w].T).T):
                    top = np.maximum.reduceat(response, first)
                    hit = np.flatnonzero(response == np.repeat(top, sizes))
                    best[has, w, f], behind[has, w, f] = top, window[hit[np.searchsorted(hit, first)]]
        return best, behind


@dataclass
class ToxicityModel:
    """A trained classifier. Only pronounced embeddings are stored; all others are zero."""

    rows: list[np.ndarray]
    values: list[np.ndarray]
    filters: np.ndarray
    output: np.ndarray
    bias: float
    thresholds: np.ndarray
    _tables: tuple | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_tables": None}

    def known(self, rows: np.ndarray, counts: np.ndarray) -> Known:
        if self._tables is None:
            tables = np.zeros((len(self.rows), 1 << ROWS), np.uint8)
            for table, at, value in zip(tables, self.rows, self.values):
                table[at] = value
            self._tables = tables, _language_rows()
        values = np.stack([t[r] for t, r in zip(self._tables[0], rows)])
        at = np.flatnonzero(values.any(axis=0))
        text = np.searchsorted(np.cumsum(counts), at, side="right")
        return Known(values[:, at].T / 32, at, text, len(counts))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of every text, from 0 to 1."""
        rows, counts = word_rows(texts)
        best, _ = self.known(rows, counts).pooled(self.filters)
        _, logit = _logits(best, self.output, self.bias)
        return _sigmoid(logit - self.thresholds[_languages(self._tables[1], rows, counts)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logits(best: np.ndarray, output: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """The filters' damped responses in each text, and what the logistic layer makes of them."""
    pooled = np.log1p(np.maximum(best, 0)).reshape(len(best), -1)
    return pooled, pooled @ output + bias


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each word or prefix; ``word`` is its part and its row number."""
    for batch in text_batches(batches):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        rows, counts = word_rows(batch.column("text"))
        owner = np.repeat(np.arange(len(counts)), counts)
        for k, part in enumerate(rows):
            seen = np.unique(part.astype(np.int64) * len(counts) + owner)
            word, text = np.divmod(seen, len(counts))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            texts = np.diff(np.r_[first, len(word)])
            bad = np.diff(np.r_[0, np.cumsum(toxic[text])][np.r_[first, len(word)]])
            yield pa.record_batch([word[first] + (k << ROWS), bad, texts - bad], names=["word", "toxic", "clean"])


def _embedded(words: pa.Table, clean: int, toxic: int) -> ToxicityModel:
    """An untrained model. An embedding is how much likelier its word is in a toxic text, where that is pronounced."""
    word, bad, good = (words[c].to_numpy() for c in ("word", "toxic", "clean"))
    value = np.clip(32 * (np.log((bad + 3) / (good * _odds(clean, toxic) + 3)) - 0.7), 0, 255).astype(np.uint8)
    order = np.argsort(word)
    order = order[value[order] > 0]
    cuts = np.searchsorted(word[order], np.arange(1, len(PREFIXES) + 1) << ROWS)
    rows, values = np.split((word[order] & ((1 << ROWS) - 1)).astype(np.int32), cuts), np.split(value[order], cuts)
    parts = len(PREFIXES) + 1
    filters = (1 + 0.2 * np.random.default_rng(7).standard_normal((len(WIDTHS), FILTERS, parts))) / parts
    model = ToxicityModel(rows, values, filters, np.full(len(WIDTHS) * FILTERS, 0.3), -2.0, np.zeros(len(LANGUAGES) + 1))
    if not (clean and toxic):
        model.output, model.bias = np.zeros(len(model.output)), 4.0 if toxic else -4.0
    return model


def _odds(clean: int, toxic: int) -> float:
    return max(toxic, 1) / max(clean, 1)


_FOUND = "toxic boolean, language int, at array<int>, parts array<tinyint>"


def _found_words(model: ToxicityModel):
    """The words of each text that have an embedding: where they stand, and its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1 << 20):
            rows, counts = word_rows(batch.column("text"))
            known = model.known(rows, counts)
            stops = np.searchsorted(known.text, np.arange(len(counts) + 1))
            at = known.at - (np.cumsum(counts) - counts)[known.text]
            parts = np.rint(known.vectors * 32).astype(np.uint8).view(np.int8)
            lists = [
                pa.ListArray.from_arrays(pa.array((stops * n).astype(np.int32)), pa.array(flat))
                for n, flat in ((1, at.astype(np.int32)), (parts.shape[1], parts.ravel()))
            ]
            language = _languages(model._tables[1], rows, counts).astype(np.int32)
            yield pa.record_batch([batch.column("toxic"), pa.array(language), *lists], names=["toxic", "language", "at", "parts"])

    return run


def _read(batch: pa.RecordBatch) -> tuple[Known, np.ndarray, np.ndarray]:
    """The words found in a batch of texts, whether each text is toxic, and its language."""
    text = pc.list_parent_indices(batch.column("at")).to_numpy(zero_copy_only=False).astype(np.int64)
    at = batch.column("at").flatten().to_numpy(zero_copy_only=False) + (text << 32)
    parts = batch.column("parts").flatten().to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, len(PREFIXES) + 1)
    toxic, language = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("toxic", "language"))
    return Known(parts / 32, at, text, batch.num_rows), toxic, language


def _summed(found: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the values that ``of`` returns; each task sends one sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                value = of(batch.slice(start, 2000))
                total = total + value if len(total) else value
        have = np.flatnonzero(total)
        yield pa.record_batch([np.r_[have, -1], np.r_[total[have], len(total)]], names=["at", "value"])

    sums = found.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"), F.max("value").alias("most")).toArrow()
    at, value = sums["at"].to_numpy(), sums["value"].to_numpy()
    out = np.zeros(int(sums["most"].to_numpy()[at == -1].max(initial=0)))
    out[at[at >= 0]] = value[at >= 0]
    return out


def _fitted(model: ToxicityModel, clean: int, toxic: int, summed: Callable, rounds: int = 12) -> ToxicityModel:
    """Fit filters, logistic layer and thresholds; ``summed`` adds up a function's values over all texts.

    Each round takes a damped Gauss-Newton step, for which the slopes of all texts are summed. Either kind weighs half.
    """
    shape, cuts = model.filters.shape, np.cumsum([model.filters.size, model.output.size])
    start = np.r_[model.filters.ravel(), model.output, model.bias]

    def slopes(state: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
        filters, output, bias = np.split(state, cuts)

        def of(batch: pa.RecordBatch) -> np.ndarray:
            known, is_toxic, _ = _read(batch)
            best, behind = known.pooled(filters.reshape(shape))
            pooled, logit = _logits(best, output, bias)
            chance, weight = _sigmoid(logit), np.where(is_toxic, 0.5 / toxic, 0.5 / clean)
            inner = output.reshape(shape[:2]) * (best > 0) / (1 + np.maximum(best, 0))
            each = np.concatenate([(inner[..., None] * behind).reshape(len(best), -1), pooled, np.ones((len(best), 1))], axis=1)
            loss = weight @ np.logaddexp(0, np.where(is_toxic, -logit, logit))
            return np.r_[loss, (weight * (chance - is_toxic)) @ each, (each.T @ (each * (weight * chance * (1 - chance))[:, None])).ravel()]

        return of

    tie, damping, least, state, trial = 1e-3, 1e-2, np.inf, start, start
    for _ in range(rounds):
        sums = summed(slopes(trial))
        loss = sums[0] + tie / 2 * ((trial - start) ** 2).sum()
        if loss <= least:
            least, state, damping = loss, trial, damping / 4
            slope, curve = sums[1 : len(start) + 1] + tie * (state - start), sums[len(start) + 1 :].reshape(len(start), -1)
        else:
            damping *= 16
        # Rounded, so that the order in which the sums were made doesn't show.
        trial = np.round(state - np.linalg.solve(curve + (tie + damping) * np.eye(len(start)), slope), 6)
    filters, output, bias = np.split(state, cuts)
    model.filters, model.output, model.bias = filters.reshape(shape), output, float(bias[0])

    languages, levels = len(model.thresholds), 2 * REACH * LEVELS

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        known, is_toxic, language = _read(batch)
        _, logit = _logits(known.pooled(filters.reshape(shape))[0], output, bias)
        level = np.clip((logit + REACH) * LEVELS, 0, levels - 1).astype(np.int64)
        return np.bincount((is_toxic * languages + language) * levels + level, minlength=2 * languages * levels).astype(float)

    good, bad = summed(spread).reshape(2, languages, levels)
    overall = _threshold(bad.sum(axis=0), good.sum(axis=0))
    for k in range(languages):
        model.thresholds[k] = _threshold(bad[k], good[k]) if min(bad[k].sum(), good[k].sum()) >= 8 else overall
    return model


def _threshold(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the widest gap near the best F1, given how many texts of either kind have each level of logit."""
    levels = np.flatnonzero(toxic + clean)[::-1]
    hits, alarms = np.cumsum(toxic[levels]), np.cumsum(clean[levels])
    f1 = 2 * hits / (hits + alarms + toxic.sum())
    high = (levels + 0.5) / LEVELS - REACH
    gap = np.r_[high[:-1] - high[1:], 0]
    k = int(np.where(f1 >= f1.max() - 0.003, gap, -1).argmax())
    return float((high[k] + high[min(k + 1, len(high) - 1)]) / 2)


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the classifier to texts at hand, as :func:`fit` does to tables.

    With one kind of text only, every score comes out at that kind's side.
    """
    toxic = np.asarray(toxic, bool)
    rows = pa.record_batch([pa.array(texts, pa.string()), pa.array(toxic)], names=["text", "toxic"])
    kinds = int((~toxic).sum()), int(toxic.sum())
    words = pa.Table.from_batches(_word_counts(iter([rows])), pa.schema([(c, pa.int64()) for c in ("word", "toxic", "clean")]))
    words = words.group_by("word").aggregate([("toxic", "sum"), ("clean", "sum")]).rename_columns({"toxic_sum": "toxic", "clean_sum": "clean"})
    model = _embedded(words, *kinds)
    found = [*_found_words(model)(iter([rows]))]
    return _fitted(model, *kinds, lambda of: sum(map(of, found))) if all(kinds) else model


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all labelled documents. ``labels``: doc_id, toxic (0 or 1; null labels are ignored)."""
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic IN (0, 1)").distinct()
    # Most texts without a label are left out before the join, so that they aren't shuffled.
    key = F.xxhash64("doc_id").alias("key")
    texts = docs.select(F.col("doc_id").cast("long"), "text").select("*", key)
    texts = with_keys_in(texts, bitmap(known.select(key))).join(known.hint("shuffle_hash"), "doc_id")
    texts = stored(texts.select("text", (F.col("toxic") == 1).alias("toxic")), "labelled-texts")
    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    kinds = totals.get(False, 0), totals.get(True, 0)
    words = texts.mapInArrow(_word_counts, "word long, toxic long, clean long").groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean")))
    # Others have no embedding, so only pronounced words reach the driver.
    model = _embedded(words.where((F.col("toxic") + 3) / (F.col("clean") * _odds(*kinds) + 3) > 2).toArrow(), *kinds)
    if not all(kinds):
        return model
    found = stored(texts.mapInArrow(_found_words(model), _FOUND), "toxic-words")
    return _fitted(model, *kinds, lambda of: _summed(found, of))


def scored(docs: DataFrame, model: ToxicityModel, with_text: bool = False) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` (without its text) with its toxicity ``score`` from 0 to 1.

    ``with_text`` adds the column ``text``. Whole texts are scored; a null or empty one gets the score of a text without toxic words.
    """
    rest = [F.col(c) for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_batches(iter([batch]), 1 << 20):
                rows = batch.slice(done, part.num_rows)  # with null texts as they were
                done += part.num_rows
                columns = dict(zip(rows.schema.names, rows.columns)) | {"score": pa.array(model.scores(part.column("text")))}
                yield pa.record_batch({k: columns[k] for k in names})

    names = ["row", "score"] + ["text"] * with_text
    return rows.mapInArrow(run, f"row {kind}, score double" + ", text string" * with_text)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score under 0.5, with their columns as they were."""
    left = scored(docs, model, with_text=True).where("score < 0.5")
    return left.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
