import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedloom.llm import attention
from feedloom.llm.attention import WINDOW, AttentionModel, Table, _windows, marked, scored
from feedloom.llm.encoding import encoder
from tests.llm.samples import documents, texts


def test_base_equals_word_counts(spark, monkeypatch):
    monkeypatch.setattr("feedloom.llm.attention.FREQUENT", 20)
    rows = texts()
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in rows]
    seen = Counter(w for i, some in enumerate(words) if i % 3 for w in some)
    total, distinct = sum(seen.values()), len(seen)
    got = {r.doc_id: r for r in scored(documents(spark, rows), F.col("doc_id") % 21 != 0).collect()}
    for i, some in enumerate(words):
        r = got[7 * i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(some), sum(seen[w] > 0 for w in some), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in some), rel_tol=1e-9)
        assert r.score < 0
    assert scored(documents(spark).limit(0), F.lit(True)).count() == 0


def test_counts_are_found_without_searching_for_every_key(monkeypatch):
    rng = np.random.default_rng(4)
    for size in (0, 1, 5000):
        keys = np.unique(rng.integers(-(2**62), 2**62, size))
        table = Table.of(rng.permutation(keys), np.arange(1, len(keys) + 1))
        counts = dict(zip(table.keys.tolist(), table.counts.tolist()))
        asked = np.r_[rng.permutation(keys), keys + 1, 0]
        searched, search = [], np.searchsorted
        with monkeypatch.context() as patch:
            patch.setattr(np, "searchsorted", lambda a, v: (searched.append(len(v)), search(a, v))[1])
            got = table.get(asked)
        assert got.tolist() == [counts.get(k, -1) for k in asked.tolist()]
        assert sum(searched) <= len(asked) // 4


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    model = AttentionModel.start(rng.integers(1, 50, 300).astype(float))
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    ids, targets = rng.integers(0, 300, (2, 3, 32))

    def loss():
        logits = model.forward(ids)[0]
        return (np.log(np.exp(logits).sum(axis=-1)) - np.take_along_axis(logits, model.classes[targets][..., None], 2)[..., 0]).mean()

    for name, gradient in model.gradients(ids, targets).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-3
        high = loss()
        model.weights[name][at] -= 2e-3
        low = loss()
        model.weights[name][at] += 1e-3
        assert math.isclose((high - low) / 2e-3, gradient[at], rel_tol=0.05, abs_tol=1e-5), name


def test_training_learns_an_order_and_scores_each_id_once():
    ids = np.tile(np.arange(50), 60)
    model = AttentionModel.start(np.bincount(ids, minlength=60).astype(float))
    one, two = marked(ids[:70], np.array([70]), 60), marked(np.r_[ids[:70], ids[:70]], np.array([70, 0, 70]), 60)
    before, whole = model.score(*one), model.score(*two)
    assert len(before) == 71 and len(whole) == 143 and (whole < 0).all()
    assert np.allclose(whole[:71], before, rtol=1e-4) and np.allclose(whole[72:], before, rtol=1e-4)
    model.train(marked(ids, np.array([len(ids)]), 60)[0], steps=200)
    assert model.score(*one).sum() > 0.3 * before.sum()


def test_model_beats_word_counts_on_unseen_texts_and_scores_repeated_rows_each(spark):
    # Made-up texts: words of three syllables, which differ by the text's kind.
    rng = np.random.default_rng(3)
    kinds = [["ba", "do", "ki", "lu"], ["sen", "tor", "min", "gal"]]
    rows = [" ".join("".join(rng.choice(kinds[i % 2], 3)) for _ in range(120)) for i in range(90)]
    docs = documents(spark, rows)
    got = scored(docs.unionAll(docs), F.col("doc_id") % 9 != 0).collect()
    assert len(got) == 180 and len({tuple(r) for r in got}) == 90
    unseen = [r for r in got if r.doc_id % 9 == 0]
    assert unseen and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_windows_are_drawn_from_long_texts_and_grow_with_them():
    for length, texts in ((20_000, 4), (20_000, 40), (5, 1000), (2, 1)):
        ids = np.arange(length * texts)
        windows = _windows(ids)
        assert windows.shape == (-(-len(ids) // WINDOW), WINDOW + 1)
        assert (windows[:, :-1].ravel()[: len(ids)] == ids).all() and (windows[:, 1:] == (windows[:, :-1] + 1) % len(ids)).all()


def test_every_id_of_all_texts_trains(spark, monkeypatch):
    # Made-up texts: a pair of words that only one of them holds, far from its begin.
    monkeypatch.setattr(AttentionModel, "train", lambda self, ids: None)
    rows = [" ".join(["one", "two", "three"] * 400) for _ in range(30)]
    rows[7] += " zebra giraffe" * 40
    docs = documents(spark, [*rows, "zebra giraffe zebra giraffe", "giraffe giraffe zebra zebra"])
    learnt = []
    trained = attention._trained

    def watched(texts, model, *counts):
        found = trained(texts, model, *counts)
        learnt.append((model, found[0]))
        return found

    monkeypatch.setattr(attention, "_trained", watched)
    assert scored(docs, F.col("doc_id") < 7 * 30).count() == 32
    before, after = (m.weights["embed"] for m in learnt[0])
    coder = encoder(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    met = np.unique(coder.encode(pa.array(rows))[0])
    assert (before[met] != after[met]).any(axis=1).all()


def test_long_texts_train_the_weights(spark, monkeypatch):
    # Made-up texts, all longer than an excerpt.
    seen = []
    train = AttentionModel.train
    monkeypatch.setattr(AttentionModel, "train", lambda self, ids: (seen.append(len(ids)), train(self, ids, 20)))
    rows = [" ".join(f"w{i * j % 97}" for j in range(3000)) for i in range(1, 4)]
    assert all(r.score < 0 for r in scored(documents(spark, rows), F.lit(True)).collect())
    assert seen == [6000]
