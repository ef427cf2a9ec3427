import random

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm.toxicity import fit, scored, train, without_toxic, word_rows
from tests.llm.samples import documents, sentence, texts

# Invented stand-ins for insults: whole words, and a stem that others are built on.
INSULTS = ["gromp", "flarnik"]
STEM = "zubbel"


def sample(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = sentence(rng, rng.randint(20, 200)).split(" ") + ["the", "of", "and"]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice([*INSULTS, STEM + sentence(rng, 1)]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_accuracy():
    known, new = sample(1, 500), sample(2, 200)
    model = train([t for _, t, _ in known], np.array([y for *_, y in known]))
    found = model.scores(pa.array([t for _, t, _ in new])) >= 0.5
    toxic = np.array([y == 1 for *_, y in new])
    assert (found & toxic).sum() >= 0.9 * toxic.sum()
    assert (found & ~toxic).sum() <= 0.03 * (~toxic).sum()


def test_documents_are_scored_and_dropped(spark):
    rows = sample(3, 300)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(0, 1), (10**6, 1), (5, None)], "doc_id long, toxic int")
    model = fit(docs, labels)
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    toxic = {i for i, _, y in rows if y}
    assert len(ids & toxic) <= 0.1 * len(toxic) and len(ids - toxic) >= 0.97 * (len(rows) - len(toxic))
    odd = scored(documents(spark), model).collect()
    assert len(odd) == len(texts()) and all(0 <= r.score <= 1 for r in odd)
    assert scored(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_one_kind_of_label(spark, labels):
    docs = documents(spark, [None, "a b", "c"])
    model = fit(docs, spark.createDataFrame([(7 * i, y) for i, y in labels], "doc_id long, toxic int"))
    assert {r.score >= 0.5 for r in scored(docs, model).collect()} == {bool(labels) and labels[0][1] == 1}


def test_words_end_with_their_text():
    rows, counts = word_rows(pa.array(["ab", "cd. Ab", "", "..", "é"]))
    assert counts.tolist() == [1, 2, 0, 0, 1]
    assert rows[0][0] == rows[0][2] != rows[0][1]


def test_long_texts_are_learnt_from_too(spark):
    # Made-up texts, all of them long; only the toxic ones hold the stand-in for an insult.
    rng = random.Random(4)
    rows = [(i, sentence(rng, 2500) + (" gromp" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    assert min(len(t) for _, t, _ in rows) > 10_000
    model = fit(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int"))
    assert (model.scores(pa.array(["so gromp it is", "so it is"])) >= 0.5).tolist() == [True, False]
