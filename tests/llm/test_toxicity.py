"""Restoring disguised words against a search of all readings, and held-out accuracy."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from filingscan.llm import toxicity

# Invented words: the first few mark a made-up document as toxic.
BAD = ["grobnik", "sluzzard", "vempith"]
FINE = ["the", "of", "lantern", "meadow", "harvest", "winter", "carries", "softly", "river", "stone", "under", "morning"]


def score_of(letters, model):
    a = b = 0
    total = 0.0
    for c in [*letters, 0]:
        total += float(model[a, b, c])
        a, b = b, c
    return total


def test_reading_is_the_most_likely_of_all():
    chance = np.random.default_rng(3)
    model = np.log(chance.dirichlet(np.ones(27) * 0.2, size=(27, 27)) + 1e-6)
    for word in ["a1b", "5$a", "heeey", "x y z w", "1337", "b00k", "a.b-c d"]:
        readings = [
            (sum(s for s, _ in way) + score_of([c for _, letters in way for c in letters], model))
            for way in product(*toxicity._lattice(word))
        ]
        found = [ord(c) - 96 if c != " " else 0 for c in toxicity.restore(word, model)]
        ways = [
            sum(s for s, _ in way) for way in product(*toxicity._lattice(word)) if [c for _, l in way for c in l] == found
        ]
        assert np.isclose(max(ways) + score_of(found, model), max(readings)), word


def test_every_disguise_is_restored(spark):
    plain = "the idiot had a bad day and an ass told it so in the morning by the river "
    model = toxicity.character_model(spark.createDataFrame([(1, plain * 50)], "doc_id long, text string"))
    disguised = {
        "idiot": ["1d10t", "idi07", "idio7", "IDIOT", "i d i o t", "i d 1 0 t", "i-d-i-o-t", "i.d.1.0.7", "idiooooot", "i" * 300 + "diot", "1" * 90 + "di0t"],
        "ass": ["a$$", "@ss", "a s s"], "bad": ["b a d", "b4d", "baaaad"],
    }
    for word, forms in disguised.items():
        for form in forms:
            text = toxicity.restored_text(f"the {form} day", toxicity.reader(model))
            assert word in text.split(), (form, text)
    for untouched in ("the 1 2 3 4 day", "a plain text, of (no) disguise.", "in 1999 - 2001"):
        assert toxicity.restored_text(untouched, toxicity.reader(model)) == untouched


def test_very_long_words_take_time_in_proportion():
    model = np.zeros((27, 27, 27), np.float32)
    for word in ("a" * 3_000_000, "ab" * 1_000_000, "a " * 100_000 + "bc", "1" * 1_000_000 + "a", "a1b" * 20_000):
        toxicity.restored_text(word, toxicity.reader(model))


def made_documents(n):
    """Made-up documents; every third one holds a bad word, half of those in disguise."""
    chance, rows, labels = random.Random(8), [], []
    for i in range(n):
        words = [chance.choice(FINE) for _ in range(chance.randrange(10, 60))]
        if toxic := i % 3 == 0:
            bad = chance.choice(BAD)
            if i % 2:
                bad = chance.choice([" ".join(bad), bad.replace("i", "1").replace("o", "0").replace("e", "3"), bad.replace(bad[3], bad[3] * 4)])
            words.insert(chance.randrange(len(words)), bad)
        rows.append((i, " ".join(words), "clash", "clash"))
        labels.append((i, int(toxic)))
    return rows, labels


SCHEMA = "doc_id long, text string, score string, toxic string"


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = made_documents(1500)
    odd = [(None, "the river", None, None), (9000, None, None, None), (9001, "", None, None), (9002, "the " * 50_000, None, None), rows[0]]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4)
    known = spark.createDataFrame([*labels, (None, 1), (9001, None)], "doc_id long, toxic int")
    fold = F.col("doc_id") % 5
    model = toxicity.fit_toxicity(docs, known, fold.isin(0, 1), fold == 2)
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in got)
    truth = dict(labels)
    right = [(r.score >= 0.7) == truth[r.doc_id] for r in got if r.doc_id in truth and r.doc_id % 5 > 2]
    assert sum(right) / len(right) > 0.97
    assert all(r.score < 0.5 for r in got if r.doc_id not in truth)


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame(made_documents(5)[0], SCHEMA)
    model = toxicity.fit_toxicity(docs, labels, F.lit(True), F.lit(True))
    assert all(r.score < 1e-9 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels, F.lit(True), F.lit(True))).collect() == []
