"""Held-out accuracy of the classifiers, and the string kernel against its definition."""

import itertools
import os

import numpy as np
import pytest

from txnguard.llm import quality, toxicity
from txnguard.llm.staging import read_table


def test_kernel_counts_shared_subsequences():
    def subsequences(piece):
        for start in range(toxicity.STARTS):
            for i, j, k in itertools.combinations(range(1, toxicity.REACH + 1), 3):
                yield tuple(piece[[start, start + i, start + j, start + k]]), 0.6 ** (k + 1)

    def brute(a, b):
        return sum(x * y for u, x in subsequences(a) for v, y in subsequences(b) if u == v and u[2:] != (0, 0))

    pieces = np.array([toxicity.letters(t)[:toxicity.PIECE] for t in ["you idiot there, go", "idxiot", "", "aaaaaaaaaaaaaaaaaaaaa"]])
    assert np.allclose(toxicity.piece_kernel(pieces, pieces), [[brute(a, b) for b in pieces] for a in pieces], rtol=1e-4)


def test_margins_are_the_machines_kernel_sums_in_any_block(monkeypatch):
    rng = np.random.default_rng(1)
    marks = rng.integers(0, 27, (5, toxicity.PIECE)).astype(np.int8)
    toxic, clean = marks[:2], marks[2:]
    model = toxicity._fit_pieces(toxic, clean, marks)
    texts = ["".join(map(chr, rng.choice([32, *range(97, 123)], n))) for n in (3, 40, 900)] + ["", None]
    whole = model.margins(texts)
    assert [model.margins([t])[0] for t in texts] == pytest.approx(list(whole), abs=1e-4)
    monkeypatch.setattr(toxicity, "BLOCK", 50)
    assert np.allclose(model.margins(texts), whole, atol=1e-4)


def test_words_spelled_apart_or_with_signs_read_as_words():
    plain = toxicity.letters("you idiot")
    for text in ["You i d i o t", "you, i.d.i.o.t!", "  you \n\n ïdi0ot "]:
        assert toxicity.letters(text).tolist() == plain.tolist()
    assert not toxicity.letters(None).any() and not toxicity.letters("?! 12").any()


def test_abuse_made_of_ordinary_words_is_learned():
    # Made-up sentences: every word of the abusive phrase is as common in clean documents, only apart from the others.
    words = "nobody wants you here today while some people read long books near green rivers and cold lakes".split()
    rng = np.random.default_rng(3)

    def sentence():
        return " ".join(rng.choice(words, 12))

    def abusive():
        return " ".join([*rng.choice(words, 5), "nobody wants you here", *rng.choice(words, 5)])

    model = toxicity.fit_sentences([[sentence(), abusive()] for _ in range(60)], [[sentence() for _ in range(4)] for _ in range(120)])
    scores = model.probability(model.margins([abusive() for _ in range(50)] + [sentence() for _ in range(50)]))
    assert np.mean(scores[:50] >= 0.3) > 0.9 and np.mean(scores[50:] >= 0.3) < 0.1


def test_toxicity_on_held_out_documents(spark):
    # The smaller tables have too few toxic documents to learn the insults of every language.
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = toxicity.toxicity_report(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").where("held_out").collect()
    toxic, clean = ([r for r in rows if r.toxic == kind] for kind in (1, 0))
    assert np.mean([a.score > b.score for a in toxic for b in clean]) > 0.9
    assert np.mean([r.predicted for r in toxic]) > 0.8 and np.mean([r.predicted for r in clean]) < 0.08


def test_toxicity_of_null_empty_and_long_texts(spark, documents):
    # Made-up texts with a made-up insult.
    docs = documents(["What a fine day it is.", "You zorgle, go away now."] * 10 + [None, "", "fine " * 60_000 + "You zorgle, go away now."])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity_score(model, "text")).collect()]
    assert scores[-3] == scores[-2] < 0.3 and scores[-1] > 0.5 > scores[0]
    assert docs.limit(0).select(toxicity.toxicity_score(model, "text")).count() == 0


def test_quality_on_held_out_documents(spark, sf01):
    rows = quality.quality_report(spark, sf01).join(read_table(spark, sf01, "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.95
    assert np.mean([r.predicted for r in rows if r.quality == 0]) < 0.4


def test_quality_measures_are_scaled_by_all_documents(spark, documents):
    texts = ["word " * n + "End." for n in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    model = quality.fit_quality(documents(texts), labels, sample=5)
    measures = np.array([quality.describe(t) for t in texts])
    assert np.allclose(model.center, measures.mean(0)) and np.allclose(model.scale, measures.std(0), atol=1e-5)


def test_without_labels_nothing_is_rejected(spark, documents):
    docs = documents([None, "", "some text"])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.drop_low_quality(docs, labels).count() == 3
    assert toxicity.fit_toxicity(docs, labels) is None
