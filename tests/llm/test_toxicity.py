"""Toxicity: accuracy on held-out labels, located sentences, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from ticksmith.llm import toxicity
from tests.conftest import sf_dir


def test_held_out_accuracy(spark):
    documents, labels = (spark.read.parquet(f"{sf_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.digest(documents, labels).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    right = sum(r.predicted == r.toxic for r in found) / len(found)
    recall = sum(r.predicted for r in found if r.toxic) / sum(r.toxic for r in found)
    false = sum(r.predicted for r in found if not r.toxic) / sum(not r.toxic for r in found)
    print(right, recall, false)
    assert right > 0.97 and recall > 0.9 and false < 0.01
    assert all(0 <= r.score <= 1 for r in found)


def made_up(spark):
    """Documents made up for the test: every third holds one insulting sentence."""
    rows = []
    for i in range(240):
        clean = f"Word{i % 7} of the day is tea{i % 5}. We walk to the sea{i % 4}."
        rows.append((i, clean + (" You are a grumblefoot!" if i % 3 == 0 else " You are a friend!") + " Good night."))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    return documents, labels


def test_offending_sentence_is_located(spark):
    documents, labels = made_up(spark)
    model = toxicity.train(documents, labels.where("doc_id < 200"))
    for row in toxicity.score(documents.where("doc_id >= 200"), model).collect():
        spots = [row.text[s.start:s.end] for s in row.sentences]
        assert spots == (["You are a grumblefoot"] if row.doc_id % 3 == 0 else [])


def test_odd_rows(spark):
    documents, labels = made_up(spark)
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, " .!?\n", 3), (2, "grumblefoot " * 5000, 4)], "doc_id long, text string, score_1 int")
    model = toxicity.train(documents, labels)
    found = toxicity.score(odd, model).orderBy("score_1").collect()
    assert [r.score for r in found[:3]] == [0, 0, 0] and found[3].score > 0.9
    blank = toxicity.digest(documents, labels.where("toxic = 5"))
    assert {(r.predicted, round(r.score, 6)) for r in blank.collect()} == {(0, 0.0)}
    assert toxicity.digest(documents.limit(0), labels).count() == 0
    clashing = documents.selectExpr("doc_id", "text", "1 as toxic", "2 as label")
    assert toxicity.digest(clashing, labels).count() == 240


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_small_tables(spark, folder):
    documents, labels = (spark.read.parquet(f"{sf_dir(folder)}/{t}.parquet") for t in ("documents", "labels"))
    assert toxicity.digest(documents, labels).count() == documents.count()


def test_loss_and_gradient_equal_a_plain_version():
    """Three made-up documents with hits as (document, sentence, feature); the last sentences have none."""
    hits = [(0, 0, 1), (0, 0, 2), (0, 2, 1), (1, 1, 0), (1, 1, 0), (2, 0, 2)]
    label, total, importance = np.array([1, 0, 1]), np.array([3, 2, 4]), np.array([0.5, 0.2, 0.3])
    values, bias = np.array([0.4, 1.3, 0.2]), -1.5
    sentences = sorted({hit[:2] for hit in hits})
    owner = np.array([d for d, _ in sentences])
    document, _, feature = np.array(hits).T
    sentence = np.array([sentences.index(hit[:2]) for hit in hits])
    plain = total - np.bincount(owner)

    def cost(weights):
        result = 0.0
        for doc in range(3):
            evidence = [sum(weights[f] for d, s, f in hits if (d, s) == (doc, number)) for number in range(total[doc])]
            clean = 1.0
            for number, own in enumerate(evidence):
                context = toxicity.CONTEXT * (sum(evidence) - own) if (doc, number) in sentences else 0
                clean *= 1 - 1 / (1 + np.exp(-(weights[3] + own + context)))
            result -= importance[doc] * np.log(1 - clean if label[doc] else clean)
        return result

    found, gradient = toxicity.loss(values, bias, label, plain, owner, document, sentence, feature, importance)
    at = np.append(values, bias)
    assert found == pytest.approx(cost(at))
    steps = 1e-6 * np.eye(4)
    assert gradient == pytest.approx([(cost(at + step) - cost(at - step)) / 2e-6 for step in steps], abs=1e-6)
