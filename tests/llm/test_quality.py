"""Grades of documents the model was not trained on."""

import os

import numpy as np
import pyarrow as pa
import pytest

from basalt.llm import quality
from basalt.sources.tables import load


@pytest.fixture(scope="module")
def judged(spark):
    """A model of half the labelled documents, and the texts of the other half by grade."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, grades = load(spark, tables, "documents").select("doc_id", "text"), quality.graded(load(spark, tables, "labels"))
    model = quality.train(docs, grades.where("doc_id % 2 = 0"))
    others = docs.join(grades.where("doc_id % 2 = 1"), "doc_id").where("text is not null").orderBy("doc_id").collect()
    return model, [[r.text for r in others if r.grade == k] for k in range(3)]


def rejected(model, texts):
    return model.tails(model.score(pa.array(texts, pa.string())))[:, -1] < 0.3


def joined(texts, size=30_000):
    """Texts put together to ``size`` words or more."""
    part = np.cumsum([len(t.split()) for t in texts]) // size
    return ["\n".join(texts[i] for i in np.flatnonzero(part == k)) for k in range(part[-1])]


def bands(texts):
    words = np.array([len(t.split()) for t in texts])
    return [[t for t, n in zip(texts, words) if low <= n < high] for low, high in ((0, 500), (500, 1000), (1000, 3000), (3000, 30_000))]


def test_good_documents_of_any_length_are_selected(judged):
    model, (_, _, good) = judged
    assert all(len(texts) and rejected(model, texts).mean() <= 0.02 for texts in bands(good))
    # Length alone is no fault: selected texts make a selected text.
    selected = [t for t, no in zip(good, rejected(model, good)) if not no]
    assert rejected(model, joined(selected)).mean() <= 0.05


def test_good_documents_are_ranked(judged):
    model, (_, _, good) = judged
    assert len(set(model.tails(model.score(pa.array(good))).sum(1).round(9))) > 0.9 * len(good)


def test_faulty_documents_are_rejected(judged):
    model, (toxic, poor, _) = judged
    assert rejected(model, toxic).mean() > 0.8 and rejected(model, poor).mean() > 0.95
    assert all(rejected(model, texts).mean() > 0.75 for texts in bands(toxic) if len(texts) > 20)


def test_toxic_passages_count_in_long_texts(judged):
    model, (toxic, _, good) = judged
    found = [t for t, no in zip(toxic, rejected(model, toxic)) if no]
    around = joined([t for t, no in zip(good, rejected(model, good)) if not no])
    assert rejected(model, [f"{around[i % len(around)]}\n{t}" for i, t in enumerate(found[:60])]).mean() > 0.9


def test_few_labels_do_not_select_all(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, grades = load(spark, tables, "documents").select("doc_id", "text"), quality.graded(load(spark, tables, "labels"))
    model = quality.train(docs, grades)
    faulty = [r.text for r in docs.join(grades.where("grade < 2"), "doc_id").where("text is not null").collect()]
    assert rejected(model, faulty).mean() > 0.7
    none = quality.grade_documents(docs, quality.train(docs, grades.limit(0)))
    assert none.where("grade.selected or grade.good > 0").isEmpty()
