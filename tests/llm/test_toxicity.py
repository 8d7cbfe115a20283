"""Ordinal severity: the link's parameters, held-out accuracy, and odd rows."""

import random

import numpy as np
import pytest

from vigilqc.llm import toxicity


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(5)
    x = (rng.random((6000, 3)) < 0.4).astype(float)
    latent = x @ np.array([2.0, -1.5, 0.0]) + rng.logistic(size=6000)
    grades = np.digitize(latent, [-0.5, 1.0, 2.5])
    weights, thresholds = toxicity.fit_cumulative_link(x, grades, 4)
    assert np.allclose(weights, [2.0, -1.5, 0.0], atol=0.2)
    assert np.allclose(thresholds, [-0.5, 1.0, 2.5], atol=0.2)


@pytest.fixture(scope="module")
def graded(spark):
    # made-up texts: two invented slurs raise the severity, one more than the other
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        mild, strong = rng.random() < 0.2, rng.random() < 0.2
        words = [rng.choice("alpha beta gamma delta epsilon".split()) for _ in range(30)]
        words += ["Blarg!"] * mild + ["ZONK"] * strong
        rng.shuffle(words)
        rows.append((i, " ".join(words), 2 * strong if strong else int(mild)))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int")


def test_held_out_severity_follows_the_grade(graded):
    model = toxicity.fit_severity(graded.where("doc_id < 1000"), graded.select("doc_id", "grade"))
    assert set(model.weights) == {"blarg", "blar*", "zonk"}
    scored = graded.where("doc_id >= 1000").withColumn("severity", toxicity.expected_severity(model, graded["text"]))
    mean = {r[0]: r[1] for r in scored.groupBy("grade").avg("severity").select("grade", "avg(severity)").collect()}
    assert mean[0] < 0.2 and 0.7 < mean[1] < 1.3 and mean[2] > 1.7


def test_odd_rows_and_no_labels(spark, graded):
    model = toxicity.fit_severity(graded, graded.select("doc_id", "grade"))
    odd = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "zonk " * 90000, "z"), (2, "zonk", "z")],
                                "doc_id long, text string, grade string")
    values = [r[0] for r in odd.select(toxicity.expected_severity(model, odd["text"])).collect()]
    assert values[0] == values[1] < 0.2 and values[2] == values[3] > 1.5
    none = toxicity.fit_severity(graded, graded.select("doc_id", "grade").limit(0))
    assert none.expected("zonk") == 0


def test_stage_rejects_nine_in_ten_toxic_documents(spark, sf01):
    documents = toxicity.corpus_table(spark, sf01, "documents")
    kept = toxicity.without_toxic(spark, documents, sf01)
    assert kept.columns == documents.columns
    insults = documents.where(r"lower(text) rlike '\\b(idiot|trash|worthless|stupid|scum)\\b'").select("doc_id")
    assert kept.join(insults, "doc_id").count() <= 0.1 * insults.count()
    assert kept.count() > 0.85 * documents.count()
