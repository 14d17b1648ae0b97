"""The quality classifier on held-out documents, its optimiser, and odd rows."""

import random

import numpy as np
import pytest

from reelstats.llm.quality_model import WordCodes, fit_hinge, ngrams, run_score_quality, score_quality, word_form

DOCS = "doc_id bigint, text string, lang string, quality string, `a.b` int"
LABELS = "doc_id bigint, quality int, toxic int"


def test_held_out_labels_are_predicted(spark, data_root):
    scored = run_score_quality(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").filter("quality IS NOT NULL")
    rows = scored.filter("held_out").join(labels, "doc_id").toPandas()
    assert scored.count() == 1000 and ((rows["score"] >= 0) & (rows["score"] <= 1)).all()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.97


def test_the_optimum_of_the_hinge_loss():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 3))
    good = x[:, 0] + 0.5 * rng.normal(size=60) > 0
    w, bias = fit_hinge([(np.arange(3), v) for v in x], good, 3, passes=2000, tolerance=1e-9)

    def loss(w, bias):
        return (w @ w + bias * bias) / 2 + np.maximum(0, 1 - np.where(good, 1, -1) * (x @ w + bias)).sum()

    least = loss(w, bias)
    assert all(loss(w + 0.01 * d[:3], bias + 0.01 * d[3]) >= least - 1e-9 for d in rng.normal(size=(200, 4)))


def test_long_texts_give_the_same_ngrams(monkeypatch):
    draw = random.Random(4)
    text = " ".join(draw.choice(["a", "B!", "the", "THE", "x|", "--"]) for _ in range(500))
    whole = ngrams(text, WordCodes())
    monkeypatch.setattr("reelstats.llm.quality_model.PIECE", 7)
    assert np.array_equal(ngrams(text, WordCodes()), whole)
    assert [word_form(w) for w in ("Word.", "WORD!!", "12", "***", "(é)")] == ["a.", "A!!", "9", "***", "(a)"]


def test_odd_rows_and_missing_classes(spark):
    # Texts made up for the test.
    texts = [(i, "calm plain words here" if i % 3 else "SPAM!! SPAM!! SPAM!!", None, "x", 1) for i in range(90)]
    docs = spark.createDataFrame(texts + [(None, None, None, None, None), (100, "", None, None, None), (100, " \n", None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(90)] + [(None, 1, 1), (100, None, 0), (1, 1, 0)], LABELS)
    got = score_quality(docs, labels).toPandas()
    assert len(got) == 93 and got["score"].between(0, 1).all()
    known = got[got["doc_id"] < 90]
    assert (known["predicted"] == (known["doc_id"] % 3 > 0)).all()
    assert set(score_quality(docs, labels.filter("quality = 1")).toPandas()["predicted"]) == {1}
    assert set(score_quality(docs, labels.filter("quality = 0")).toPandas()["predicted"]) == {0}
    assert set(score_quality(docs, labels.limit(0)).toPandas()["score"]) == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("text", [None, "", "  "])
def test_no_ngrams(text):
    assert len(ngrams(text, WordCodes())) == 0
