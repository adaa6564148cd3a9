"""Document quality: the chain against all labellings, accuracy on unseen documents, odd texts."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import quality
from fleetlife.llm.queries import document_quality
from fleetlife.sources.tables import load


def test_marginals_of_every_labelling():
    draw = np.random.default_rng(3)
    count, chain = np.array([1, 5, 3, 5]), draw.normal(size=(2, 2))
    good = draw.normal(size=count.sum()) * 3
    likely, pairs = quality.marginals(good, chain, count)
    for start, n in zip(np.cumsum(count) - count, count):
        weights = {labels: np.exp(sum(good[start + i] * l for i, l in enumerate(labels)) + sum(chain[a, b] for a, b in zip(labels, labels[1:])))
                   for labels in product((0, 1), repeat=int(n))}
        total = sum(weights.values())
        for i in range(n):
            assert likely[start + i, 1] == pytest.approx(sum(w for l, w in weights.items() if l[i]) / total)
            if i + 1 < n:
                assert pairs[start + i, 1, 0] == pytest.approx(sum(w for l, w in weights.items() if l[i : i + 2] == (1, 0)) / total)


def test_unseen_documents(spark, sf_large):
    scored = document_quality(spark, sf_large)
    assert scored.count() == load(spark, sf_large, "documents").count()
    unseen = scored.where("held_out").join(load(spark, sf_large, "labels"), "doc_id")
    rates = {r.quality: r.right for r in unseen.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right")).collect()}
    assert rates[1] > 0.98 and rates[0] > 0.9


def test_odd_texts(spark):
    # Made-up texts; the label column holds values that mean nothing.
    texts = [("calm words\nin a line", 1), ("CALM!! CALM!!\nCALM!!", 0), (None, 1), ("", 0), ("\n\n\n", None), ("a " * 200_000 + "\nb" * 20_000, 7)]
    docs = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(texts * 3)], "doc_id long, text string, quality int").selectExpr("*", "1 as key", "2 as label", "3 as size")
    model = quality.fit(docs, docs)
    rows = quality.with_quality(docs, model).collect()
    assert len(rows) == 18 and all(0 <= r.quality_score <= 1 for r in rows)
    scores = {r.doc_id: r.quality_score for r in rows}
    assert scores[0] > scores[1] and scores[2] == scores[3] and scores[0] == pytest.approx(scores[6])
    assert quality.with_quality(docs.where("false"), model).count() == 0


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, quality int")
    assert quality.with_quality(docs, quality.fit(docs, docs)).first().quality_score == 0.5
