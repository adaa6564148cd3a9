"""Ranked search against the score worked out for every pair."""

import math
import re
from collections import Counter

import pytest

from fleetlife.llm.search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "north wind Sea sea harbour ÉTÉ été 東京 2 night ship anchor storm coast".split()


def words(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def scored(docs, items, top):
    counted = [(i, Counter(w), len(w)) for i, t in docs if i is not None and (w := words(t))]
    n, length, held = len(counted), sum(c[2] for c in counted), Counter(w for _, c, _ in counted for w in c)
    rows = set()
    for item in {i for i, _ in items}:
        weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) for i, t in items if i == item for w in words(t)}
        ranking = sorted((-sum(v * (10**9 * c[w] // (1000 * c[w] + 20 * (50 + 50 * size * n // length))) for w, v in weights.items()), i)
                         for i, c, size in counted)
        rows |= {(item, r, i, -s) for r, (s, i) in enumerate(ranking[:top], 1) if s < 0}
    return rows


@pytest.fixture(scope="module")
def docs():
    # Made-up texts: repeated words, copies, odd characters, no words at all, one long text.
    texts = [" ".join(WORDS[(i * k + k * k) % len(WORDS)] for k in range(i % 23)) for i in range(300)]
    texts += ["sea storm"] * 40 + [None, "", "?! --", "storm\x7fstorm\u0085x STORM_sea", "anchor " * 5000 + "coast"]
    return list(enumerate(texts))


@pytest.mark.parametrize("top", [1, 7, 50])
def test_same_ranking_as_scoring_every_pair(spark, docs, top):
    items = [(1, "sea storm"), (2, "The ANCHOR, the anchor"), (3, "unheard of"), (4, None), (5, ""), (6, "été 東京 2 night"), (6, "coast"), (1, "sea storm")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).selectExpr("*", "1 as query", "2 as score", "3 as queries")
    found = ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"), top=top).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == scored(docs, [i for i in items if i[1] is not None], top)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, None)], "doc_id long, text string"), spark.createDataFrame([(1, "sea")], "item_id long, text string")
    assert ranked_documents(docs, items).count() == 0
    assert ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_documents(docs, items.where("false")).count() == 0
