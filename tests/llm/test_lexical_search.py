import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from aqframe.llm import norm_buckets
from aqframe.llm.norm_buckets import best_documents


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found)


def plain_ranking(docs, items, k):
    """Scores of all documents for all items, by the formula."""
    counted = [(i, terms_of(t)) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counted for t in c)
    for item, text in items:
        scored = []
        for (i, own), size in zip(counted, sizes, strict=True):
            norm = 25 + 75 * size * n_docs // n_terms
            score = 0
            for term, times in terms_of(text).items():
                weight = floor(1000 * log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += times * weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * norm))
            if score > 0:
                scored.append((-score, i))
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k]))


@pytest.mark.parametrize(("chunk", "bucket", "block"), [(16_384, 4_096, 10**6), (64, 16, 150)])
def test_ranking_equals_that_of_scoring_all(spark, monkeypatch, chunk, bucket, block):
    monkeypatch.setattr(norm_buckets, "CHUNK_DOCUMENTS", chunk)
    monkeypatch.setattr(norm_buckets, "BUCKET_DOCUMENTS", bucket)
    monkeypatch.setattr(norm_buckets, "ITEM_TERMS", block)
    random = np.random.default_rng(3)
    words = [*(f"w{n}" for n in range(200)), "Über", "ÜBER", "naïve", "A", "a", "x_y", "1-2", " "]
    chance = 1 / np.arange(1, len(words) + 1)

    def text(most):
        return "-. ".join(random.choice(words, size=random.integers(1, most), p=chance / chance.sum()))

    docs = [(i, text(120 if i % 9 else 900)) for i in range(400)]
    docs += [(1000 + i, t) for i, (_, t) in enumerate(docs[:150])] + [(5000, None), (5001, ""), (5002, "?!"), (5003, "word " * 9)]
    items = [(i, text(40)) for i in range(25)] + [(90, None), (91, "..."), (92, "unknownterm"), (93, "a a a A"), (-1, "word")]
    frame = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 as id", "2 as size").repartition(4)
    asked = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "3 as rank")
    found = sorted(tuple(r) for r in best_documents(frame, asked, k=7).collect())
    assert found == sorted(plain_ranking(docs, items, 7))


def test_empty_tables_and_repeated_or_missing_ids(spark):
    docs = spark.createDataFrame([(2, "red apple"), (2, "red apple"), (None, "red apple"), (1, "pear")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "Apple"), (1, "pear"), (None, "apple")], "item_id int, text string")
    found = sorted(((r.item_id or 0, r.rank, r.id) for r in best_documents(docs, items).collect()), key=str)
    assert found == [(0, 1, 2), (0, 2, 2), (0, 3, None), (1, 1, 1), (1, 1, 2), (1, 2, 2), (1, 3, None)]
    assert best_documents(docs.where("false"), items).count() == 0
    assert best_documents(docs, items.where("false")).count() == 0
