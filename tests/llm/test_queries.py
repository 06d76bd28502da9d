"""The jobs over stored tables, on small made-up ones, against plain versions of what they return."""

import hashlib

import numpy as np
import pytest

from aqframe.llm import queries
from tests.llm.test_lexical_search import plain_ranking
from tests.llm.test_passages import plain_version, texts_with_shared_parts
from tests.llm.test_vector_codes import plain_codes


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = texts_with_shared_parts(4, 120)
    docs = [(i * 7, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    items = [(i, " ".join((texts[50 + i] or "").split()[:30])) for i in range(12)]
    vectors = np.random.default_rng(9).normal(size=(150, 64)).astype(np.float32).tolist()
    embeddings = [(i, v, i % 3) for i, v in enumerate(vectors)] + [(500, None, 1)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(embeddings, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder, docs, items, embeddings


def test_repeated_passages(spark, tables):
    folder, docs, *_ = tables
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.run_repeated_passages(spark, folder).collect()}
    for (doc_id, *_), (words, covered) in zip(docs, plain_version([d[1] for d in docs], 35), strict=True):
        left = " ".join(w for w, c in zip(words, covered, strict=True) if not c)
        assert found.pop(doc_id) == (len(words), sum(covered), hashlib.sha256(left.encode()).hexdigest())
    assert not found


def test_lexical_search(spark, tables):
    folder, docs, items, _ = tables
    found = queries.run_lexical_search(spark, folder).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(plain_ranking([d[:2] for d in docs], items, 10))


def test_vector_codes(spark, tables):
    folder, *_, embeddings = tables
    columns = ["code", "error", "label_error", "codebooks_sha256"]
    found = {r.vec_id: tuple(r[c] for c in columns) for r in queries.run_vector_codes(spark, folder).collect()}
    assert found == plain_codes(embeddings, 8, 16, 6, 4096)
