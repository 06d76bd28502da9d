import re

import numpy as np
import pytest

from aqframe.llm import ngram_join, pivot_search, vector_links
from aqframe.llm.components import connected_components
from aqframe.llm.ngram_join import similar_documents
from aqframe.llm.pivot_search import greatest_products
from aqframe.llm.storage import Workspace
from aqframe.llm.vector_links import similar_vectors
from corpus_pipeline import keep_one_of_each


def groups(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def edited_texts(random, count):
    """Made-up texts of 1 to 150 words, many of them edited copies of others."""
    texts = [None, "", " \n", "One", "one", "One two", "b c d"]
    while len(texts) < count:
        if random.random() < 0.4:
            words = [f"w{n}" for n in random.integers(0, 300, size=random.integers(1, 150))]
        else:
            words = (texts[random.integers(3, len(texts))] or "x").split(" ")
            for _ in range(random.integers(0, 4)):
                words[random.integers(0, len(words))] = f"e{random.integers(0, 50)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("width", "percent", "chunk"), [(3, 90, 400_000), (1, 80, 60), (5, 80, 2_000)])
def test_documents_are_grouped_as_by_all_pairs(spark, monkeypatch, width, percent, chunk):
    monkeypatch.setattr(ngram_join, "CHUNK_SHINGLES", chunk)
    texts = edited_texts(np.random.default_rng(width), 500)
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, cluster string")
    sets = {i + 10: shingles(t, width) for i, t in enumerate(texts)}
    pairs = [(a, b, len(sets[a] & sets[b])) for a in sets for b in sets if a < b]
    links = [(a, b) for a, b, both in pairs if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both)]
    expected = groups(sets, links)
    found = similar_documents(docs, width, percent).collect()
    assert len(found) == len(texts)
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_long_sets_at_the_threshold_share_a_full_block():
    random = np.random.default_rng(4)
    for percent in (80, 90):
        for size in (60, 150, 240, 400, 1000, 3000):
            for _ in range(40):
                both = random.integers(0, 2**64, size=size, dtype=np.uint64)
                extra = int(size * (100 - percent) / percent)
                own = random.integers(0, 2**64, size=extra, dtype=np.uint64)
                share = random.integers(0, extra + 1)  # from nested sets to sets of one size
                one, two = (np.sort(np.concatenate((both, part))) for part in (own[:share], own[share:]))
                assert np.intersect1d(ngram_join.block_keys(one, percent), ngram_join.block_keys(two, percent)).size


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id int, text string")
    found = [tuple(r) for r in similar_documents(docs).collect()]
    assert sorted(found, key=str) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, 1)]
    assert similar_documents(docs.where("false")).count() == 0


def test_components_of_chains_and_random_graphs(spark):
    random = np.random.default_rng(8)
    edges = [(i, i + 1) for i in range(200)] + [tuple(map(int, e)) for e in random.integers(300, 700, size=(250, 2))]
    frame = spark.createDataFrame([edges[i] for i in random.permutation(len(edges))], "a long, b long").repartition(6)
    found = {r.node: r.component for r in connected_components(frame, Workspace(spark, "test")).collect()}
    linked = [(a, b) for a, b in edges if a != b]
    assert found == groups({n for e in linked for n in e}, linked)


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    rows = random.normal(size=(300, 12))
    rows[100:200] = rows[random.integers(0, 20, 100)] * 3 + random.normal(size=(100, 12)) * 0.8
    rows[200:230] = rows[5]
    held = [(i, row) for i, row in enumerate(rows.tolist())]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    frame = spark.createDataFrame(held + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id int, embedding array<double>")
    return frame, rows


def test_vectors_are_linked_as_by_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_VECTORS", 40)
    monkeypatch.setattr(vector_links, "CHUNK_VECTORS", 60)
    frame, rows = vectors
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    component = groups(range(len(rows)), zip(*np.nonzero(linked), strict=True))
    expected = {i: (int(linked[i].sum()), component[i]) for i in range(len(rows))} | {1000 + i: (0, 1000 + i) for i in range(7)}
    assert {r.id: (r.n_links, r.component_id) for r in similar_vectors(frame).collect()} == expected


def test_each_vector_is_dealt_to_one_chunk(vectors, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_VECTORS", 20)
    stored, store = [], Workspace.store
    monkeypatch.setattr(Workspace, "store", lambda *args: stored.append(store(*args)) or stored[-1])
    similar_vectors(vectors[0])
    chunks = [table for table in stored if "held" in table.columns]
    distinct = 270 + 1  # 30 of the 300 rows are copies of one, and one vector is shorter
    assert [sum(len(row.id) // 8 for row in table.collect()) for table in chunks] == [distinct]


def test_greatest_products_as_by_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "CHUNK_CANDIDATES", 70)
    monkeypatch.setattr(pivot_search, "CHUNK_QUERIES", 20)
    rows = np.random.default_rng(6).integers(-3, 4, size=(250, 8))
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows.tolist())], "id long, vector array<long>")
    found = {(r.query_id, r.rank): (r.id, r.score) for r in greatest_products(frame.where("id % 5 = 0"), frame, 4).collect()}
    for i in range(0, 250, 5):
        best = sorted((-int(rows[i] @ rows[j]), j) for j in range(250) if j != i)[:4]
        assert [found[i, rank + 1] for rank in range(4)] == [(j, -score) for score, j in best]
    assert greatest_products(frame.where("id = 1"), frame.where("id < 3"), 4).count() == 2
    assert greatest_products(frame.where("false"), frame, 4).count() == greatest_products(frame, frame.where("false"), 4).count() == 0


def test_a_repeated_query_gets_each_neighbour_once(spark):
    rows = [(1, [1, 0], "a"), (1, [1, 0], "b"), (2, [5, 1], "a"), (3, [4, 1], "a"), (3, [4, 1], "a")]
    frame = spark.createDataFrame(rows, "id long, vector array<long>, asks string")
    found = greatest_products(frame.where("id = 1"), frame, 4).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 5), (1, 2, 3, 4), (1, 3, 3, 4)]


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    # Made-up texts; c is a near copy of a.
    a, b, d, e = (" ".join(f"{name}{n}" for n in range(60)) for name in "abde")
    c = a + " end"
    rows = [(1, a), (1, a), (2, b), (2, c), (None, b), (None, d), (None, d), (3, d), (4, e), (5, e), (6, ""), (None, None), (7, "f g")]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    texts = [row.text for row in kept]
    assert sorted(t for t in texts if t and t not in (a, c)) == sorted([b, d, e, "f g"])
    assert len([t for t in texts if t in (a, c)]) == 1
    assert {(row.doc_id, row.text) for row in kept} >= {(3, d), (4, e), (6, ""), (None, None), (7, "f g")}
