import re
from collections import Counter

import numpy as np
import pytest

from aqframe.llm import suffix_trees
from aqframe.llm.suffix_trees import without_repeated_passages


def plain_version(texts, window):
    """Words of each text, and which of them lie in a run that occurs more than once."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for own in words:
        covered = [False] * len(own)
        for i in range(len(own) - window + 1):
            if runs[tuple(own[i : i + window])] > 1:
                covered[i : i + window] = [True] * window
        yield own, covered


def texts_with_shared_parts(seed, count):
    """Made-up texts of few different words that share passages of all lengths, some within themselves."""
    random = np.random.default_rng(seed)
    passages = [[f"p{n}" for n in random.integers(0, 40, size=random.integers(5, 90))] for _ in range(12)]
    texts = [None, "", " \n\t", "one", "  a b \x1f  ", "x " * 70, "A a " * 35, "y\x0b" * 36]
    while len(texts) < count:
        words = []
        for _ in range(random.integers(1, 6)):
            words += [f"w{n}" for n in random.integers(0, 500, size=random.integers(0, 60))]
            words += passages[random.integers(0, len(passages))][random.integers(0, 4) :]
        texts.append("  \r\n".join(words) if random.random() < 0.2 else " ".join(words))
        if random.random() < 0.2:
            texts.append(texts[-1])
    return texts


@pytest.mark.parametrize(("window", "block"), [(35, 2_000_000), (35, 300), (8, 500), (1, 2_000)])
def test_repeated_runs_are_removed_as_by_comparing_all(spark, monkeypatch, window, block):
    monkeypatch.setattr(suffix_trees, "BLOCK_WORDS", block)
    texts = texts_with_shared_parts(window + block, 300)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, row string, kept int")
    found = {r.id: r for r in without_repeated_passages(docs.repartition(5), window).collect()}
    assert len(found) == len(texts)
    for i, (words, covered) in enumerate(plain_version(texts, window)):
        left = " ".join(w for w, c in zip(words, covered, strict=True) if not c)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(words), sum(covered), left)


def test_long_texts_and_repeated_or_missing_ids(spark):
    # Made-up texts; the long ones take more than a megabyte and share one passage in their middle.
    shared = " ".join(f"s{n}" for n in range(50))
    long = [f"{' '.join(f'{name}{n}' for n in range(150_000))} {shared} {name}" for name in "ab"]
    rows = [(1, long[0]), (1, long[1]), (None, "short text"), (None, None), (None, None), (2, shared), (2, shared)]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    counts = sorted((r.id or 0, r.n_words, r.n_removed) for r in found)
    assert counts == [(0, 0, 0), (0, 0, 0), (0, 2, 0), (1, 150_051, 50), (1, 150_051, 50), (2, 50, 50), (2, 50, 50)]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert without_repeated_passages(empty).count() == 0
