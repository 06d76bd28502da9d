import hashlib
from collections import defaultdict
from math import floor, isfinite

import numpy as np
import pytest

from aqframe.llm.vector_codes import EntryTree, vector_codes


def plain_codes(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry, in Python's whole numbers."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and isfinite(x) for x in r[1])]
    kept = sorted(([i, [floor(scale * x) for x in v], label] for i, v, label in kept), key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = {r[0]: [r[1][p * width : (p + 1) * width] for p in range(parts)] for r in kept}
    books = [[cut[r[0]][p] for r in kept[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        members = defaultdict(list)
        for own in cut.values():
            for p, part in enumerate(own):
                members[p, nearest(p, part)[1]].append(part)
        for (p, k), own in members.items():
            books[p][k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    labels, result = defaultdict(int), {}
    for i, _, label in kept:
        found = [nearest(p, part) for p, part in enumerate(cut[i])]
        result[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), label)
        labels[label] += result[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (code, error, labels[label], digest) for i, (code, error, label) in result.items()}


@pytest.mark.parametrize(("scale", "parts", "entries"), [(4096, 8, 16), (2, 8, 16), (3, 2, 40)])
def test_codes_equal_those_of_comparing_all(spark, scale, parts, entries):
    random = np.random.default_rng(scale)
    vectors = random.normal(size=(400, 16)).round(1)
    vectors[100:200] = vectors[random.integers(0, 9, 100)]  # many ties
    rows = [(i * 3, v, [None, 1, 2, 2][i % 4]) for i, v in enumerate(vectors.tolist())]
    odd = [None, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [0.0] * 15, [0.0] * 16]
    rows += [(-5 + i, v, 7) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int").selectExpr("*", "'x' as code", "1 as id")
    found = vector_codes(frame.repartition(6), parts, entries, rounds=6, scale=scale).collect()
    assert {r.id: tuple(r)[1:] for r in found} == plain_codes(rows, parts, entries, 6, scale)


def test_tree_skips_branches_and_keeps_ties():
    random = np.random.default_rng(1)
    centres = random.integers(-9000, 9000, size=(8, 4))
    entries = (centres[:, None] + random.integers(-5, 6, size=(8, 32, 4))).reshape(-1, 4)
    entries[200] = entries[3]
    points = np.concatenate((entries, entries[random.integers(0, 256, 500)] + random.integers(-3, 4, size=(500, 4))))
    squares = ((points[:, None] - entries) ** 2).sum(2)
    index, best = EntryTree(entries).nearest(points)
    assert (index == squares.argmin(1)).all() and (best == squares.min(1)).all()


def test_few_empty_short_and_repeated_rows(spark):
    rows = [(1, [0.5] * 8, None), (1, [0.5] * 8, None), (None, [1e30] * 3, 1), (4, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int")
    found = vector_codes(frame).collect()
    assert sorted((r.id or 0, r.error) for r in found) == [(0, 0), (1, 0), (1, 0), (4, 0)]
    assert vector_codes(frame.where("false")).count() == 0
    assert vector_codes(frame.where("vec_id = 4")).first().error == 0
