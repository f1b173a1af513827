import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm.vector_codes import codes, nearest_entries


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The same result by comparing every part with every entry."""
    rows = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in rows[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in rows:
                groups.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            for i, own in groups.items():
                book[i] = [sum(c) // len(own) for c in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {i: ([nearest(cut(v, p), book) for p, book in enumerate(books)], label) for i, v, label in rows}
    error = {i: sum(d for d, _ in near) for i, (near, _) in found.items()}
    by_label = {}
    for i, (_, label) in found.items():
        by_label[label] = by_label.get(label, 0) + error[i]
    return {(i, "".join(f"{e:02x}" for _, e in near), error[i], by_label[label], digest) for i, (near, label) in found.items()}


@pytest.fixture()
def vectors(spark):
    def make(rows):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        return df.selectExpr("*", "1 as id", "2 as entry", "'x' as vector").repartition(3)
    return make


def test_search_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(4)
    for size, high in ((1, 5), (2, 3), (16, 3), (16, 1000), (40, 50)):
        entries, points = rng.integers(-high, high, (size, 3)), rng.integers(-high, high, (500, 3))
        apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        index, distance = nearest_entries(points, entries)
        assert (index == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes_equal_a_plain_computation(vectors):
    rng = random.Random(8)
    f32 = lambda x: float(np.float32(x))
    rows = [(i, [f32(rng.gauss(0, 0.3)) for _ in range(16)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(60)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, 2), (-4, [math.inf] + [0.0] * 15, None)]
    found = codes(vectors(rows + odd)).collect()
    assert {tuple(r) for r in found} == plain_codes(rows) and len(found) == len(rows)


def test_few_and_odd_vectors(vectors):
    assert codes(vectors([])).count() == 0
    assert codes(vectors([(1, None, 1)])).count() == 0
    same = codes(vectors([(5, [1.0] * 10, None), (5, [1.0] * 10, None), (6, [1.0] * 9, 3), (None, [2.0] * 10, None), (7, [1e30] * 10, 1)])).collect()
    assert sorted((r.vec_id or 0, r.error) for r in same) == [(0, 0), (5, 0), (5, 0)]
