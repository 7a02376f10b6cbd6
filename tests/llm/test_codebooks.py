import math

import numpy as np
import pytest

from shoplens.llm.codebooks import encode_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks from every distance, in Python's own whole numbers."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def closest(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            held = [[] for _ in books[p]]
            for v in cut.values():
                held[closest(p, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else old for h, old in zip(held, books[p])]
    found = {i: [closest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def some_rows(count, seed=1):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.2, (count, 16)).astype(np.float32).tolist()
    odd = [None, [None] + [0.5] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    return [(3 * i + 7, v, i % 3 or None) for i, v in enumerate(vectors + odd + vectors[:5])]


@pytest.mark.parametrize("count", [3, 200])
def test_codes_match_all_distances(spark, count):
    rows = some_rows(count)
    expected, books = brute_force(rows)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows[::-1]], SCHEMA + ", code int, points string")
    result = encode_vectors(table.repartition(3))
    assert {r.vec_id: (bytes(r.code), r.error) for r in result.rows.collect()} == expected
    assert result.codebooks.tolist() == books


def test_pruning_keeps_ties_at_the_lower_number():
    entries = np.array([[4, 0], [0, 4], [0, 4], [-4, 0]])
    points = np.array([[0, 0], [0, 5], [-9, 1]])
    pivots = np.array([[4, 0], [100, 3]])
    to_pivots = np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2)).astype(np.int64)
    index, squared = nearest(points, to_pivots, entries, pivots)
    assert index.tolist() == [0, 1, 3] and squared.tolist() == [16, 1, 26]


def test_no_vectors(spark):
    assert encode_vectors(spark.createDataFrame([(1, None, 2)], SCHEMA)).rows.count() == 0
    assert encode_vectors(spark.createDataFrame([], SCHEMA)).rows.count() == 0


def test_vectors_of_other_lengths_are_filled_up(spark):
    rows = [(1, [0.5] * 16, 1), (2, [0.5] * 9, 1), (3, [], 1), (None, [0.25] * 16, None)]
    codes = {r.vec_id: r.error for r in encode_vectors(spark.createDataFrame(rows, SCHEMA)).rows.collect()}
    assert codes == {1: 0, 2: 0, 3: 0, None: 0}


def test_components_beyond_the_range_are_refused(spark):
    with pytest.raises(Exception, match="smaller than 65536"):
        encode_vectors(spark.createDataFrame([(1, [1e9] * 8, 1)], SCHEMA))
