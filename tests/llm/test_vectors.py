"""Groups and clusters of vectors against brute-force versions, on small rows made up for the test."""

import hashlib
import math

import numpy as np
import pytest

from shopflow.llm import clusters, vector_copies

VECTORS = "vec_id long, embedding array<float>, label int, n_links string"


def odd_vectors(width):
    nan, inf = math.nan, math.inf
    return [
        (5001, None, 1, None), (5002, [], 1, None), (5003, [0.0] * width, 1, None), (5004, [nan] + [1.0] * (width - 1), 1, None),
        (5005, [inf] + [1.0] * (width - 1), 1, None), (5006, [None] + [1.0] * (width - 1), 1, None), (5007, [1.0] * (width + 1), 1, None),
        (5008, [1.0] * width, None, None), (5009, [1.0] * width, None, None),
    ]


def scattered(rng, count, width):
    """Vectors around a few centres at several distances, so that many pairs are close to the threshold."""
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(count):
        vector = centres[rng.integers(6)] + rng.normal(size=width) * rng.choice([0.02, 0.1, 0.14, 0.3])
        rows.append((int(i), (vector * rng.choice([0.5, 3])).astype(np.float32).tolist(), int(rng.integers(3)), None))
    return rows


def linked_groups(rows, threshold):
    def usable(v, label):
        return label is not None and v and None not in v and np.isfinite(v).all() and any(v)

    vectors = [np.array(v, float) if usable(v, label) else None for _, v, label, _ in rows]
    unit = [None if v is None else v / np.sqrt(v @ v) for v in vectors]
    links = [[] for _ in rows]
    for i, x in enumerate(unit):
        for j, y in enumerate(unit[:i]):
            if x is not None and y is not None and rows[i][2] == rows[j][2] and len(x) == len(y) and x @ y >= threshold:
                links[i].append(j)
                links[j].append(i)
    out, seen = [None] * len(rows), set()
    for i in range(len(rows)):
        if i not in seen:
            group, stack = {i}, [i]
            while stack:
                new = set(links[stack.pop()]) - group
                group |= new
                stack += new
            seen |= group
            ids = [rows[j][0] for j in group if rows[j][0] is not None]
            for j in group:
                out[j] = (rows[j][0], len(links[j]), min(ids, default=None), rows[j][0] == min(ids, default=None))
    return out


@pytest.mark.parametrize("tile", [4096, 16])
def test_groups_match_brute_force(spark, tile):
    rng = np.random.default_rng(4)
    rows = scattered(rng, 300, 16) + odd_vectors(16)
    rows += rows[:9] + [(None, rows[3][1], rows[3][2], None), (None, [7.0] + [0.0] * 15, 1, None)]
    found = vector_copies.vector_groups(spark.createDataFrame(rows, VECTORS), tile=tile).collect()
    order = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, found), key=order) == sorted(linked_groups(rows, 0.98), key=order)


def test_a_large_group_of_copies_and_near_copies_is_one_component(spark):
    rng = np.random.default_rng(6)
    one = rng.normal(size=8)
    rows = [(i, (one + rng.normal(size=8) * 0.01 * (i % 2)).tolist(), 1, None) for i in range(1200)]
    found = vector_copies.vector_groups(spark.createDataFrame(rows, VECTORS)).collect()
    assert {(row["n_links"], row["component_id"]) for row in found} == {(1199, 0)}
    assert [row["vec_id"] for row in found if row["kept"]] == [0]


def test_no_vectors_have_no_groups_and_no_clusters(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert vector_copies.vector_groups(empty).count() == 0
    assert clusters.cluster_vectors(empty).count() == 0


def plain_clusters(rows, k, rounds, width):
    def whole(v):
        return v is not None and len(v) == width and None not in v and np.isfinite(v).all()

    kept = [(i, [min(max(math.floor(256 * x), -(2**27)), 2**27) for x in v]) for i, v, _, _ in rows if whole(v)]
    draw = lambda row: (row[0] is None, hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=draw)[:k]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (cluster, _) in zip(kept, found) if cluster == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    sums = [sum(d for cluster, d in found if cluster == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    fits = lambda x: x if x < 2**63 else None
    return [(i, c, d, fits(sums[c]), fits(sum(sums)), digests[c]) for (i, _), (c, d) in zip(kept, found)]


@pytest.mark.parametrize("count, far", [(250, None), (7, None), (30, 3e38)])
def test_clusters_match_plain_arithmetic(spark, count, far):
    rng = np.random.default_rng(count)
    rows = scattered(rng, count, 8) + odd_vectors(8)
    rows += rows[:6] + [(None, rows[2][1], None, None)]
    if far:
        rows += [(9000, [far] * 8, 1, None), (9001, [-far] * 8, 1, None), (9002, [far] * 8, 1, None)]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), k=12, rounds=3, width=8).collect()
    order = lambda row: (row[0] is None, row[0] or 0, row[1:3])
    assert sorted(map(tuple, found), key=order) == sorted(plain_clusters(rows, 12, 3, 8), key=order)


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(1)
    points = rng.integers(-300, 300, (400, 5))
    pivots, centroids = points[:4], points[4:30]
    true = np.sqrt(((points[:, None] - centroids) ** 2).sum(axis=2))
    found = clusters.bounds(np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2)), pivots, centroids)
    assert (found <= true).all()
    assert (found > true / 2).mean() > 0.2
