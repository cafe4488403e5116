"""Clusters and hard negatives against brute force, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from clickfeatures.llm import clustering, hard_negatives

SIZE = 8


def _rows(count=400, seed=5):
    """Invented vectors around a few directions, with copies, nulls, odd sizes and non-finite components."""
    draw = np.random.default_rng(seed)
    centers = draw.normal(size=(5, SIZE))
    rows = [(i, (centers[i % 5] + draw.normal(size=SIZE) * 0.4).tolist(), int(i % 5)) for i in range(count)]
    rows += [(count + i, rows[7][1], i % 3) for i in range(40)]  # copies under other labels
    odd = [None, [], [1.0] * (SIZE - 1), [math.nan] * SIZE, [math.inf] * SIZE, [None] * SIZE]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(odd)]
    return rows + [(2000, [0.0] * SIZE, 1), (2001, [0.5] * SIZE, None)]


def _table(spark, rows):
    table = [(*row, "x", 0) for row in rows]
    return spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, id string, cluster int").repartition(4)


def _whole(rows, scale):
    """Usable rows with components as whole numbers."""
    usable = [r for r in rows if r[1] and len(r[1]) == SIZE and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label in usable]


def _plain_clusters(rows, count, rounds):
    rows = _whole(rows, 64)
    first = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:count]
    centroids = [v for _, v, _ in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v, _ in rows]
        for k in range(len(centroids)):
            if members := [v for (_, v, _), o in zip(rows, own) if o == k]:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return {i: nearest(v)[::-1] for i, v, _ in rows}, centroids


@pytest.mark.parametrize("count", [1, 6, 40])
def test_clusters_match_brute_force(spark, count):
    rows = _rows()
    members, centroids = clustering.cluster_vectors(_table(spark, rows), clusters=count, size=SIZE)
    expected, places = _plain_clusters(rows, count, clustering.ROUNDS)
    assert {r.id: (r.cluster, r.distance) for r in members.collect()} == expected
    found = {r.cluster: r for r in centroids.collect()}
    assert [found[k].centroid for k in range(len(places))] == places
    for k in found:
        assert found[k].inertia == sum(d for own, d in expected.values() if own == k)


def test_few_or_no_vectors(spark):
    two = [(3, [1.0] * SIZE, 0), (3, [1.0] * SIZE, 0)]
    members, centroids = clustering.cluster_vectors(_table(spark, two), size=SIZE)
    assert [(r.cluster, r.distance) for r in members.collect()] == [(0, 0), (0, 0)] and centroids.count() == 2
    members, centroids = clustering.cluster_vectors(_table(spark, []), size=SIZE)
    assert members.count() == centroids.count() == 0
    for rows in ([], two):
        assert hard_negatives.hard_negatives(_table(spark, rows), _table(spark, rows), size=SIZE).count() == 0


def _plain_negatives(rows, anchors):
    rows = [r for r in _whole(rows, 256) if r[2] is not None]
    found = set()
    for anchor, vector, label in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [x for x in scored if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            found |= {(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fit, 1)}
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rows = _rows()
    anchors = {i for i, _, _ in rows if i % 9 == 0} | {405, 2000}
    table = _table(spark, rows)
    expected = _plain_negatives(rows, anchors)
    assert len(expected) > 300
    for bucket, part, block in ((2048, 1 << 16, 1 << 13), (16, 100, 20)):
        monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
        monkeypatch.setattr(hard_negatives, "PART_ROWS", part)
        monkeypatch.setattr(hard_negatives, "PART_ANCHORS", block)
        chosen = table.where(table.vec_id.isin(list(anchors)))
        found = [tuple(r) for r in hard_negatives.hard_negatives(table, chosen, size=SIZE).collect()]
        assert set(found) == expected and len(found) == len(expected)
