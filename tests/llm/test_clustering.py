"""Centroid clustering against a plain version that measures all dimensions at once."""

import numpy as np
import pytest

from fundlens.llm import clustering

VECTORS = "vec_id long, embedding array<double>, cluster string, chunk int"


def plain_lloyd(rows, centroids, rounds):
    centroids = centroids.copy()
    for turn in range(rounds + 1):
        distances = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        if turn < rounds:
            for k in set(labels.tolist()):
                own = rows[labels == k]
                centroids[k] = [sum(column) // len(own) for column in own.T.tolist()]
    return labels, distances.min(axis=1), centroids


@pytest.mark.parametrize("scale", [4, 2 ** 24])
def test_clusters_equal_the_plain_version(spark, monkeypatch, scale):
    monkeypatch.setattr(clustering, "CHUNK_DISTANCES", 150)
    rng = np.random.default_rng(4)
    table = rng.normal(size=(400, 70)) + 3 * rng.integers(0, 2, (400, 1))
    table[200:240] = table[:40]  # repeated vectors tie
    rows = [(i, [float(x) for x in v], "x", 0) for i, v in enumerate(table)]
    odd = [(500, None, "x", 0), (501, [1.0], "x", 0), (502, [None] * 70, "x", 0), (503, [float("inf")] * 70, "x", 0), (504, [], "x", 0)]
    twice = [(7, rows[7][1], "x", 0), (None, rows[9][1], "x", 0)]
    vectors = clustering.whole_vectors(spark.createDataFrame(rows + odd + twice, VECTORS), 70, scale)
    start = clustering.first_centroids(vectors, 12, seed=1)
    start[3] = 10 ** 6  # nothing is near: an empty cluster
    points, centroids = clustering.lloyd(vectors, start, 4)
    whole = np.floor(np.array([r[1] for r in rows + twice]) * scale).astype(np.int64)
    labels, distances, expected = plain_lloyd(whole, start, 4)
    assert (centroids == expected).all() and (scale > 4) | (3 not in labels)
    key = lambda r: (r[0] is None, r)
    found = sorted(map(tuple, points.collect()), key=key)
    assert found == sorted(zip([r[0] for r in rows + twice], labels.tolist(), distances.tolist()), key=key)


def test_fewer_vectors_than_centroids_and_none(spark):
    vectors = clustering.whole_vectors(spark.createDataFrame([(1, [0.5, 1.0], "", 0), (2, [2.0, 2.0], "", 0)], VECTORS), 2, 2)
    start = clustering.first_centroids(vectors, 40, seed=2)
    points, centroids = clustering.lloyd(vectors, start)
    assert sorted(centroids.tolist()) == [[1, 2], [4, 4]] and {r["distance"] for r in points.collect()} == {0}
    none = vectors.limit(0)
    assert clustering.lloyd(none, clustering.first_centroids(none, 40, seed=2))[0].count() == 0


def test_components_too_large_for_exact_distances(spark):
    vectors = spark.createDataFrame([(1, [1 << 40, 0])], "vec_id long, vector array<long>")
    with pytest.raises(ValueError, match="too large"):
        clustering.lloyd(vectors, np.zeros((1, 2), np.int64))
