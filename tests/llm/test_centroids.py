"""Clusters of embeddings against exact k-means over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from waitwise.llm import centroids

SCHEMA = "vec_id long, embedding array<{}>, cluster string, ids string"


def expected(vectors, k, rounds):
    """``vectors``: list of (id, list of integers)."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"1:{'' if v[0] is None else v[0]}".encode()).hexdigest(), v[1]))
    centres = [v for _, v in order[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in [False] * rounds + [True]:
        nearest = [min(range(len(centres)), key=lambda c: (square(v, centres[c]), c)) for _, v in vectors]
        if not last:
            for c in set(nearest):
                own = [v for (_, v), n in zip(vectors, nearest) if n == c]
                centres[c] = [sum(x) // len(own) for x in zip(*own)]
    distance = [square(v, centres[c]) for (_, v), c in zip(vectors, nearest)]
    inertia = {c: sum(d for d, n in zip(distance, nearest) if n == c) for c in set(nearest)}
    return sorted((str(i), c, d, inertia[c], sum(distance), centres[c]) for (i, _), c, d in zip(vectors, nearest, distance))


def clustered(df, **options):
    columns = ("cluster", "distance", "cluster_inertia", "inertia", "centroid")
    return sorted((str(r.vec_id), *[r[c] for c in columns]) for r in centroids.cluster_vectors(df, **options).collect())


@pytest.mark.parametrize("kind, dimensions", [("float", 5), ("double", 4)])
def test_equals_plain_k_means(spark, monkeypatch, kind, dimensions):
    monkeypatch.setattr(centroids, "SHARD_ROWS", 50)
    draw = random.Random(3)
    rows = [(i, [float(np.float32(draw.choice([0.0, -0.5, draw.gauss(0, 2)]))) for _ in range(dimensions)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 420)] + rows[5:8] + [(None, [1.0] * dimensions), (900, [2.0 ** 19] * dimensions)]
    odd = [(901, None), (902, []), (903, [1.0]), (904, [math.nan] * dimensions), (905, [None] + [1.0] * (dimensions - 1)),
           (906, [math.inf] * dimensions), (907, [1e30] * dimensions)]
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + odd], SCHEMA.format(kind)).repartition(3)
    want = expected([(i, [math.floor(64 * x) for x in v]) for i, v in rows], 7, 3)
    assert clustered(df, k=7, dimensions=dimensions) == want


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.01], "x", "y")], SCHEMA.format("double"))
    assert clustered(one, dimensions=2) == [("1", 0, 0, 0, 0, [32, -1])]
    assert clustered(one.where("vec_id > 1"), dimensions=2) == []


def test_dictionary_loses_nothing():
    block = np.random.default_rng(1).integers(-3, 3, (500, 3)) * 10 ** 7
    entries, codes = centroids.dictionary(block)
    assert (entries[codes] == block).all() and len(entries) == len(np.unique(block, axis=0))
