"""Centroid clustering against the same rounds in plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from vatio.llm import clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def expected(rows, k, rounds, components, scale, seed):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1])
    centres = [v for _, v in sorted(kept, key=key)[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        held = [near(v)[1] for _, v in kept]
        for j in range(len(centres)):
            own = [v for (_, v), h in zip(kept, held) if h == j]
            centres[j] = [sum(column) // len(own) for column in zip(*own)] if own else centres[j]
    return sorted(((i, near(v)[1], near(v)[0]) for i, v in kept), key=str), centres


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in loose groups, with repeated, opposite, zero and unusable ones."""
    rng = random.Random(1)
    out = [(k, [rng.gauss(3 * (k % 4), 1) for _ in range(5)], "x") for k in range(150)]
    out += [out[3], out[3], (3, [0.5] * 5, "x"), (None, [1.0] * 5, None), (200, [0.0] * 5, "x"), (201, None, "x"), (202, [], "x")]
    return out + [(203, [1.0] * 4, "x"), (204, [1.0, None, 1.0, 1.0, 1.0], "x"), (205, [float("nan")] * 5, "x"),
                  (206, [float("-inf")] * 5, "x")]


@pytest.mark.parametrize("k, pivots", [(4, 6), (7, 2), (7, 1)])
def test_clusters_match_plain_integers(spark, rows, k, pivots):
    found, centres = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k, 3, 5, 64, 9, pivots)
    assigned, means = expected(rows, k, 3, 5, 64, 9)
    assert sorted(map(tuple, found.collect()), key=str) == assigned
    assert centres.tolist() == means


def test_fewer_vectors_than_centroids_and_none(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert [r.cluster for r in clusters.cluster_vectors(few, components=2)[0].collect()] == [0, 0]
    assert clusters.cluster_vectors(few.where("false"), components=2)[0].count() == 0


def test_components_too_large_for_exact_distances_stop_the_job(spark):
    with pytest.raises(OverflowError):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1e300, 2.0], "")], SCHEMA), components=2)


def test_bounds_never_rule_out_the_nearest():
    rng = np.random.default_rng(2)
    points, centres = rng.integers(-999, 999, (500, 12)), rng.integers(-999, 999, (9, 12))
    nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    for pivots in (1, 3, 12, 13, 30):
        simplex = clusters.Simplex(rng.integers(-999, 999, (pivots, 12)))
        open_ = clusters.possible(*(simplex.apexes(simplex.distances(x)) for x in (points, centres)))
        assert open_[np.arange(500), nearest].all()
    assert open_.sum() < 600  # a full set of pivots leaves hardly any doubt
