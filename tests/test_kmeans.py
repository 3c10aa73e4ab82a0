import numpy as np
import pytest

from statframe.operators.kmeans import kmeanspp, vector_mean
from tests.fixtures import KM_SAMPLE, KM_SCHEMA, frame

FIXED_POINTS = {frozenset({3, 4, 6, 7, 8}): 151184.9627, frozenset({4, 6, 7, 8}): 153560.8585, frozenset({5}): 257041.9997}


def _clusters(result):
    pts = {pid: np.array(v) for pid, v in KM_SAMPLE}
    cents = [np.array(c) for c in result["centroids"]]
    labels = {pid: int(np.argmin([((p - c) ** 2).sum() for c in cents])) for pid, p in pts.items()}
    return labels, pts, cents


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_reaches_a_fixed_point(spark, seed):
    res = kmeanspp(frame(spark, KM_SAMPLE, KM_SCHEMA), "points", 2, 13, key="pid", seed=seed)
    labels, pts, cents = _clusters(res)
    one = frozenset(p for p, l in labels.items() if l == 0)
    other = frozenset(p for p, l in labels.items() if l == 1)
    assert one in FIXED_POINTS or other in FIXED_POINTS
    obj = sum(min(((p - c) ** 2).sum() for c in cents) for p in pts.values())
    assert res["objective"] == pytest.approx(obj, rel=1e-6)
    assert res["num_iterations"] == 20 or res["frac_reassigned"] < 0.001


def test_same_seed_same_result_and_skips_bad_vectors(spark):
    rows = KM_SAMPLE + [(11, None), (12, [1.0] * 12), (13, [1.0] * 12 + [None])]
    a = kmeanspp(frame(spark, rows, KM_SCHEMA), "points", 2, 13, key="pid", seed=5)
    b = kmeanspp(frame(spark, KM_SAMPLE, KM_SCHEMA).repartition(3), "points", 2, 13, key="pid", seed=5)
    assert np.allclose(a["centroids"], b["centroids"]) and a["objective"] == pytest.approx(b["objective"])


def test_fewer_distinct_points_than_k(spark):
    rows = [(i, [1.0, 2.0]) for i in range(5)]
    res = kmeanspp(spark.createDataFrame(rows, "pid int, points array<double>"), "points", 3, 2, key="pid")
    assert res["objective"] == 0.0 and len(res["centroids"]) == 3


def test_vector_mean(spark):
    rows = [(1, "x", [1.0, 2.0]), (2, "x", [3.0, 4.0]), (3, "x", [5.0, None]), (4, "y", None), (5, "y", [1.0])]
    out = vector_mean(spark.createDataFrame(rows, "id int, g string, v array<double>"), "v", 2, ["g"]).collect()
    assert [(r.g, r.mean_vector, r.num_vectors) for r in out] == [("x", [2.0, 3.0], 2)]


def test_far_from_the_origin_gives_the_same_clusters(spark):
    rng = np.random.default_rng(1)
    points = np.round(rng.standard_normal((400, 3)) * 64) / 64 + np.repeat([[0, 0, 0], [8, 8, 8]], 200, axis=0)
    near, far = ([(i, (p + shift).tolist()) for i, p in enumerate(points)] for shift in (0.0, 2.0**30))
    results = [kmeanspp(spark.createDataFrame(rows, "pid int, points array<double>"), "points", 2, 3, key="pid") for rows in (near, far)]
    assert results[0]["num_iterations"] == results[1]["num_iterations"] < 20
    assert np.isclose(results[0]["objective"], results[1]["objective"], rtol=1e-6)


def test_cosine_clusters_directions(spark):
    rng = np.random.default_rng(2)
    ways = np.repeat([[1.0, 0, 0], [0, 1.0, 0]], 50, axis=0) + rng.standard_normal((100, 3)) * 0.05
    rows = [(i, (v * 10.0 ** rng.integers(-3, 4)).tolist()) for i, v in enumerate(ways)] + [(100, [0.0, 0.0, 0.0])]
    found = kmeanspp(spark.createDataFrame(rows, "pid int, points array<double>"), "points", 2, 3, key="pid", distance="cosine")
    assert np.allclose(np.linalg.norm(found["centroids"], axis=1), 1)
    assert sorted(int(np.argmax(c)) for c in found["centroids"]) == [0, 1]
    assert found["objective"] < 1
