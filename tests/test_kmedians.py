"""Clusters around medians: exact centres, whatever the number of values fetched, on made-up vectors."""

import numpy as np
import pytest

from statframe.operators import kmedians as module
from statframe.operators.kmedians import kmedians, median_clusters
from statframe.plans import assays


def made_up_vectors():
    """Two groups with many equal values, far outliers, and vectors that can't be used."""
    draw = np.random.default_rng(8)
    rows = [draw.integers(0, 6, 3) / 3 for _ in range(301)] + [np.array([50, 50, 50]) + draw.normal(0, 1, 3) for _ in range(200)]
    rows += [np.array([1e12, 0.0, 0.0]), np.array([0.0, -1e300, 1.0])]
    odd = [None, [1.0, 2.0], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0]]
    return [(i, [float(v) for v in r]) for i, r in enumerate(rows)], [(1000 + i, r) for i, r in enumerate(odd)]


@pytest.mark.parametrize("fetched", [10_000, 0, 7])
def test_centres_are_exact_medians(spark, monkeypatch, fetched):
    monkeypatch.setattr(module, "FETCHED", fetched)
    rows, odd = made_up_vectors()
    table = spark.createDataFrame(rows + odd, "id long, v array<double>").repartition(4)
    fit = kmedians(table, "v", 2, 3, key="id", seed=1)
    out = {r["id"]: r for r in median_clusters(table, "id", "v", 3, fit).collect()}
    assert out.keys() == {i for i, _ in rows} and 1 <= fit["num_iterations"] <= 20
    x, at = np.array([v for _, v in rows]), np.array([out[i]["cluster"] for i, _ in rows])
    centres = np.array([np.median(x[at == c], axis=0) if (at == c).any() else fit["centres"][c] for c in range(2)])
    np.testing.assert_allclose(fit["centres"], centres, rtol=1e-15)
    np.testing.assert_allclose([out[i]["distance"] for i, _ in rows], np.abs(x - centres[at]).sum(1), rtol=1e-12)
    moved = (np.abs(x[:, None] - centres).sum(2).argmin(1) != at).mean()
    assert moved < 0.001 or fit["num_iterations"] == 20


def test_no_or_equal_vectors(spark):
    none = spark.createDataFrame([], "id long, v array<double>")
    assert median_clusters(none, "id", "v", 3, kmedians(none, "v", 2, 3, key="id")).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0, 3.0]) for i in range(5)], "id long, v array<double>")
    fit = kmedians(same, "v", 2, 3, key="id")
    assert fit["centres"] == [[1.0, 2.0, 3.0]] * 2
    assert {(r["cluster"], r["distance"]) for r in median_clusters(same, "id", "v", 3, fit).collect()} == {(0, 0.0)}


def test_assay_samples_are_split_the_same_way_each_time(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    first, second = (sorted(assays.assay_median_clusters(spark, folder).collect()) for _ in range(2))
    assert first == second and {r["cluster"] for r in first} == {0, 1}
