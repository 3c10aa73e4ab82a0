"""The large-scale paths (no broadcast, distributed state) give the same results."""

import numpy as np
import pytest

import statframe.operators.indexing as indexing
import statframe.operators.joins as joins
import statframe.operators.logistic as logistic
import statframe.operators.sampling as sampling
from statframe.operators.indexing import dense_row_index
from statframe.operators.logistic import fit_logistic
from statframe.operators.sampling import bootstrap_bags
from statframe.plans import houses
from tests.fixtures import PATIENTS


def test_distributed_logistic_state(spark, monkeypatch):
    rows = [(g, *r[1:]) for g in ("a", "b") for r in PATIENTS] + [("c", *r[1:]) for r in PATIENTS[:6]]
    df = spark.createDataFrame(rows, "g string, second_attack int, treatment int, trait_anxiety int")
    local = {r.g: r for r in fit_logistic(df, "second_attack", ["treatment", "trait_anxiety"], ["g"]).collect()}
    monkeypatch.setattr(logistic, "DRIVER_GROUPS", 0)
    monkeypatch.setattr(logistic, "BROADCAST_ROWS", 0)
    dist = {r.g: r for r in fit_logistic(df, "second_attack", ["treatment", "trait_anxiety"], ["g"]).collect()}
    for g in ("a", "b"):
        assert np.allclose(local[g].coef, dist[g].coef, rtol=1e-9)
        assert local[g].num_iterations == dist[g].num_iterations and dist[g].converged
    assert dist["a"].coef == pytest.approx([-6.363470, -1.024106, 0.1190449], rel=1e-5)
    assert local["c"].converged == dist["c"].converged


def test_scoring_without_broadcast(spark, data_dir, monkeypatch):
    folder = str(data_dir / "odd")
    a = sorted(map(tuple, houses.house_price_by_bedroom_scoring(spark, folder).collect()), key=repr)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    b = sorted(map(tuple, houses.house_price_by_bedroom_scoring(spark, folder).collect()), key=repr)
    assert a == b


def test_dense_index_and_draws_without_broadcast(spark, monkeypatch):
    cand = spark.createDataFrame([(i, i * 3) for i in range(40)], "x int, y int").repartition(3)
    cand = cand.persist()
    a = sorted((r.groupnum, r.rownum, r.x) for r in bootstrap_bags(cand, 30, 10, seed=9).collect())
    monkeypatch.setattr(indexing, "MAX_BROADCAST_PARTITIONS", 0)
    monkeypatch.setattr(sampling, "BROADCAST_DRAWS", 0)
    b = sorted((r.groupnum, r.rownum, r.x) for r in bootstrap_bags(cand, 30, 10, seed=9).collect())
    assert a == b
    assert sorted(r.rownum for r in dense_row_index(cand).collect()) == list(range(1, 41))
