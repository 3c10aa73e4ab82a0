"""Penalised logistic fits against their optimality conditions on made-up rows."""

from collections import defaultdict

import numpy as np
import pytest

from statframe.operators.penalised_logistic import fit_elastic_net_logistic, fit_logistic_levels

ROWS = "y int, a double, b double, c double, job string"


def made_up_rows(jobs=30):
    """Labels that depend on ``a`` and the job; ``c`` never varies; some rows have nulls."""
    draw = np.random.default_rng(11)
    rows = []
    for _ in range(1500):
        a, b, job = draw.normal(50, 9), draw.normal(0, 1e-3), int(draw.integers(0, jobs) ** 2 // jobs)
        chance = 1 / (1 + np.exp(-(0.12 * (a - 50) + (job % 5 - 2) / 2)))
        rows.append((int(draw.random() < chance), float(a), float(b), 4.0, None if job == 1 else f"job {job}"))
    return rows


INCOMPLETE = [(None, 1.0, 1.0, 4.0, "job 2"), (1, None, 1.0, 4.0, "only here"), (0, 1.0, None, 4.0, "job 3")]


def conditions(rows, fit, names, alpha, lam):
    """How far the fit is from the optimality conditions on the standardised scale."""
    y, x = np.array([r[0] for r in rows], float), np.array([r[1 : 1 + len(names)] for r in rows], float)
    mean, sd = x.mean(0), x.std(0)
    coef = dict(zip(fit["features_selected"], fit["coef_nonzero"], strict=True))
    w = np.array([coef.get(n, 0.0) for n in names])
    gap = y - 1 / (1 + np.exp(-(fit["intercept"] + x @ w)))
    z = (x - mean) / np.where(sd > 0, sd, 1)
    slope, ws = (z * gap[:, None]).mean(0) - lam * (1 - alpha) * w * sd, w * sd
    missed = np.where(ws != 0, abs(slope - lam * alpha * np.sign(ws)), np.maximum(abs(slope) - lam * alpha, 0))
    return max(abs(gap.mean()), missed.max())


@pytest.mark.parametrize(("alpha", "lam", "picked"), [(0.5, 0.1, ["a"]), (0.5, 1e-4, ["a", "b"]), (1.0, 0.05, ["a"]), (0.5, 10.0, [])])
def test_elastic_net_meets_optimality_conditions(spark, alpha, lam, picked):
    rows = made_up_rows()
    fit = fit_elastic_net_logistic(spark.createDataFrame(rows + INCOMPLETE, ROWS), "y", ["a", "b", "c"], alpha=alpha, lam=lam).first()
    assert (fit["features_selected"], fit["num_rows"], fit["converged"]) == (picked, len(rows), True)
    assert conditions(rows, fit, ["a", "b", "c"], alpha, lam) < 1e-8


def test_one_label_value_gives_no_fit(spark):
    for rows in ([], [(1, 1.0, 2.0, 3.0, "x"), (1, 2.0, 2.0, 3.0, "y")]):
        table = spark.createDataFrame(rows, ROWS)
        assert fit_elastic_net_logistic(table, "y", ["a"]).count() == 0
        assert fit_logistic_levels(table, "y", ["a"], "job").count() == 0


@pytest.mark.parametrize("jobs", [30, 2000])
def test_a_term_for_every_level(spark, jobs):
    rows = made_up_rows(jobs)
    out = fit_logistic_levels(spark.createDataFrame(rows + INCOMPLETE[:2], ROWS), "y", ["a", "c"], "job").collect()
    common = {r["feature"]: r["coef"] for r in out if r["feature"] != "job"}
    own = {r["job"]: r["coef"] for r in out if r["feature"] == "job"}
    counts = {r["job"]: r["num_rows"] for r in out if r["feature"] == "job"}
    assert common.keys() == {"intercept", "a", "c"} and len(out) == 3 + len(own) and common["c"] == 0
    a = np.array([r[1] for r in rows])
    a = (a - a.mean()) / a.std()
    gap = np.array([r[0] for r in rows]) - 1 / (1 + np.exp(-(common["intercept"] + common["a"] * a + np.array([own[r[4]] for r in rows]))))
    per_job, rows_of = defaultdict(float), defaultdict(int)
    for row, value in zip(rows, gap, strict=True):
        per_job[row[4]] += value
        rows_of[row[4]] += 1
    assert counts == rows_of
    assert abs(gap.sum()) < 1e-6 and abs(gap @ a - common["a"]) < 1e-6
    assert max(abs(per_job[j] - own[j]) for j in own) < 1e-6
