import numpy as np
import pytest

from statframe.operators.elastic_net import elastic_net_objective, elastic_net_report, fit_elastic_net, fit_elastic_net_path, solve_elastic_net
from statframe.operators.linear import design_moments, moments_of
from tests.fixtures import HOUSES, HOUSES_SCHEMA, frame


def test_houses_known_values(spark):
    m = fit_elastic_net(frame(spark, HOUSES, HOUSES_SCHEMA), "price", ["tax", "bath", "size"], alpha=0.5, lam=0.1).first()
    assert m.features_selected == ["tax", "bath", "size"]
    assert m.coef_nonzero == pytest.approx([27.694563, 11509.010, 49.094551], rel=1e-5)
    assert m.intercept == pytest.approx(-11145.504, rel=1e-5)


def test_minimum_and_selection_on_scaled_problem(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        a, b, c = rng.normal(size=3)
        rows.append((float(2.0 * a + 0.05 * b + rng.normal() * 0.5), float(a), float(b), float(c), 1.0))
    df = spark.createDataFrame(rows, "y double, a double, b double, c double, k double")
    mom = design_moments(df, "y", ["a", "b", "c", "k"]).first().asDict()
    n, mean, cov = moments_of(mom, 5)
    alpha, lam = 0.9, 0.3
    w, b = solve_elastic_net(n, mean, cov, alpha, lam)
    best = elastic_net_objective(n, mean, cov, w, b, alpha, lam)
    for _ in range(200):
        w2 = w + rng.normal(size=4) * 1e-3 * (w != 0)
        w2[3] = 0.0
        b2 = mean[0] - mean[1:] @ w2
        assert elastic_net_objective(n, mean, cov, w2, b2, alpha, lam) >= best - 1e-12 * abs(best)
    assert w[3] == 0.0  # constant feature
    model = fit_elastic_net(df, "y", ["a", "b", "c", "k"], alpha=alpha, lam=lam).first()
    assert "k" not in model.features_selected and "a" in model.features_selected


def test_report_rows_are_distinct(spark):
    model = fit_elastic_net(frame(spark, HOUSES, HOUSES_SCHEMA), "price", ["tax", "bath", "size"])
    rep = {r.attributes: r.coef for r in elastic_net_report(model).collect()}
    assert set(rep) == {"tax", "bath", "size", "intercept"}


def test_one_row_group_is_its_price(spark):
    fits = {r.bedroom: r for r in fit_elastic_net(frame(spark, HOUSES, HOUSES_SCHEMA), "price", ["tax", "bath", "size"], ["bedroom"]).collect()}
    assert fits[4].features_selected == [] and fits[4].intercept == pytest.approx(240000.0)


def test_path_starts_where_the_last_feature_goes_and_ends_at_the_plain_fit(spark):
    df = frame(spark, HOUSES, HOUSES_SCHEMA)
    rows = fit_elastic_net_path(df, "price", ["tax", "bath", "size"]).collect()
    steps = {s: [r for r in rows if r.step == s] for s in (1, 2, 3)}
    assert len(rows) == 9 and all(r.coef == 0.0 for r in steps[1])
    first, middle, last = (steps[s][0]["lambda"] for s in (1, 2, 3))
    assert last == 0.1 and middle / first == pytest.approx(last / middle)
    just_below = fit_elastic_net(df, "price", ["tax", "bath", "size"], lam=first * 0.9999).first()
    assert len(just_below.features_selected) == 1
    plain = fit_elastic_net(df, "price", ["tax", "bath", "size"], lam=0.1).first()
    assert [r.coef for r in steps[3]] == plain.coef_nonzero and steps[3][0].intercept == plain.intercept


def test_path_of_constant_features_or_no_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "y double, x double")
    assert [tuple(r) for r in fit_elastic_net_path(df, "y", ["x"]).collect()] == [(1, 0.1, "x", 0.0, 2.0)]
    assert fit_elastic_net_path(df.where("y is null"), "y", ["x"]).count() == 0


def test_unscaled_penalty_meets_its_optimality_conditions(spark):
    """The slope of the squared error equals that of a penalty on the coefficients as they are."""
    draw = np.random.default_rng(9)
    x = np.column_stack([draw.normal(3, 40, 400), draw.normal(0, 0.02, 400), np.full(400, 2.0)])
    y = 5 + 0.3 * x[:, 0] + 4 * x[:, 1] + draw.normal(0, 1, 400)
    table = spark.createDataFrame([(float(a), *map(float, r)) for a, r in zip(y, x, strict=True)], "y double, a double, b double, c double")
    fit = fit_elastic_net(table, "y", ["a", "b", "c"], alpha=0.5, lam=0.1, standardise=False).first()
    coef = dict(zip(fit["features_selected"], fit["coef_nonzero"], strict=True))
    assert list(coef) == ["a"]
    residual = y - fit["intercept"] - x[:, 0] * coef["a"]
    assert abs(residual.mean()) < 1e-9
    assert abs((x[:, 0] * residual).mean() - 0.05 * coef["a"] - 0.05) < 1e-6
    assert abs((x[:, 1] * residual).mean()) <= 0.05
