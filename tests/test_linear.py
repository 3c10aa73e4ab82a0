import numpy as np
import pytest

from statframe.operators.distributions import student_t_two_sided
from statframe.operators.linear import fit_ols, summary_row, term_report
from tests.fixtures import HOUSES, HOUSES_SCHEMA, frame

FEATURES = ["tax", "bath", "size"]


def close(a, b, rel=1e-5):
    return a == pytest.approx(b, rel=rel)


def test_houses_overall(spark):
    m = fit_ols(frame(spark, HOUSES, HOUSES_SCHEMA), "price", FEATURES).first()
    assert close(m.coef, [-12849.417, 28.961392, 10181.629, 50.516895])
    assert close(m.std_err, [33453.034, 15.899210, 19437.771, 32.928023])
    assert close(m.t_stats, [-0.384103, 1.821562, 0.523806, 1.534161])
    assert close(m.p_values, [0.708223, 0.0958006, 0.610804, 0.153235])
    assert close(m.r2, 0.768578)
    assert m.num_rows == 15


def test_houses_by_bedroom_keeps_one_row_group(spark):
    fits = {r.bedroom: r for r in fit_ols(frame(spark, HOUSES, HOUSES_SCHEMA), "price", FEATURES, ["bedroom"]).collect()}
    assert close(fits[2].coef, [-84242.035, 55.443014, -78966.975, 225.61191])
    assert close(fits[2].p_values, [0.250805, 0.216051, 0.180704, 0.136272])
    assert close(fits[3].coef, [-88155.829, 27.196644, 41404.029, 62.637521])
    assert close(fits[4].coef, [0.01125360, 41.413255, 0.02250720, 31.397550])
    assert fits[4].std_err is None and fits[4].p_values is None and fits[4].num_rows == 1


def test_report_keeps_undefined_rows(spark):
    fit = fit_ols(frame(spark, HOUSES, HOUSES_SCHEMA), "price", FEATURES, ["bedroom"])
    rep = term_report(fit, ["intercept", "tax", "bath", "size"], ["bedroom"]).where("bedroom = 4").collect()
    assert sorted(r.attribute for r in rep) == ["bath", "intercept", "size", "tax"]
    assert all(r.p_values is None for r in rep)


def test_against_numpy_with_nulls_and_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        for _ in range(200):
            x1, x2 = rng.normal(size=2) * [1.0, 1000.0]
            y = 3.0 + 2.0 * x1 - 0.004 * x2 + rng.normal() + g
            rows.append((g, float(y), float(x1), float(x2)))
    rows += [(0, None, 1.0, 2.0), (1, 1.0, None, 2.0), (None, 5.0, 1.0, 1.0), (None, 6.0, 2.0, 1.5), (None, 4.0, 0.5, 7.0)]
    df = spark.createDataFrame(rows, "g int, y double, x1 double, x2 double")
    got = {r.g: r for r in fit_ols(df, "y", ["x1", "x2"], ["g"]).collect()}
    for g in [0, 1, 2, None]:
        sub = np.array([r[1:] for r in rows if r[0] == g and None not in r[1:]])
        x = np.column_stack([np.ones(len(sub)), sub[:, 1:]])
        coef, rss, *_ = np.linalg.lstsq(x, sub[:, 0], rcond=None)
        assert np.allclose(got[g].coef, coef, rtol=1e-8, atol=1e-9)
        assert got[g].num_rows == len(sub)
        if len(sub) > 3:
            s2 = rss[0] / (len(sub) - 3)
            se = np.sqrt(s2 * np.diag(np.linalg.inv(x.T @ x)))
            assert np.allclose(got[g].std_err, se, rtol=1e-7)


def test_collinear_feature_gets_minimum_norm(spark):
    rows = [(float(i), float(i % 3), 2.0 * float(i % 3), 5.0 + i % 3 + 0.1 * i) for i in range(30)]
    df = spark.createDataFrame(rows, "i double, a double, b double, y double")
    m = fit_ols(df, "y", ["a", "b", "i"]).first()
    x = np.array([[1.0, r[1], r[2], r[0]] for r in rows])
    y = np.array([r[3] for r in rows])
    assert np.allclose(m.coef, np.linalg.pinv(x) @ y, rtol=1e-7, atol=1e-9)
    lm = fit_ols(df, "y", ["a", "b", "i"], estimable_only=True).first()
    assert lm.terms == [0, 1, 3]


def test_result_independent_of_partitioning(spark):
    df = frame(spark, HOUSES * 20, HOUSES_SCHEMA)
    a = fit_ols(df.repartition(1), "price", FEATURES).first()
    b = fit_ols(df.repartition(17, "id"), "price", FEATURES).first()
    assert np.allclose(a.coef, b.coef, rtol=1e-10) and np.allclose(a.p_values, b.p_values, rtol=1e-8)


def test_summary_counts_skipped_rows(spark):
    rows = HOUSES + [(16, None, 2, 1.0, 1000, 500, 1), (17, 100, None, 1.0, None, 500, 1)]
    fit = fit_ols(frame(spark, rows, HOUSES_SCHEMA), "price", FEATURES, ["bedroom"], keep_empty=True)
    s = summary_row(fit, "linregr", "price", ["intercept", *FEATURES], "bedroom").first()
    assert (s.n_groups, s.rows_used, s.rows_skipped) == (3, 15, 2)


def test_student_t_tail():
    assert student_t_two_sided(-0.384103, 11) == pytest.approx(0.708223, rel=1e-5)
    assert student_t_two_sided(2.0, 1e9) == pytest.approx(0.0455003, rel=1e-5)
    assert student_t_two_sided(1.0, 1) == pytest.approx(0.5, rel=1e-12)


def test_wide_design_matches_numpy(spark, monkeypatch):
    import statframe.operators.linear as linear

    rng = np.random.default_rng(11)
    rows = []
    for g in ("a", "b"):
        for _ in range(300):
            x = rng.normal(size=5) * [1, 10, 100, 0.1, 1] + [0, 5, 1000, 0, 0]
            rows.append((g, float(1 + x @ [1, -2, 0.01, 30, 0.5] + rng.normal()), *map(float, x)))
    rows.append(("a", None, 1.0, 2.0, 3.0, 4.0, 5.0))
    df = spark.createDataFrame(rows, "g string, y double, a double, b double, c double, d double, e double")
    narrow = {r.g: r for r in fit_ols(df, "y", list("abcde"), ["g"]).collect()}
    monkeypatch.setattr(linear, "WIDE_FEATURES", 2)
    wide = {r.g: r for r in fit_ols(df, "y", list("abcde"), ["g"]).collect()}
    for g in ("a", "b"):
        assert wide[g].num_rows == narrow[g].num_rows == 300
        assert np.allclose(wide[g].coef, narrow[g].coef, rtol=1e-9)
        assert np.allclose(wide[g].std_err, narrow[g].std_err, rtol=1e-9)
    single = fit_ols(df, "y", list("abcde")).first()
    assert single.num_rows == 600 and single.rows_total == 601


def test_without_intercept_against_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 2)) * [1.0, 50.0] + [3.0, -20.0]
    y = x @ [2.0, 0.3] + 1.5 + rng.normal(size=80)
    df = spark.createDataFrame([(float(v), float(a), float(b)) for v, (a, b) in zip(y, x)], "y double, a double, b double")
    m = fit_ols(df, "y", ["a", "b"], intercept=False).first()
    coef, rss = np.linalg.lstsq(x, y, rcond=None)[:2]
    std_err = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss[0] / 78)
    assert close(m.coef, list(coef), 1e-9) and close(m.std_err, list(std_err), 1e-9)
    assert close(m.r2, 1 - rss[0] / (y @ y), 1e-9) and m.rank == 2


def test_without_intercept_of_repeated_feature_and_of_no_rows(spark):
    df = spark.createDataFrame([(2.0, 1.0, 1.0), (4.0, 2.0, 2.0), (6.0, 3.0, 3.0)], "y double, a double, b double")
    assert close(fit_ols(df, "y", ["a", "b"], intercept=False).first().coef, [1.0, 1.0], 1e-9)
    assert fit_ols(df.where("y is null"), "y", ["a", "b"], intercept=False).first().coef == [0.0, 0.0]
