"""Logistic regression without a common constant, and average effects, against direct calculations."""

import numpy as np
import pytest

from statframe.operators.effects import average_effect
from statframe.operators.logistic import fit_logistic
from statframe.plans import patients

ROWS = "y int, t int, a double, b double"


def made_up_rows():
    draw = np.random.default_rng(6)
    rows = []
    for _ in range(900):
        t, a, b = int(draw.integers(0, 2)), float(draw.normal(50, 10)), float(draw.normal())
        rows.append((int(draw.random() < 1 / (1 + np.exp(1.5 + t - 0.04 * a))), t, a, b))
    return rows


def newton(x, y):
    coef = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coef))
        information = (x * (p * (1 - p))[:, None]).T @ x
        coef = coef + np.linalg.solve(information, x.T @ (y - p))
    return coef, np.linalg.inv(information)


@pytest.mark.parametrize("copies", [1, 14])
def test_fit_without_intercept(spark, copies):
    """With 14 copies of each feature, the fit takes its path for many features."""
    rows = made_up_rows()
    table = spark.createDataFrame(rows + [(None, 1, 1.0, 1.0), (1, 1, None, 1.0)], ROWS)
    names = [f"{c}{i}" for i in range(copies) for c in "ab"]
    table = table.withColumns({n: table[n[0]] for n in names})
    got = fit_logistic(table, "y", names, intercept=False).first()
    data = np.array([r for r in rows], float)
    coef, covariance = newton(data[:, 2:], data[:, 0])
    np.testing.assert_allclose(np.array(got["coef"]).reshape(copies, 2).sum(0), coef, rtol=1e-6)
    assert got["converged"] and got["num_rows"] == len(rows) and len(got["coef"]) == 2 * copies
    if copies == 1:
        np.testing.assert_allclose(got["std_err"], np.sqrt(np.diag(covariance)), rtol=1e-4)


def test_average_effect_equals_direct_calculation(spark):
    rows = made_up_rows()
    data = np.array(rows, float)
    x = np.column_stack([np.ones(len(data)), data[:, 1:3]])
    coef, covariance = newton(x, data[:, 0])
    on, off = x.copy(), x.copy()
    on[:, 1], off[:, 1] = 1, 0
    risks = [1 / (1 + np.exp(-z @ coef)) for z in (on, off)]
    slope = (on * (risks[0] * (1 - risks[0]))[:, None] - off * (risks[1] * (1 - risks[1]))[:, None]).mean(0)
    got = average_effect(spark.createDataFrame([*rows, (1, None, 3.0, 1.0)], ROWS), coef, ["t", "a"], "t")
    np.testing.assert_allclose([got["risk_with"], got["risk_without"], got["std_error"], got["num_rows"]], [risks[0].mean(), risks[1].mean(), np.sqrt(slope @ covariance @ slope), len(rows)], rtol=1e-6)
    assert average_effect(spark.createDataFrame([], ROWS), coef, ["t", "a"], "t") is None


def test_arms_agree_with_the_common_constant(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    arms = {r["attribute"]: r for r in patients.heart_attack_arm_baselines(spark, folder).collect()}
    common = {r["attribute"]: r["coefficient"] for r in patients.heart_attack_logistic_report(spark, folder).collect()}
    assert arms["treated"]["coefficient"] - arms["untreated"]["coefficient"] == pytest.approx(common["treatment"], rel=1e-6)
    assert arms["trait_anxiety"]["coefficient"] == pytest.approx(common["trait_anxiety"], rel=1e-6) and arms["treated"]["converged"]
    effect = patients.heart_attack_treatment_effect(spark, folder).first()
    assert effect["risk_difference"] == effect["risk_treated"] - effect["risk_untreated"] < 0 < effect["std_error"]
