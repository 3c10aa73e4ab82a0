import pytest
from pyspark.sql import functions as F

from statframe.operators.logistic import fit_logistic, logistic_predict
from tests.fixtures import PATIENTS, PATIENTS_SCHEMA, frame


def test_patients_known_values(spark):
    m = fit_logistic(frame(spark, PATIENTS, PATIENTS_SCHEMA), "second_attack", ["treatment", "trait_anxiety"]).first()
    assert m.coef == pytest.approx([-6.363470, -1.024106, 0.1190449], rel=1e-5)
    assert m.std_err == pytest.approx([3.213905, 1.171080, 0.0549792], rel=1e-5)
    assert m.z_stats == pytest.approx([-1.979981, -0.874497, 2.165273], rel=1e-5)
    assert m.p_values == pytest.approx([0.0477057, 0.381848, 0.0303668], rel=1e-5)
    assert m.odds_ratios == pytest.approx([0.001723376, 0.359117, 1.126421], rel=1e-5)
    assert m.log_likelihood == pytest.approx(-9.410183, rel=1e-6)
    assert m.converged and m.num_rows == 20 and m.num_iterations <= 20


def test_training_accuracy(spark):
    df = frame(spark, PATIENTS, PATIENTS_SCHEMA)
    coef = fit_logistic(df, "second_attack", ["treatment", "trait_anxiety"]).first().coef
    pred = df.withColumn("p", logistic_predict(coef, ["treatment", "trait_anxiety"]))
    assert pred.agg(F.avg((F.col("p") == F.col("second_attack")).cast("int"))).first()[0] == pytest.approx(0.75)


def test_groups_match_separate_fits_and_flag_separation(spark):
    rows = [("a", *r[1:]) for r in PATIENTS] + [("b", *r[1:]) for r in PATIENTS[:7]]
    # group "sep": the label is 1 exactly when anxiety is above 60, so no finite maximum exists
    rows += [("sep", 1 if a > 60 else 0, t, a) for (_, _, t, a) in PATIENTS]
    rows += [("nulls", None, 1, 50), ("nulls", 1, None, 50)]
    df = spark.createDataFrame(rows, "g string, second_attack int, treatment int, trait_anxiety int")
    fits = {r.g: r for r in fit_logistic(df, "second_attack", ["treatment", "trait_anxiety"], ["g"]).collect()}
    single = fit_logistic(df.where("g = 'a'"), "second_attack", ["treatment", "trait_anxiety"]).first()
    assert fits["a"].coef == pytest.approx(single.coef, rel=1e-9)
    assert fits["sep"].converged is False
    assert fits["nulls"].num_rows == 0 and fits["nulls"].rows_total == 2


def test_skips_nulls(spark):
    rows = PATIENTS + [(21, None, 1, 50), (22, 1, None, 50), (23, 0, 1, None)]
    m = fit_logistic(frame(spark, rows, PATIENTS_SCHEMA), "second_attack", ["treatment", "trait_anxiety"]).first()
    assert m.num_rows == 20 and m.rows_total == 23


def test_wide_pass_matches_narrow(spark, monkeypatch):
    import numpy as np

    import statframe.operators.logistic as logistic

    rows = [("a", *r[1:]) for r in PATIENTS] + [("b", *r[1:]) for r in PATIENTS[:12]] + [("b", None, 1, 40)]
    df = spark.createDataFrame(rows, "g string, second_attack int, treatment int, trait_anxiety int")
    narrow = {r.g: r for r in fit_logistic(df, "second_attack", ["treatment", "trait_anxiety"], ["g"]).collect()}
    single_narrow = fit_logistic(df, "second_attack", ["treatment", "trait_anxiety"]).first()
    monkeypatch.setattr(logistic, "WIDE_FEATURES", 1)
    wide = {r.g: r for r in fit_logistic(df, "second_attack", ["treatment", "trait_anxiety"], ["g"]).collect()}
    single_wide = fit_logistic(df, "second_attack", ["treatment", "trait_anxiety"]).first()
    for g in ("a", "b"):
        assert np.allclose(wide[g].coef, narrow[g].coef, rtol=1e-9)
        assert (wide[g].num_rows, wide[g].rows_total, wide[g].converged, wide[g].num_iterations) == (
            narrow[g].num_rows, narrow[g].rows_total, narrow[g].converged, narrow[g].num_iterations)
    assert np.allclose(single_wide.std_err, single_narrow.std_err, rtol=1e-9)
