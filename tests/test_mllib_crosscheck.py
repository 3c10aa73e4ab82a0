"""Our fits against Spark MLlib's estimators on the same rows."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from statframe.operators.linear import fit_ols
from statframe.operators.logistic import fit_logistic
from statframe.plans import census, patients


def test_ols_matches_linear_regression(spark, data_dir):
    rows = census.census(spark, str(data_dir / "sf0.01")).select("earns", *census.FEATURES).dropna()
    ours = fit_ols(rows, "earns", census.FEATURES).first()
    data = VectorAssembler(inputCols=census.FEATURES, outputCol="x").transform(rows.withColumn("earns", rows.earns.cast("double")))
    model = LinearRegression(featuresCol="x", labelCol="earns", solver="normal", regParam=0.0, standardization=False).fit(data)
    theirs = [model.intercept, *model.coefficients.toArray()]
    assert np.allclose(ours.coef, theirs, rtol=1e-7)
    s = model.summary
    se = [s.coefficientStandardErrors[-1], *s.coefficientStandardErrors[:-1]]
    pv = [s.pValues[-1], *s.pValues[:-1]]
    assert np.allclose(ours.std_err, se, rtol=1e-6)
    assert np.allclose(ours.p_values, pv, rtol=1e-4, atol=1e-12)
    assert ours.r2 == pytest.approx(s.r2, rel=1e-8)


def test_logistic_matches_binomial_glm(spark, data_dir):
    rows = patients.patients(spark, str(data_dir / "sf0.01")).select("second_attack", *patients.FEATURES).dropna()
    ours = fit_logistic(rows, "second_attack", patients.FEATURES).first()
    data = VectorAssembler(inputCols=patients.FEATURES, outputCol="x").transform(
        rows.withColumn("second_attack", rows.second_attack.cast("double"))
    )
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="x", labelCol="second_attack",
                                      maxIter=50, tol=1e-12).fit(data)
    theirs = [glm.intercept, *glm.coefficients.toArray()]
    assert np.allclose(ours.coef, theirs, rtol=1e-6)
    s = glm.summary
    se = [s.coefficientStandardErrors[-1], *s.coefficientStandardErrors[:-1]]
    assert np.allclose(ours.std_err, se, rtol=1e-5)
