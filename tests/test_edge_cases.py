"""Empty inputs and other degenerate cases across the operators."""

import pytest
from pyspark.sql import functions as F

from statframe.operators.elastic_net import fit_elastic_net
from statframe.operators.indexing import dense_row_index
from statframe.operators.keys import key_violations
from statframe.operators.kmeans import kmeanspp
from statframe.operators.linear import fit_ols
from statframe.operators.logistic import fit_logistic
from statframe.operators.sampling import bootstrap_bags, bootstrap_sample
from statframe.operators.splitting import split_exact, split_seeded
from statframe.operators.tokens import tokenize
from tests.fixtures import KM_SAMPLE, KM_SCHEMA, frame


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], "k long, g string, y double, a double, b double, t string")


def test_empty_inputs(spark, empty):
    single = fit_ols(empty, "y", ["a", "b"]).collect()
    assert len(single) == 1 and single[0].coef == [0.0, 0.0, 0.0] and single[0].num_rows == 0
    assert single[0].std_err is None and single[0].r2 is None
    assert fit_ols(empty, "y", ["a", "b"], ["g"]).count() == 0
    assert fit_elastic_net(empty, "y", ["a", "b"]).count() == 0
    assert fit_logistic(empty.withColumn("y", F.col("y").cast("int")), "y", ["a", "b"]).first().num_rows == 0
    assert dense_row_index(empty).count() == 0
    assert bootstrap_sample(empty).count() == 0
    assert bootstrap_bags(empty, 5, 3).count() == 0
    assert split_seeded(empty, ["k"]).count() == 0
    assert split_exact(empty, ["k"]).count() == 0
    assert key_violations(empty, "k").count() == 0
    assert tokenize(empty, "k", "t").count() == 0
    assert kmeanspp(spark.createDataFrame([], "v array<double>"), "v", 2, 3)["num_iterations"] == 0


def test_constant_and_all_null_features(spark):
    rows = [(float(i), 1.0, None, float(i % 4)) for i in range(20)]
    df = spark.createDataFrame(rows, "y double, c double, n double, x double")
    m = fit_ols(df, "y", ["c", "x"]).first()
    assert m.num_rows == 20 and m.rank == 2 and m.std_err is not None
    # the constant column and the intercept share the level: minimum norm splits it equally
    assert m.coef[0] == pytest.approx(m.coef[1], rel=1e-9)
    assert fit_ols(df, "y", ["n"]).first().num_rows == 0


def test_kmeans_objective_never_rises(spark):
    df = frame(spark, KM_SAMPLE, KM_SCHEMA)
    objectives = [kmeanspp(df, "points", 3, 13, key="pid", seed=7, max_iter=r)["objective"] for r in range(0, 5)]
    assert all(b <= a + 1e-9 * a for a, b in zip(objectives, objectives[1:]))


def test_scoring_with_unusable_model_predicts_null(spark):
    from statframe.operators.linear import linear_score

    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert df.select(linear_score(None, ["a", "b"]).alias("p")).first().p is None
    assert df.select(linear_score([1.0, None, 2.0], ["a", "b"]).alias("p")).first().p is None
    assert df.select(linear_score([1.0, 3.0, 2.0], ["a", "b"]).alias("p")).first().p == 8.0
