import pytest

from statframe.operators.elastic_net import fit_elastic_net
from statframe.operators.linear import fit_ols
from statframe.operators.logistic import fit_logistic

LARGE = 2**53 + 1


@pytest.mark.parametrize("fit", [fit_ols, fit_elastic_net, fit_logistic])
def test_null_beside_large_integer_keys(spark, fit):
    rows = [(g, name, (i * 7) % 2, float(i % 5)) for g, name in ((None, "a"), (3, None), (LARGE, "b"), (LARGE + 1, "b")) for i in range(30)]
    df = spark.createDataFrame(rows, "g long, name string, y int, x double")
    assert {(r.g, r.name, r.num_rows) for r in fit(df, "y", ["x"], ["g", "name"]).collect()} == {(None, "a", 30), (3, None, 30), (LARGE, "b", 30), (LARGE + 1, "b", 30)}
