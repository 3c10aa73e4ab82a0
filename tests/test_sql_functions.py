import pytest

from statframe.functions.sql import register_functions
from tests.fixtures import ARRAYS, ARRAYS_SCHEMA, HOUSES, HOUSES_SCHEMA, frame


def test_named_functions(spark):
    register_functions(spark)
    frame(spark, ARRAYS, ARRAYS_SCHEMA).createOrReplaceTempView("array_tbl")
    rows = spark.sql(
        "SELECT id, array_mean(array1) AS m, array_stddev(array1) AS s, array_add(array1, array2) AS ad,"
        " array_sub(array1, array2) AS sb, squared_dist(array1, array2) AS d FROM array_tbl ORDER BY id"
    ).collect()
    assert rows[0].m == 5.0 and rows[0].s == pytest.approx(2.738613, rel=1e-6) and rows[0].ad == [10] * 9
    assert rows[1].s == pytest.approx(32.378405, rel=1e-6) and rows[0].d == 240.0
    frame(spark, HOUSES, HOUSES_SCHEMA).createOrReplaceTempView("houses")
    r = spark.sql("SELECT coord_r(tax, size) AS r, coord_py(tax, size) AS p FROM houses WHERE id = 1").first()
    assert (r.r, r.p) == ("(590, 770)", "(590.0, 770.0)")
    total = spark.sql("SELECT array_pair_sum(collect_list(tax), collect_list(bedroom)) AS t FROM houses").first().t
    assert total == 23331.0
    plan = spark.sql("SELECT coord_r(tax, size) FROM houses")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
