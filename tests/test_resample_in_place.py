"""A full-size bootstrap that repeats rows where they lie."""

from collections import Counter

import numpy as np
import pytest

from statframe.operators.indexing import dense_row_index
from statframe.operators.sampling import resample_in_place


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("made-up") / "rows")
    spark.range(4000).selectExpr("id", "CASE WHEN id % 7 > 0 THEN cast(id AS string) END AS name").repartition(9).write.parquet(path)
    return spark.read.parquet(path)


def test_rows_are_drawn_uniformly_and_as_numbered(table):
    numbers = {r["rownum"]: (r["id"], r["name"]) for r in dense_row_index(table).collect()}
    times = np.zeros(4000)
    for seed in range(8):
        drawn = resample_in_place(table, seed).collect()
        assert len(drawn) == 4000 and all(numbers[r["rownum"]] == (r["id"], r["name"]) for r in drawn)
        for number, count in Counter(r["rownum"] for r in drawn).items():
            times[number - 1] += count
    # Chi-squared with 3,999 degrees of freedom: within five standard deviations of its mean.
    assert abs(((times - 8) ** 2 / 8).sum() - 3999) < 5 * np.sqrt(2 * 3999)


def test_seed_decides_and_no_row_is_shuffled(table):
    first, again, other = (Counter(r["id"] for r in resample_in_place(table, seed).collect()) for seed in (1, 1, 2))
    assert first == again != other
    assert "Exchange" not in resample_in_place(table)._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert resample_in_place(spark.createDataFrame([], "id int")).count() == 0
