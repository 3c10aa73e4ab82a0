"""Plan-shape checks and property tests."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statframe.operators.indexing import dense_row_index
from statframe.operators.linear import design_moments, linear_score
from statframe.operators.splitting import kth_smallest_bits
from statframe.operators.tokens import tokenize
from statframe.plans import census


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_stays_in_the_jvm(spark, data_dir):
    rows = census.census(spark, str(data_dir / "sf0.001"))
    scored = rows.withColumn("predict", linear_score([1.0, 2.0, 3.0, 4.0], census.FEATURES))
    plan = _plan(scored)
    assert "Python" not in plan and "Exchange" not in plan and "*(1) Project" in plan


def test_moment_fit_is_one_shuffle_and_prunes_columns(spark, data_dir):
    rows = census.census(spark, str(data_dir / "sf0.001"))
    plan = _plan(design_moments(rows, "earns", census.FEATURES, ["state"]))
    assert plan.count("Exchange") == 1
    assert "occupation" not in plan.split("FileScan")[1].split("\n")[0]


def test_tokenizing_needs_no_shuffle(spark, data_dir):
    rows = spark.read.parquet(str(data_dir / "sf0.001" / "sentences.parquet"))
    assert "Exchange" not in _plan(tokenize(rows, "sentence_id", "words"))


def test_dense_index_moves_no_data_row(spark, data_dir):
    rows = census.census(spark, str(data_dir / "sf0.001"))
    plan = _plan(dense_row_index(rows))
    # the only single-partition exchange carries the per-partition counts
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    single = plan.split("Exchange SinglePartition")
    assert len(single) == 2 and "HashAggregate" in single[1].split("\n")[1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=(1 << 20) - 1), min_size=1, max_size=60), st.data())
def test_kth_smallest_property(spark, values, data):
    k = data.draw(st.integers(min_value=1, max_value=len(values)))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    value, below = kth_smallest_bits(df, "v", k, bits=20)
    ordered = sorted(values)
    assert value == ordered[k - 1] and below == sum(1 for v in values if v < value)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=30), min_size=1, max_size=8))
def test_case_change_only_changes_case(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, words string")
    upper = df.withColumn("words", F.upper("words"))
    a = Counter((r.id, r.word.upper()) for r in tokenize(df, "id", "words").collect())
    b = Counter((r.id, r.word) for r in tokenize(upper, "id", "words").collect())
    # upper-casing can change length (e.g. 'ß' -> 'SS'); compare only where it does not
    same = all(len(t) == len(t.upper()) for t in texts)
    if same:
        assert sum(a.values()) == sum(b.values())


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=80),
    st.floats(min_value=0.0, max_value=1.0),
    st.integers(min_value=1, max_value=4),
)
def test_exact_split_count_property(spark, keys, fraction, parts):
    from statframe.operators.splitting import split_exact

    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    labels = Counter(r.train_test for r in split_exact(df, ["k"], fraction, seed=3).collect())
    assert labels["train"] == int(fraction * len(keys)) and labels["train"] + labels["test"] == len(keys)


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=0, max_value=120), st.integers(min_value=1, max_value=6))
def test_dense_index_property(spark, n, parts):
    df = spark.range(n).repartition(parts)
    assert sorted(r.rownum for r in dense_row_index(df).collect()) == list(range(1, n + 1))


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=1, max_value=40), st.integers(min_value=1, max_value=12), st.integers(min_value=1, max_value=9))
def test_bag_size_property(spark, n, bags, size):
    from statframe.operators.sampling import bootstrap_bags

    cand = spark.range(n).withColumnRenamed("id", "x")
    rows = bootstrap_bags(cand, bags, size, seed=1).collect()
    per_bag = Counter(r.groupnum for r in rows)
    assert set(per_bag) == set(range(bags)) and set(per_bag.values()) == {size}
    carried = {}
    for r in rows:
        assert 1 <= r.rownum <= n and carried.setdefault(r.rownum, r.x) == r.x


_series = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000)), max_size=8))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_series, _series), min_size=1, max_size=12))
def test_array_functions_match_brute_force(spark, pairs):
    import math

    from statframe.functions import arrays as A

    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a array<int>, b array<int>")
    got = df.select(
        "i", A.array_mean("a").alias("mean"), A.array_stddev("a").alias("sd"), A.array_min("a").alias("mn"),
        A.array_add("a", "b").alias("add"), A.squared_distance("a", "b").alias("sq"),
    ).orderBy("i").collect()
    for row, (a, b) in zip(got, pairs):
        vals = [v for v in (a or []) if v is not None]
        assert row.mn == (min(vals) if vals else None)
        assert (row.mean is None) == (not vals) and (not vals or math.isclose(row.mean, sum(vals) / len(vals)))
        if len(vals) > 1:
            m = sum(vals) / len(vals)
            assert math.isclose(row.sd, math.sqrt(sum((v - m) ** 2 for v in vals) / (len(vals) - 1)), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert row.sd is None
        same = a is not None and b is not None and len(a) == len(b)
        want_add = [None if x is None or y is None else x + y for x, y in zip(a, b)] if same else None
        assert row.add == want_add
        full = same and None not in a and None not in b
        assert row.sq == (float(sum((x - y) ** 2 for x, y in zip(a, b))) if full else None)
