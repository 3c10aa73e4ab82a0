import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statframe.operators.indexing import dense_row_index, round_robin_groups
from statframe.operators.keys import key_violations
from statframe.operators.sampling import bootstrap_bags, bootstrap_sample, pack_bags
from statframe.operators.splitting import kth_smallest_bits, split_exact, split_seeded
from statframe.sources import write_sorted

CHI2_999 = {49: 85.351, 99: 148.230}


@pytest.fixture()
def multi_file_table(spark, scratch_dir):
    path = str(scratch_dir / "t")
    rows = [(i % 97, float(i), f"r{i % 13}") for i in range(1000)]
    spark.createDataFrame(rows, "k int, x double, s string").repartition(6).write.parquet(path)
    return spark.read.parquet(path)


def test_dense_index_is_complete_and_frozen(spark, multi_file_table):
    a = dense_row_index(multi_file_table)
    rows = a.select("rownum", "x").collect()
    assert sorted(r.rownum for r in rows) == list(range(1, 1001))
    again = {r.x: r.rownum for r in a.select("rownum", "x").collect()}
    assert {r.x: r.rownum for r in rows} == again


def test_round_robin_sizes(spark, multi_file_table):
    g = round_robin_groups(dense_row_index(multi_file_table), 7)
    sizes = Counter(r.groupnum for r in g.select("groupnum").collect())
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(7))


def test_bags_exact_size_repeatable_and_uniform(spark):
    cand = spark.createDataFrame([(i, i * 2) for i in range(50)], "x int, y int")
    bags = bootstrap_bags(cand, 500, 100, seed=1)
    per_bag = Counter(r.groupnum for r in bags.select("groupnum").collect())
    assert len(per_bag) == 500 and set(per_bag.values()) == {100}
    assert all(r.y == 2 * r.x for r in bags.collect())
    counts = Counter(r.rownum for r in bags.select("rownum").collect())
    expected = 500 * 100 / 50
    chi2 = sum((counts.get(i, 0) - expected) ** 2 / expected for i in range(1, 51))
    assert chi2 < CHI2_999[49]
    same = sorted((r.groupnum, r.rownum) for r in bootstrap_bags(cand.repartition(3), 500, 100, seed=1).collect())
    assert same == sorted((r.groupnum, r.rownum) for r in bags.collect())
    other = sorted((r.groupnum, r.rownum) for r in bootstrap_bags(cand, 500, 100, seed=2).collect())
    assert other != same


def test_packed_bags_stay_aligned(spark):
    cand = spark.createDataFrame([(i, None if i % 5 == 0 else i * 2) for i in range(30)], "x int, y int")
    packed = pack_bags(bootstrap_bags(cand, 20, 15, seed=0), ["x", "y"]).collect()
    assert len(packed) == 20
    for r in packed:
        assert len(r.x) == len(r.y) == 15
        assert all((y is None and x % 5 == 0) or y == 2 * x for x, y in zip(r.x, r.y))


def test_bootstrap_sample_size(spark):
    cand = spark.createDataFrame([(i,) for i in range(200)], "x int")
    s = bootstrap_sample(cand, seed=3)
    rows = s.collect()
    assert len(rows) == 200 and all(1 <= r.rownum <= 200 for r in rows)


def test_seeded_split_independent_of_partitioning(spark, multi_file_table):
    a = {(r.k, r.x): (r.random, r.train_test) for r in split_seeded(multi_file_table, ["k"], 0.8, seed=0).collect()}
    b = {(r.k, r.x): (r.random, r.train_test) for r in split_seeded(multi_file_table.repartition(11), ["k"], 0.8, seed=0).collect()}
    assert a == b
    by_key = {}
    for (k, _), (u, _) in a.items():
        by_key.setdefault(k, set()).add(u)
    assert all(len(v) == 1 for v in by_key.values())


def test_exact_split_counts_with_a_hot_key(spark):
    # a third of the rows are copies of one key, so the boundary falls inside it
    rows = [(7, "same")] * 334 + [(i, f"v{i}") for i in range(1000, 1666)]
    df = spark.createDataFrame(rows, "k int, v string")
    for parts in (1, 5):
        out = split_exact(df.repartition(parts), ["k"], 0.8, seed=0)
        labels = Counter(r.train_test for r in out.collect())
        assert labels["train"] == math.floor(0.8 * 1000) and labels["test"] == 200


@pytest.mark.parametrize("k", [1, 2, 17, 250, 500])
def test_kth_smallest_matches_sort(spark, k):
    vals = [(v * 7919) % 1000003 for v in range(500)] + [5] * 20
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    value, below = kth_smallest_bits(df, "v", k, bits=20)
    ordered = sorted(vals)
    assert value == ordered[k - 1] and below == sum(1 for v in vals if v < value)


def test_exact_split_mixes_copies_whatever_the_partitioning(spark):
    rows = [(i, f"v{i}") for i in range(300)] * 2 + [(i, f"v{i}") for i in range(1000, 1400)]
    df = spark.createDataFrame(rows, "k int, v string")
    results = [Counter(map(tuple, split_exact(df.repartition(p), ["k"], 0.8, seed=1).collect())) for p in (1, 7)]
    assert results[0] == results[1] and sum(results[0].values()) == 1000
    mixed = sum(results[0][i, f"v{i}", "train"] == 1 for i in range(300))
    assert 0.22 < mixed / 300 < 0.42  # 2 * 0.8 * 0.2 of the pairs
    assert split_exact(df.limit(100), ["k"], 0.29).where("train_test = 'train'").count() == 29


def test_key_violations_against_brute_force(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e"), (4, None), (4, None), (5, None)]
    got = {r.k: (r.num_rows, r.num_distinct) for r in key_violations(spark.createDataFrame(rows, "k int, v string"), "k").collect()}
    assert got == {1: (2, 1), 2: (2, 2), None: (2, 1), 4: (2, 1)}


def test_sorted_write_keeps_key_order_across_files(spark, scratch_dir):
    rows = [(None, "n")] + [(i % 50, f"v{i}") for i in range(500)] + [(3, "v3")] * 300
    df = spark.createDataFrame(rows, "k int, v string").repartition(5)
    # small input: keep the six range partitions instead of letting them coalesce
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = write_sorted(df, "sorted_case", [F.asc_nulls_last("k")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(f for f in spark.read.parquet(out.inputFiles()[0].rsplit("/", 1)[0]).inputFiles())
    seq = []
    hot_files = 0
    for f in files:
        part = [(r.position, r.k) for r in spark.read.parquet(f).collect()]
        hot_files += any(k == 3 for _, k in part)
        seq += part
    assert hot_files >= 2  # the key holding a third of the rows is split across tasks
    assert [p for p, _ in seq] == list(range(1, len(rows) + 1))
    keys = [k for _, k in seq]
    assert keys[-1] is None and keys[:-1] == sorted(keys[:-1])
