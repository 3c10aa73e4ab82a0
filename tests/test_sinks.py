"""Write-and-read round trips of the table writers."""

from pyspark.sql import types as T

from statframe.sources import append_by_position, save_table
from tests.fixtures import HOUSES, HOUSES_SCHEMA, frame


def test_save_table_round_trip_and_replace(spark):
    df = frame(spark, HOUSES, HOUSES_SCHEMA)
    back = save_table(df, "round_trip_case")
    assert sorted(map(tuple, back.collect())) == sorted(HOUSES)
    again = save_table(df.limit(3), "round_trip_case")
    assert again.count() == 3  # an earlier table of the same name is replaced


def test_append_by_position_ignores_names(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.StringType())])
    ids = spark.createDataFrame([(1, "a"), (2, "b")], "whatever long, other string")
    out = append_by_position(spark, ids, "position_case", schema)
    assert out.columns == ["id", "label"] and sorted(map(tuple, out.collect())) == [(1, "a"), (2, "b")]
    out = append_by_position(spark, ids, "position_case", schema)
    assert out.count() == 2  # a rerun starts from a fresh table


def test_distribute_by_keeps_keys_whole(spark):
    rows = [(i % 5, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(7)
    back = save_table(df, "placed_case", distribute_by=["g"])
    files = back.inputFiles()
    seen = {}
    for f in files:
        for r in spark.read.parquet(f).select("g").distinct().collect():
            seen.setdefault(r.g, set()).add(f)
    assert all(len(v) == 1 for v in seen.values()) and back.count() == 200
