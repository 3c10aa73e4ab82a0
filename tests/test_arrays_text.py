import pytest
from pyspark.sql import functions as F

from statframe.functions import arrays as A
from statframe.functions.formatting import coord_text
from statframe.operators.tokens import pos_tag, tokenize
from tests.fixtures import ARRAYS, ARRAYS_SCHEMA, TEXTS, frame


def test_array_statistics(spark):
    df = frame(spark, ARRAYS, ARRAYS_SCHEMA)
    rows = df.select("id", A.array_min("array1").alias("mn"), A.array_max("array1").alias("mx"),
                     A.array_mean("array1").alias("mean"), A.array_stddev("array1").alias("sd")).orderBy("id").collect()
    assert (rows[0].mn, rows[0].mx, rows[0].mean) == (1, 9, 5.0) and rows[0].sd == pytest.approx(2.738613, rel=1e-6)
    assert (rows[1].mn, rows[1].mx) == (0, 99) and rows[1].mean == pytest.approx(12.888889, rel=1e-6)
    assert rows[1].sd == pytest.approx(32.378405, rel=1e-6)


def test_array_edge_cases(spark):
    rows = [(1, [1, None, 3], [1, 1, 1]), (2, [], []), (3, None, [1]), (4, [5], [1, 2]), (5, [None], [None])]
    df = spark.createDataFrame(rows, "id int, a array<int>, b array<int>")
    got = {r.id: r for r in df.select(
        "id", A.array_mean("a").alias("mean"), A.array_stddev("a").alias("sd"), A.array_add("a", "b").alias("s"),
        A.array_sub("a", "b").alias("d"), A.squared_distance("a", "b").alias("q"), A.array_min("a").alias("mn"),
    ).collect()}
    assert got[1].mean == 2.0 and got[1].s == [2, None, 4] and got[1].q is None
    assert got[2].mean is None and got[2].sd is None and got[2].s == [] and got[2].q == 0.0
    assert got[3].s is None and got[4].s is None and got[4].q is None and got[4].sd is None
    assert got[5].mn is None and got[5].mean is None


def test_add_is_exact_in_bigint(spark):
    df = spark.createDataFrame([([2147483647], [2147483647])], "a array<int>, b array<int>")
    assert df.select(A.array_add("a", "b")).first()[0] == [4294967294]


def test_tokens_of_demo_texts(spark):
    df = spark.createDataFrame(TEXTS, "id int, words string")
    toks = [tuple(r) for r in tokenize(df, "id", "words").orderBy("id", "position").collect()]
    assert toks[:6] == [(1, 0, "At"), (1, 1, "eight"), (1, 2, "o'clock"), (1, 3, "on"), (1, 4, "Thursday"), (1, 5, "morning")]
    assert (1, 7, "didn't") in toks and len([t for t in toks if t[0] == 2]) == 9


def test_tokens_unicode_and_separators(spark):
    # made-up text covering scripts, curly apostrophes, emoji and white space
    text = "Ça va\tбыстро λόγος 数据 rock’n’roll 'quoted' it''s 😀emoji é x_y 42nd"
    rows = [(1, text), (2, None), (3, "   "), (4, "")]
    df = spark.createDataFrame(rows, "id int, words string")
    words = [r.word for r in tokenize(df, "id", "words").orderBy("position").collect()]
    assert words == ["Ça", "va", "быстро", "λόγος", "数据", "rock’n’roll", "quoted", "it", "s", "emoji", "é", "x", "y", "42nd"]


def test_case_change_only_changes_case(spark):
    df = spark.createDataFrame(TEXTS, "id int, words string")
    low = tokenize(df.withColumn("words", F.lower("words")), "id", "words").orderBy("id", "position").collect()
    orig = tokenize(df, "id", "words").orderBy("id", "position").collect()
    assert [r.word.lower() for r in orig] == [r.word for r in low]


def test_pos_tags(spark):
    df = spark.createDataFrame(TEXTS, "id int, words string")
    tags = {r.word: r.pos for r in pos_tag(tokenize(df, "id", "words")).collect()}
    assert tags["the"] == "DT" and tags["in"] == "IN" and tags["Arthur"] == "NNP" and tags["leisurely"] == "RB"
    assert tags["didn't"] == "RB" and tags["o'clock"] == "NN"


def test_coordinate_text(spark):
    rows = [(590, 770), (100000, 1200000), (None, -5), (0, 123456), (-3000, 20)]
    df = spark.createDataFrame(rows, "x int, y int")
    out = df.select(coord_text("x", "y", "r").alias("r"), coord_text("x", "y", "py").alias("p")).collect()
    assert [r.r for r in out] == ["(590, 770)", "(1e+05, 1200000)", "(NA, -5)", "(0, 123456)", "(-3000, 20)"]
    assert [r.p for r in out] == ["(590.0, 770.0)", "(100000.0, 1200000.0)", "(None, -5.0)", "(0.0, 123456.0)", "(-3000.0, 20.0)"]
    big = spark.createDataFrame([(1e16, 2.5e17)], "x double, y double").select(coord_text("x", "y", "py")).first()[0]
    assert big == "(1e+16, 2.5e+17)"
