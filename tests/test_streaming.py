import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators.linear import fit_ols
from statframe.operators.tokens import tokenize
from statframe.sources import SCHEMAS
from statframe.streaming.jobs import stream_linear_model, stream_tokens


def _split_into_files(spark, src, folder, parts):
    chunks = src.withColumn("__part", F.pmod(F.xxhash64(*src.columns), F.lit(parts))).persist()
    for p in range(parts):
        chunks.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(str(folder))
    chunks.unpersist()


def test_streamed_fit_equals_batch_and_resumes(spark, data_dir, scratch_dir):
    census = spark.read.schema(SCHEMAS["census_records"]).parquet(str(data_dir / "odd" / "census_records.parquet"))
    landing = scratch_dir / "landing"
    _split_into_files(spark, census.where("survey_year < 2022"), landing, 3)
    got = stream_linear_model(spark, str(landing), SCHEMAS["census_records"], "earns", ["hours", "bachelor", "married"],
                              "stream_case_model", max_files_per_trigger=1).first()
    want = fit_ols(census.where("survey_year < 2022"), "earns", ["hours", "bachelor", "married"]).first()
    assert got.num_rows == want.num_rows and np.allclose(got.coef, want.coef, rtol=1e-9)
    # more records arrive; a restart counts only them
    _split_into_files(spark, census.where("survey_year >= 2022"), landing, 2)
    got = stream_linear_model(spark, str(landing), SCHEMAS["census_records"], "earns", ["hours", "bachelor", "married"],
                              "stream_case_model", max_files_per_trigger=1).first()
    want = fit_ols(census, "earns", ["hours", "bachelor", "married"]).first()
    assert got.num_rows == want.num_rows and np.allclose(got.coef, want.coef, rtol=1e-9)
    assert np.allclose(got.p_values, want.p_values, rtol=1e-7)


def test_streamed_tokens_equal_batch(spark, data_dir, scratch_dir):
    sents = spark.read.schema(SCHEMAS["sentences"]).parquet(str(data_dir / "odd" / "sentences.parquet"))
    landing = scratch_dir / "landing"
    _split_into_files(spark, sents, landing, 4)
    got = stream_tokens(spark, str(landing), SCHEMAS["sentences"], "sentence_id", "words", "stream_case_tokens", max_files_per_trigger=1)
    again = stream_tokens(spark, str(landing), SCHEMAS["sentences"], "sentence_id", "words", "stream_case_tokens", max_files_per_trigger=1)
    want = tokenize(sents, "sentence_id", "words")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert again.count() == want.count()


def test_streams_over_different_sources_do_not_mix(spark, data_dir, scratch_dir):
    schema = SCHEMAS["census_records"]
    census = spark.read.schema(schema).parquet(str(data_dir / "odd" / "census_records.parquet"))
    first, second = scratch_dir / "first", scratch_dir / "second"
    _split_into_files(spark, census.where("survey_year < 2021"), first, 2)
    _split_into_files(spark, census.where("survey_year >= 2021"), second, 2)
    args = (schema, "earns", ["hours", "bachelor", "married"], "mixing_case_model")
    a1 = stream_linear_model(spark, str(first), *args).first()
    stream_linear_model(spark, str(second), *args).first()
    a2 = stream_linear_model(spark, str(first), *args).first()
    want = fit_ols(census.where("survey_year < 2021"), "earns", ["hours", "bachelor", "married"]).first()
    assert a1.num_rows == a2.num_rows == want.num_rows and np.allclose(a2.coef, want.coef, rtol=1e-9)


def test_grouped_stream_equals_grouped_batch(spark, data_dir, scratch_dir):
    census = spark.read.schema(SCHEMAS["census_records"]).parquet(str(data_dir / "odd" / "census_records.parquet"))
    landing = scratch_dir / "landing"
    _split_into_files(spark, census, landing, 3)
    got = {r.state: r for r in stream_linear_model(
        spark, str(landing), SCHEMAS["census_records"], "earns", ["hours", "bachelor", "married"], "grouped_case",
        groups=["state"], max_files_per_trigger=1).collect()}
    want = {r.state: r for r in fit_ols(census, "earns", ["hours", "bachelor", "married"], ["state"]).collect()}
    assert set(got) == set(want)
    for s in want:
        assert got[s].num_rows == want[s].num_rows
        assert np.allclose(got[s].coef, want[s].coef, rtol=1e-7, atol=1e-6)


def _reads(sink_frame):
    """How many source files each batch of the job behind a table has read."""
    root = sink_frame.inputFiles()[0].removeprefix("file://").split("/version=")[0]
    root = root if "/part-" not in root else root.rsplit("/", 1)[0]
    logs = [p for p in Path(f"{root}/_progress/sources/0").iterdir() if not p.name.startswith(".")]
    return sorted({json.loads(line)["path"] for p in logs for line in p.read_text().splitlines()[1:]}), sum(len(p.read_text().splitlines()) - 1 for p in logs)


def test_files_that_land_between_restarts_are_read_once(spark, data_dir, scratch_dir):
    sents = spark.read.schema(SCHEMAS["sentences"]).parquet(str(data_dir / "odd" / "sentences.parquet"))
    census = spark.read.schema(SCHEMAS["census_records"]).parquet(str(data_dir / "odd" / "census_records.parquet"))
    words, records = scratch_dir / "words", scratch_dir / "records"
    features = ["hours", "bachelor", "married"]
    for part in range(4):
        for frame, folder in ((sents, words), (census, records)):
            frame.where(F.pmod(F.xxhash64(*frame.columns), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(str(folder))
        tokens = stream_tokens(spark, str(words), SCHEMAS["sentences"], "sentence_id", "words", "landing_tokens")
        so_far = spark.read.schema(SCHEMAS["sentences"]).parquet(str(words))
        assert sorted(map(tuple, tokens.collect())) == sorted(map(tuple, tokenize(so_far, "sentence_id", "words").collect()))
        model = stream_linear_model(spark, str(records), SCHEMAS["census_records"], "earns", features, "landing_model")
        expected = fit_ols(spark.read.schema(SCHEMAS["census_records"]).parquet(str(records)), "earns", features).first()
        assert model.count() == 1 and model.first().num_rows == expected.num_rows
        assert np.allclose(model.first().coef, expected.coef, rtol=1e-9)
    files, read = _reads(model)
    assert len(files) == read == 4


def test_too_wide_streamed_fit_says_so(spark, scratch_dir):
    names = [f"x{i}" for i in range(25)]
    spark.range(4).select(*[F.rand(i).alias(n) for i, n in enumerate([*names, "y"])]).write.parquet(str(scratch_dir / "wide"))
    with pytest.raises(ValueError, match="at most 24 features"):
        stream_linear_model(spark, str(scratch_dir / "wide"), spark.read.parquet(str(scratch_dir / "wide")).schema, "y", names, "wide_model")
