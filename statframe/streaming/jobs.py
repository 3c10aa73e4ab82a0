"""Streaming versions of the regression fit and the tokenizer.

Both read a Parquet source incrementally (``readStream``) and run with an
``availableNow`` trigger: everything that has arrived is processed in one or
more micro-batches, then the query stops.  Each output table keeps its job's
progress in a folder of its own (``_progress``, which readers of the table
skip), so a restart resumes where the last committed batch ended and rows are
neither lost nor counted twice.  Removing a table removes its progress too.

* The regression keeps its per-group moments (count, means, centred
  co-moments) in Spark's state store as a streaming aggregation; moments
  merge exactly, so the state after any sequence of batches equals the batch
  aggregate over all rows read.  After each batch the current model is
  solved from the state and published as a new version next to the earlier
  ones, so that a complete model can be read at any time.
* Output tables are keyed by their source (``<table>-<digest>``), so a job
  pointed at other data writes, and resumes, elsewhere.
* The tokenizer is stateless and appends each batch's words to a Parquet
  table through the file sink, whose commit log makes the append exactly
  once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.operators.linear import design_moments, models_from_moments
from statframe.operators.tokens import tokenize
from statframe.session import keyed_table_path

VERSION = "version"
MODEL_COLUMNS = ["coef", "std_err", "t_stats", "p_values", "r2", "num_rows"]


def _as_glob(path: str) -> str:
    """``dir/name`` as the one-name glob ``dir/{name}``.

    The file source accepts a folder or a glob; a glob also admits a single
    Parquet file, and a folder matched by name is read with all its files.
    """
    if any(ch in path for ch in "{}[]*?"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def _progress_folder(sink: str) -> str:
    return f"{sink}/_progress"


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_as_glob(path))


def stream_linear_model(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    label: str,
    features: Sequence[str],
    table: str,
    *,
    groups: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``label ~ 1 + features`` current over a streamed source; return the published model.

    With ``groups`` the state holds one moment row per group and every
    group's model is republished after each batch (groups without a usable
    row are left out).
    """
    moments = design_moments(_source(spark, source, schema, max_files_per_trigger), label, features, groups)
    sink = keyed_table_path(spark, table, source)
    n_features = len(features)

    def publish(batch: DataFrame, batch_id: int) -> None:
        model = models_from_moments(batch, n_features, groups, keep_empty=not groups).select(*groups, *MODEL_COLUMNS)
        # One file, so that the version appears as a whole; a repeated batch replaces its own version only.
        model.coalesce(1).write.mode("overwrite").parquet(f"{sink}/{VERSION}={batch_id}")

    query = (
        moments.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _progress_folder(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = spark.read.parquet(sink)
    latest = versions.agg(F.max(VERSION)).first()[0]
    return versions.where(F.col(VERSION) == latest).drop(VERSION)


def stream_tokens(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    id_col: str,
    text_col: str,
    table: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the words of each newly arrived row to a token table; return the table."""
    tokens = tokenize(_source(spark, source, schema, max_files_per_trigger), id_col, text_col)
    sink = keyed_table_path(spark, table, source)
    query = (
        tokens.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", _progress_folder(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)
