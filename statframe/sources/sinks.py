"""Writers of result tables.

Tables are Parquet folders under the session's tables root (see
``statframe.session``).  ``save_table`` replaces an earlier table of the same
name and returns a DataFrame over the written files, so callers read the
materialised result instead of recomputing its plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.session import table_path


def save_table(
    df: DataFrame,
    name: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    distribute_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing it by default) and read it back.

    ``distribute_by`` places rows by hash of those columns before writing, so
    each file holds whole keys; when ``df`` is already hash-partitioned on
    them (for example, straight out of a grouping on the same key) Spark
    drops the extra shuffle.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    if distribute_by:
        df = df.repartition(*distribute_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_by_position(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Create an empty catalog table ``name`` with ``schema``, then append ``df`` into it.

    The append matches columns by position, as ``INSERT INTO t SELECT ...``
    does; the table is recreated first so that a rerun does not append twice.
    """
    path = table_path(spark, name)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    df.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_sorted(df: DataFrame, name: str, order: Sequence, position: str = "position") -> DataFrame:
    """Write ``df`` in global ``order`` with a 1-based ``position`` column.

    Rows are range-partitioned on the order plus a unique row tag, so a key
    value carried by a large share of rows is still split across tasks; the
    number of ranges is at least the number of input splits.  The
    sorted frame is checkpointed, which fixes the sampled range bounds; the
    positions are then dense per-partition offsets, and the files are written
    one per range partition, so reading them in file-name order returns rows
    in position order.
    """
    from statframe.operators.indexing import dense_row_index
    from statframe.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tag = "__row_tag"
    keyed = df.withColumn(tag, F.monotonically_increasing_id())
    sort_cols = [*order, F.col(tag)]
    # A range partitioning cannot be split later, so size it from the input:
    # at least one output partition per input split.
    parts = max(df.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = keyed.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    ordered = ordered.checkpoint(eager=True)
    numbered = dense_row_index(ordered, position).drop(tag)
    numbered = numbered.select(position, *[c for c in df.columns])
    return save_table(numbered.sortWithinPartitions(position), name)
