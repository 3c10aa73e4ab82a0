"""Intermediate tables in the cluster's shared folder, and dense numbering of sorted rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.session import checkpoint_root

_ROW_BITS = 33  # of monotonically_increasing_id, for the place within a partition


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame, name: str, compression: str = "lz4") -> DataFrame:
    """Write ``rows`` as a new Parquet table below the checkpoint folder and read it back.

    This cuts the lineage with files that every executor can read, so a lost
    executor costs no more than its running tasks.  The table is deleted when
    the Spark application ends.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(path)
    rows.write.option("compression", compression).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def small_side(rows: DataFrame, limit: int = 32 << 20) -> DataFrame:
    """Mark ``rows`` for broadcasting if their text form takes ``limit`` bytes at most.

    Larger ones are returned as they are, and Spark joins them by shuffling.
    """
    size = rows.agg(F.sum(F.length(F.to_json(F.struct(*rows.columns))))).first()[0] or 0
    return F.broadcast(rows) if size <= limit else rows


def numbered(rows: DataFrame, order: Sequence[Column], column: str, name: str) -> DataFrame:
    """Range-sort ``rows`` by ``order`` and number them densely from 0 in ``column``.

    No task sees more than its own range.  The sorted rows are stored first, so
    that the ranges counted are the ranges numbered.  Only one row per range,
    with the number of rows before it, is broadcast.
    """
    split = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))})
    )
    split = stored(split, name)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return split.join(F.broadcast(starts), "_range").withColumn(column, F.col("_start") + F.col("_place")).drop("_range", "_place", "_start")
