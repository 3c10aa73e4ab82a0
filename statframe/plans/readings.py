"""Jobs over ``reading_pairs``: per-row statistics and arithmetic on two integer series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions import arrays as A
from statframe.sources import read_table


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_pairs")


def reading_array_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, mean and sample standard deviation of each series (null elements skipped).

    The non-null elements are selected once per series, then min and max
    come from array_min / array_max and mean and deviation from one
    running-moment pass.
    """
    rows = readings(spark, folder).select(
        "pair_id", A.non_null_elements("series_a").alias("__a"), A.non_null_elements("series_b").alias("__b")
    )
    staged = rows.select(
        "pair_id", "__a", "__b", A.array_moments("__a").alias("__ma"), A.array_moments("__b").alias("__mb")
    )
    cols = []
    for tag in ("a", "b"):
        arr, mom = F.col(f"__{tag}"), F.col(f"__m{tag}")
        cols += [
            F.array_min(arr).alias(f"min_{tag}"),
            F.array_max(arr).alias(f"max_{tag}"),
            F.when(mom["n"] > 0, mom["total"] / mom["n"]).alias(f"mean_{tag}"),
            F.when(mom["n"] > 1, F.sqrt(mom["m2"] / (mom["n"] - F.lit(1)))).alias(f"stddev_{tag}"),
        ]
    return staged.select("pair_id", *cols)


def reading_array_add_sub(spark: SparkSession, folder: str) -> DataFrame:
    """Term-by-term sum and difference (bigint); null when lengths differ or a series is null."""
    rows = readings(spark, folder)
    return rows.select(
        "pair_id", A.array_add("series_a", "series_b").alias("sum_ab"), A.array_sub("series_a", "series_b").alias("diff_ab")
    )


def reading_squared_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Squared Euclidean distance between the two series as a double."""
    rows = readings(spark, folder)
    return rows.select("pair_id", A.squared_distance("series_a", "series_b").alias("sq_dist"))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return.
READING_ARRAY_STATS_SQL = """
SELECT pair_id,
       list_aggregate(series_a, 'min') AS min_a,
       list_aggregate(series_a, 'max') AS max_a,
       list_aggregate(series_a, 'avg')::DOUBLE AS mean_a,
       list_aggregate(series_a, 'stddev_samp')::DOUBLE AS stddev_a,
       list_aggregate(series_b, 'min') AS min_b,
       list_aggregate(series_b, 'max') AS max_b,
       list_aggregate(series_b, 'avg')::DOUBLE AS mean_b,
       list_aggregate(series_b, 'stddev_samp')::DOUBLE AS stddev_b
FROM reading_pairs
"""

READING_ARRAY_ADD_SUB_SQL = """
SELECT pair_id,
       CASE WHEN len(series_a) = len(series_b)
            THEN list_transform(generate_series(1, len(series_a)), lambda i: series_a[i]::BIGINT + series_b[i]::BIGINT) END AS sum_ab,
       CASE WHEN len(series_a) = len(series_b)
            THEN list_transform(generate_series(1, len(series_a)), lambda i: series_a[i]::BIGINT - series_b[i]::BIGINT) END AS diff_ab
FROM reading_pairs
"""

READING_SQUARED_DISTANCE_SQL = """
SELECT pair_id,
       CASE WHEN len(series_a) = len(series_b)
             AND list_count(series_a) = len(series_a) AND list_count(series_b) = len(series_b)
            THEN coalesce(list_sum(list_transform(generate_series(1, len(series_a)),
                          lambda i: (series_a[i]::DOUBLE - series_b[i]::DOUBLE) * (series_a[i]::DOUBLE - series_b[i]::DOUBLE))), 0.0)
       END AS sq_dist
FROM reading_pairs
"""
