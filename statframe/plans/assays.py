"""Jobs over ``assay_vectors``: per-batch mean vectors and k-means++ clustering.

A vector is used when it is non-null, has exactly 13 elements and none of
them is null; other rows are skipped.  Dimensions are not rescaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators.kmeans import kmeans_result_frame, kmeanspp, vector_mean
from statframe.operators.kmedians import kmedians, median_clusters
from statframe.sources import read_table, save_table

DIM = 13


def assays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "assay_vectors")


def assay_vector_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the element-wise mean of its used vectors and how many were used."""
    return vector_mean(assays(spark, folder), "features", DIM, ["batch"])


def assay_kmeanspp(spark: SparkSession, folder: str) -> DataFrame:
    """Two clusters by k-means++ (seed 0, at most 20 rounds, stop under 0.1% moved); saved."""
    result = kmeanspp(assays(spark, folder), "features", 2, DIM, key="sample_id", seed=0)
    return save_table(kmeans_result_frame(spark, result), "assay_kmeanspp")


def assay_median_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Two groups of samples around medians, so that outlying measurements don't drag the centres; these are saved."""
    vectors = assays(spark, folder)
    fit = kmedians(vectors, "features", 2, DIM, key="sample_id")
    save_table(spark.createDataFrame(list(enumerate(fit["centres"])), "cluster int, centre array<double>"), "assay_median_centres")
    return median_clusters(vectors, "sample_id", "features", DIM, fit).withColumn("num_iterations", F.lit(fit["num_iterations"]))


# Expected-result SQL (DuckDB dialect) for the per-batch mean vectors.
ASSAY_VECTOR_MEAN_SQL = """
SELECT batch,
       [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]),
        avg(features[6]), avg(features[7]), avg(features[8]), avg(features[9]), avg(features[10]),
        avg(features[11]), avg(features[12]), avg(features[13])] AS mean_vector,
       count(*) AS num_vectors
FROM assay_vectors
WHERE features IS NOT NULL AND len(features) = 13 AND list_count(features) = 13
GROUP BY batch
"""
