"""Jobs over the embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators.kmeans import assign_clusters, kmeanspp
from statframe.sources.sinks import save_table

CLUSTERS, DIM = 10, 64


def embedding_direction_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ten clusters of embeddings by direction: cosine k-means with centroids of length 1.

    One row per cluster; each used vector's cluster is saved as a table.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite).select("vec_id", "embedding")
    result = kmeanspp(vectors, "embedding", CLUSTERS, DIM, key="vec_id", seed=0, distance="cosine")
    assigned = assign_clusters(vectors, "vec_id", "embedding", DIM, result["centroids"], "cosine")
    saved = save_table(assigned, "embedding_direction_clusters")
    save_table(saved.select("vec_id", "cluster"), "embedding_direction_assignments")
    sizes = saved.groupBy("cluster").agg(F.count(F.lit(1)).alias("num_vectors"), F.avg("distance").alias("mean_distance"))
    centroids = spark.createDataFrame(
        [(i, [float(x) for x in c], result["num_iterations"]) for i, c in enumerate(result["centroids"])],
        "cluster int, centroid array<double>, num_iterations int",
    )
    return centroids.join(sizes, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("num_vectors", F.lit(0)).cast("long").alias("num_vectors"), "mean_distance", "num_iterations"
    )
