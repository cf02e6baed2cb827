"""Cosine similarity search and clustering over product vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import euclidean_distance, aggregate_elementwise
from shelfrank.operators.lists import product_lists
from shelfrank.operators.ranking import LIST_LENGTH, unnest
from shelfrank.operators.ratings import SEED
from shelfrank.operators.vector_search import (
    DEFAULT_RECALL,
    EXACT,
    most_similar,
    ranked_rows,
    unit_vectors,
)
from shelfrank.plans.inputs import read_product_vectors
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.staging import stage_with_metrics


def refresh_similar_products(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    length: int = LIST_LENGTH,
    recall: float = EXACT,
) -> DataFrame:
    """Overwrite ``product_recommendations`` with each product's nearest neighbours by cosine similarity.

    The source is the store that holds the saved model, such as a training job's target or a release.
    """
    neighbour_lists = product_lists(
        read_product_vectors(open_source(spark, source)), length, recall
    )
    written = open_target(spark, target).replace(
        "product_recommendations", neighbour_lists
    )
    zipped = written.select(
        "product1", F.arrays_zip("recommendations", "similarities").alias("pairs")
    )
    return unnest(zipped, "pairs", "rank", "pair").selectExpr(
        "product1",
        "rank",
        "pair.recommendations AS product2",
        "pair.similarities AS similarity",
    )


def approx_similar_products(
    spark: SparkSession,
    source: StoreAddress,
    length: int = LIST_LENGTH,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return approximate nearest neighbours at the target ``recall``, probing a few index cells per product."""
    matches = most_similar(
        read_product_vectors(open_source(spark, source)), length, recall
    )
    return ranked_rows(matches, "product1", "product2", "similarity")


def product_taste_clusters(
    spark: SparkSession, source: StoreAddress, shelves: int = 20
) -> DataFrame:
    """Cluster normalised product vectors with k-means (k = ``shelves``). A cluster's id is its lowest product id."""
    normalised = unit_vectors(read_product_vectors(open_source(spark, source)))
    normalised, metrics = stage_with_metrics(
        normalised, width=F.max(F.size("features"))
    )
    if metrics["width"] and shelves > 1:
        points = normalised.withColumn("point", array_to_vector("features"))
        kmeans = KMeans(
            k=shelves,
            seed=SEED,
            maxIter=30,
            tol=1e-3,
            featuresCol="point",
            predictionCol="shelf",
        )
        clustered = kmeans.fit(points).transform(points)
    else:
        clustered = normalised.withColumn("shelf", F.lit(0))
    cluster_stats = clustered.groupBy("shelf").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        aggregate_elementwise(F.avg, "features", metrics["width"] or 0).alias("mean"),
    )
    return clustered.join(F.broadcast(cluster_stats), "shelf").select(
        F.col("id").alias("num_product"),
        "cluster_id",
        "cluster_size",
        euclidean_distance(F.col("features"), F.col("mean")).alias("distance"),
    )
