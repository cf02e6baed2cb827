"""Generate and explain recommendations using each user's positively rated products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot, rounded_score
from shelfrank.operators.joins import skew_join
from shelfrank.operators.lists import distinct_neighbour_entries
from shelfrank.operators.ranking import LIST_LENGTH, first_per_key, top_k_per_group
from shelfrank.operators.ratings import MIN_POSITIVE_RATING, get_positive_pairs
from shelfrank.operators.vector_search import unit_vectors
from shelfrank.plans.inputs import (
    read_product_vectors,
    read_served_recommendations,
    read_rating_triples,
)
from shelfrank.session import estimate_partition_count
from shelfrank.sources.store import StoreAddress, open_source
from shelfrank.staging import stage, stage_with_metrics


def explain_recommendations(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """For each served recommendation, find the most similar other product that the user rated highly, if any.

    Each liked product is compared only with that user's list, so cost is linear in the number of positive ratings.
    """
    source_store = open_source(spark, source)
    normalized_vectors, metrics = stage_with_metrics(
        unit_vectors(read_product_vectors(source_store)),
        width=F.max(F.size("features")),
    )
    served = (
        read_served_recommendations(source_store)
        .dropna(subset="num_product")
        .drop("rating")
    )
    key_columns = ["num_id", "num_product"]
    entries = skew_join(
        served.select(key_columns).distinct(),
        normalized_vectors.toDF("num_product", "shown"),
        "num_product",
    )
    positives = get_positive_pairs(read_rating_triples(source_store)).toDF(
        "num_id", "because_product"
    )
    positives = skew_join(
        positives,
        normalized_vectors.toDF("because_product", "liked"),
        "because_product",
    )

    similarity = rounded_score(dot("shown", "liked", metrics["width"] or 0)).alias(
        "similarity"
    )
    candidates = skew_join(positives, entries, "num_id").filter(
        "because_product != num_product"
    )
    candidates = candidates.select(*key_columns, "because_product", similarity)
    explanations = first_per_key(
        candidates, key_columns, [F.desc("similarity"), "because_product"]
    )
    return skew_join(served, explanations, key_columns, "left").select(
        *served.columns, "because_product", "similarity"
    )


def neighbour_based_recommendations(
    spark: SparkSession, source: StoreAddress, length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend each user's unrated products that appear most often as neighbours of their liked products."""
    source_store = open_source(spark, source)
    ratings = stage(
        read_rating_triples(source_store)
        .groupBy("num_id", "num_product")
        .agg(F.max("rating").alias("rating"))
    )
    positives = ratings.filter(F.col("rating") >= MIN_POSITIVE_RATING).selectExpr(
        "num_id", "num_product AS product1"
    )
    neighbours = source_store.read("served_neighbours")
    avg_list_length = (
        neighbours.agg(F.avg(F.array_size("recommendations"))).first()[0] or 0
    )
    # Repartition first: few votes share a key, so map-side aggregation would fill memory and barely reduce the shuffle.
    votes = (
        skew_join(positives, distinct_neighbour_entries(neighbours), "product1")
        .repartition(
            estimate_partition_count(spark, positives.count() * avg_list_length),
            "num_id",
            "num_product",
        )
        .groupBy("num_id", "num_product")
        .agg(F.count("*").alias("votes"), F.min("slot").alias("best_slot"))
        .join(ratings, ["num_id", "num_product"], "left_anti")
    )
    top_k = top_k_per_group(
        votes, ["num_id"], [F.desc("votes"), "best_slot", "num_product"], length
    )
    return top_k.select("num_id", "rank", "num_product", "votes", "best_slot")
