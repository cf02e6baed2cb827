"""Reviewer analytics: audience overlap, audience sizes and the most reviewed products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.validity import has_key
from shelfrank.operators.audiences import (
    top_k_by_audience_overlap,
    find_similar_audiences,
)
from shelfrank.operators.catalog import deduplicate_catalog
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.plans.inputs import read_rating_triples
from shelfrank.sources.store import StoreAddress, open_source

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# This sketch size bounds the error of each count to 0.022% of the total row count.
_MAX_TRACKED_PRODUCTS = 10_000
_FREQUENT_ITEM_THRESHOLD = 0.001
_MERGE_GROUPS = 256

# Keep pairs up to this far below the Jaccard threshold to allow for sketch estimation error.
_JACCARD_TOLERANCE = 0.03


def co_rated_products(
    spark: SparkSession,
    source: StoreAddress,
    length: int = LIST_LENGTH,
    min_shared: int = 2,
) -> DataFrame:
    """Return each product's nearest neighbours by audience overlap, for a carousel that needs no model."""
    return top_k_by_audience_overlap(
        read_rating_triples(open_source(spark, source)), length, min_shared
    )


def approx_shared_audience_pairs(
    spark: SparkSession,
    source: StoreAddress,
    min_jaccard: float = 0.3,
    min_audience: int = 5,
) -> DataFrame:
    """Find product pairs with high audience overlap, such as bundles and duplicate listings. May miss a few pairs."""
    triples = read_rating_triples(open_source(spark, source))
    return find_similar_audiences(
        triples, min_jaccard - _JACCARD_TOLERANCE, min_audience
    )


def approx_category_audience(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Estimate the distinct reviewers in each department, per month and overall (period 'all')."""
    source_store = open_source(spark, source)
    departments = deduplicate_catalog(source_store.read("meta")).select(
        "parent_asin", F.get("categories", 1).alias("department")
    )
    reviews = source_store.read("reviews").filter(
        has_key("user_id") & F.col("reviewed_at").isNotNull()
    )
    monthly_stats = (
        skew_join(reviews, departments.dropna(), "parent_asin")
        .groupBy(
            "department",
            F.trunc(F.col("reviewed_at").cast("date"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("reviews"),
            F.hll_sketch_agg("user_id", _HLL_BITS).alias("authors"),
        )
    )
    period_stats = monthly_stats.withColumn(
        "period", F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    )
    return period_stats.groupBy("department", "period").agg(
        F.sum("reviews").alias("review_count"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("reviewer_count"),
    )


def approx_most_reviewed(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return the products that account for roughly 0.1% or more of all reviews, with estimated counts.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages. The long
    tail of keys is never shuffled.
    """
    reviews = open_source(spark, source).read("reviews").filter(has_key("parent_asin"))
    sketches = reviews.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(parent_asin, {_MAX_TRACKED_PRODUCTS})").alias(
            "sketch"
        ),
        F.count("*").alias("reviews"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS})"
    # Group by a constant so that empty input yields no rows. A global aggregate would fail merging zero sketches.
    summary = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate({merge_expr}, {_MAX_TRACKED_PRODUCTS})").alias(
            "leaders"
        ),
        F.sum("reviews").alias("total_count"),
    )
    top_products = summary.select(
        F.inline("leaders").alias("parent_asin", "review_count"), "total_count"
    )
    return top_products.filter(
        F.col("review_count") >= 0.75 * _FREQUENT_ITEM_THRESHOLD * F.col("total_count")
    )
