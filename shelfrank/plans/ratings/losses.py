"""Audit the reviews that training and scoring silently drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.conversions import empty_to_null
from shelfrank.functions.validity import has_key, is_valid_rating
from shelfrank.operators.joins import flag_known_key, skew_join_nullable, semi_join
from shelfrank.schemas import DICTIONARIES
from shelfrank.sources.store import StoreAddress, open_source


def review_reject_audit(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return every review excluded from the rating triples, with the first applicable rejection reason."""
    source_store = open_source(spark, source)
    reviews = source_store.read("reviews")
    for entity, (table, key) in DICTIONARIES.items():
        reviews = skew_join_nullable(
            reviews,
            source_store.read(table).select(key, F.lit(True).alias(entity)),
            key,
            "review_id",
        )
    reason = (
        F.when(~has_key("user_id"), "missing_user")
        .when(~has_key("parent_asin"), "missing_product")
        .when(~is_valid_rating(), "bad_rating")
        .when(F.isnull("user"), "unknown_user")
        .when(F.isnull("product"), "unknown_product")
    )
    rejects = reviews.select(
        "review_id", "user_id", "parent_asin", reason.alias("reason")
    ).dropna(subset="reason")
    # Keys with multiple ids fan out the join. Deduplicating the few rejects is cheaper than grouping both dictionaries.
    return rejects.distinct()


def variant_key_loss(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Count the reviews per product that are kept, misattributed or dropped when ``asin`` is the join key."""
    source_store = open_source(spark, source)
    products = source_store.read("products")
    reviews = source_store.read("reviews").filter(has_key("parent_asin"))
    variants = reviews.groupBy(
        "parent_asin", empty_to_null(F.col("asin")).alias("asin")
    ).count()
    variants = flag_known_key(
        variants, products.selectExpr("parent_asin AS asin"), "asin", "is_product"
    )
    matches_parent = F.col("asin").eqNullSafe(F.col("parent_asin"))

    def count_reviews_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    loss_counts = variants.groupBy("parent_asin").agg(
        F.sum("count").alias("review_count"),
        count_reviews_if(matches_parent).alias("kept_count"),
        count_reviews_if(~matches_parent & F.col("is_product")).alias(
            "misdirected_count"
        ),
        count_reviews_if(~F.col("is_product")).alias("lost_count"),
        F.count_if(F.col("asin") != F.col("parent_asin")).alias("variant_count"),
    )
    return semi_join(loss_counts, products, "parent_asin")
