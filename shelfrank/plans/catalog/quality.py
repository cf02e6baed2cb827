"""Data quality reports that check the supplier's catalog for internal consistency and against the reviews."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.conversions import empty_to_null
from shelfrank.functions.validity import STARS, has_key, is_valid_rating
from shelfrank.operators.catalog import deduplicate_catalog
from shelfrank.operators.joins import skew_join
from shelfrank.sources.store import StoreAddress, open_source


def detail_key_census(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Profile each detail key: its non-empty count, most frequent value and number of spelling variants."""
    entries = (
        open_source(spark, source)
        .read("meta")
        .select(F.explode("details").alias("detail_key", "value"))
    )
    value_counts = entries.groupBy(
        "detail_key", empty_to_null(F.col("value")).alias("value")
    ).count()
    has_value = F.col("value").isNotNull()
    frequency = F.col("count")
    key_stats = value_counts.groupBy("detail_key").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(has_value, frequency).otherwise(0)).alias("filled_count"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(has_value, F.struct(-frequency, "value")))["value"].alias(
            "top_value"
        ),
    )
    normalized_df = key_stats.withColumn(
        "folded", F.translate(F.trim("detail_key"), ascii_uppercase, ascii_lowercase)
    )
    spelling_counts = normalized_df.groupBy("folded").agg(
        F.count("row_count").alias("spelling_count")
    )
    return skew_join(normalized_df, spelling_counts, "folded").drop("folded")


def recompute_product_ratings(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Compute each product's rating count, mean and star histogram from reviews, alongside the catalog's values."""
    source_store = open_source(spark, source)
    valid_reviews = source_store.read("reviews").filter(
        is_valid_rating() & has_key("parent_asin")
    )
    rating_stats = valid_reviews.groupBy("parent_asin").agg(
        F.count("*").alias("review_count"),
        F.avg("rating").alias("review_average"),
        F.array(*[F.count_if(F.floor("rating") == star) for star in STARS]).alias(
            "star_counts"
        ),
    )
    return rating_stats.join(
        deduplicate_catalog(source_store.read("meta")), "parent_asin", "full"
    ).select(
        "parent_asin",
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        "review_average",
        F.coalesce("star_counts", F.array_repeat(F.lit(0), len(STARS))).alias(
            "star_counts"
        ),
        F.col("meta_id").isNotNull().alias("in_catalog"),
        "average_rating",
        "rating_number",
    )
