"""Catalog views for the site: one document per product, and the top-rated products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.catalog import image_url
from shelfrank.functions.conversions import nan_to_null
from shelfrank.functions.validity import has_key
from shelfrank.operators.dictionaries import min_num_per_key, select_product_keys
from shelfrank.operators.ranking import LIST_LENGTH, first_per_key, top_k

MINIMUM_RATINGS = 50


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``meta_id`` for each ``parent_asin``. Rows with a missing key are dropped."""
    return first_per_key(
        catalog.filter(has_key("parent_asin")), ["parent_asin"], ["meta_id"]
    )


def build_product_cards(catalog: DataFrame) -> DataFrame:
    """Return one row per product with the fields displayed in a carousel."""
    card_cols = [
        "parent_asin",
        "title",
        "average_rating",
        "rating_number",
        image_url().alias("image_url"),
    ]
    return deduplicate_catalog(catalog.select("meta_id", *card_cols)).drop("meta_id")


def key_by_product_num(
    df: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``num_product``, the key used by lists and models, to a table with one row per ``parent_asin``."""
    return select_product_keys(products).join(df, "parent_asin", how)


def get_page_recommendations(products: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each product key with its ``num`` and its page's ``recommendations`` (null if there are none)."""
    return min_num_per_key(products).join(
        neighbours.withColumnRenamed("product1", "num"), "num", "left"
    )


def filter_by_min_ratings(
    df: DataFrame, min_ratings: int = MINIMUM_RATINGS
) -> DataFrame:
    """Keep rows with enough ratings for a top-rated list, and convert NaN averages to null."""
    eligible = df.filter(F.col("rating_number") >= min_ratings)
    return eligible.withColumn("average_rating", nan_to_null(F.col("average_rating")))


def top_rated_order() -> list[Column]:
    return [
        F.desc("average_rating"),
        F.desc("rating_number"),
        F.asc_nulls_last("parent_asin"),
    ]


def get_top_rated(
    df: DataFrame, min_ratings: int = MINIMUM_RATINGS, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the site-wide top-rated products. Rows are not deduplicated, and only three columns are read."""
    rating_stats = df.select("parent_asin", "average_rating", "rating_number")
    return top_k(
        filter_by_min_ratings(rating_stats, min_ratings), top_rated_order(), length
    )
