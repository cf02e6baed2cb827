"""Top-rated products, overall and per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.catalog import category_levels
from shelfrank.operators.catalog import (
    MINIMUM_RATINGS,
    get_top_rated,
    top_rated_order,
    build_product_cards,
    deduplicate_catalog,
    filter_by_min_ratings,
)
from shelfrank.operators.ranking import LIST_LENGTH, top_k_per_group
from shelfrank.sources.store import StoreAddress, open_source, open_target


def refresh_top_products(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    minimum: int = MINIMUM_RATINGS,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Overwrite ``top_products`` with the top-rated catalog rows that have at least ``minimum`` ratings."""
    catalog = open_source(spark, source).read("meta")
    return open_target(spark, target).replace(
        "top_products", get_top_rated(catalog, minimum, length)
    )


def top_products_feed(
    spark: SparkSession,
    source: StoreAddress,
    stored_list: bool = False,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return ranked product cards for the home page carousel. Products missing from the catalog leave rank gaps.

    With ``stored_list``, read the source's ``top_products`` as last refreshed instead of ranking the catalog.
    """
    source_store = open_source(spark, source)
    catalog = source_store.read("meta")
    top_products = (
        source_store.read("top_products").orderBy("rank").limit(length)
        if stored_list
        else get_top_rated(catalog, length=length)
    )
    product_ranks = F.broadcast(top_products.select("rank", "parent_asin"))
    cards = build_product_cards(catalog.join(product_ranks, "parent_asin", "left_semi"))
    return cards.join(product_ranks, "parent_asin").select("rank", *cards.columns)


def top_products_per_category(
    spark: SparkSession,
    source: StoreAddress,
    minimum: int = MINIMUM_RATINGS,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top-rated products at every level of the category tree, keyed by path, e.g. 'Keys > Synths'."""
    eligible_df = filter_by_min_ratings(
        deduplicate_catalog(open_source(spark, source).read("meta")), minimum
    )
    product_cols = ["parent_asin", "average_rating", "rating_number"]
    exploded_df = eligible_df.withColumn("level", F.explode(category_levels()))
    exploded_df = exploded_df.select(
        F.array_join("level", " > ").alias("category"), *product_cols
    )
    return top_k_per_group(exploded_df, ["category"], top_rated_order(), length).select(
        "category", "rank", *product_cols
    )
