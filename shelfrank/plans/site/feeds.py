"""Feeds that join served recommendations to the product cards displayed on the site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.catalog import (
    top_rated_order,
    key_by_product_num,
    build_product_cards,
    deduplicate_catalog,
    get_page_recommendations,
    filter_by_min_ratings,
)
from shelfrank.operators.joins import skew_join
from shelfrank.operators.lists import neighbour_entries
from shelfrank.operators.ranking import (
    LIST_LENGTH,
    ordered_list,
    top_k,
    top_k_per_group,
    unnest,
)
from shelfrank.plans.inputs import read_served_recommendations
from shelfrank.sources.store import StoreAddress, open_source

_PRODUCT_CARD_COLUMNS = ("parent_asin", "title", "average_rating", "image_url")


def user_feed(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return each user's served list as product cards. Entries missing from the catalog leave gaps in ``slot``."""
    store = open_source(spark, source)
    product_cards = key_by_product_num(
        build_product_cards(store.read("meta")), store.read("products")
    )
    return skew_join(
        read_served_recommendations(store), product_cards, "num_product"
    ).select("num_id", "slot", "num_product", *_PRODUCT_CARD_COLUMNS)


def similar_products_feed(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return each page's neighbours as product cards. Entries missing from the catalog leave gaps in ``slot``."""
    store = open_source(spark, source)
    meta = store.read("meta")
    products = store.read("products")
    pages = get_page_recommendations(
        products.join(meta, "parent_asin", "left_semi"), store.read("served_neighbours")
    )
    entries = neighbour_entries(pages.withColumnRenamed("parent_asin", "page_asin"))
    return skew_join(
        entries, key_by_product_num(build_product_cards(meta), products), "num_product"
    ).select("page_asin", "slot", *_PRODUCT_CARD_COLUMNS)


def home_feed_with_fallback(
    spark: SparkSession, source: StoreAddress, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's personalised home feed, padded with top-rated products that are not already in it."""
    store = open_source(spark, source)
    catalog = deduplicate_catalog(store.read("meta"))
    top_rated = top_k(filter_by_min_ratings(catalog), top_rated_order(), length)
    top_list = top_rated.agg(
        ordered_list("rank", "parent_asin", F.lit("top").alias("source"), "title")
    ).scalar()

    titles = key_by_product_num(
        catalog.select("parent_asin", "title"), store.read("products")
    )
    with_titles = skew_join(store.read("served_recommendations"), titles, "num_product")
    deduplicated = with_titles.groupBy("num_id", "parent_asin", "title").agg(
        F.min("slot").alias("slot")
    )
    personal_lists = (
        top_k_per_group(deduplicated, ["num_id"], ["slot"], length)
        .groupBy("num_id")
        .agg(
            ordered_list(
                "rank", "parent_asin", F.lit("personal").alias("source"), "title"
            ).alias("own")
        )
    )

    personal_cards = F.coalesce("own", F.array())
    fallback_cards = F.filter(
        "top",
        lambda card: ~F.array_contains(
            personal_cards["parent_asin"], card["parent_asin"]
        ),
    )
    all_users = (
        store.read("users")
        .selectExpr("num AS num_id")
        .join(personal_lists, "num_id", "left")
    )
    feeds = all_users.withColumn("top", F.explode(F.array(top_list)))
    feeds = feeds.select(
        "num_id",
        F.slice(F.concat(personal_cards, fallback_cards), 1, length).alias("cards"),
    )
    return unnest(feeds, "cards", "position", "card").select(
        "num_id", "position", "card.*"
    )
