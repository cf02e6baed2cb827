"""Batch processing of logged product page requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.validity import has_key
from shelfrank.functions.vectors import rounded_score
from shelfrank.operators.catalog import deduplicate_catalog, get_page_recommendations
from shelfrank.operators.dictionaries import distinct_keys
from shelfrank.operators.joins import skew_join, skew_join_nullable
from shelfrank.operators.lists import distinct_neighbour_entries
from shelfrank.operators.visits import get_route_requests
from shelfrank.plans.inputs import read_model
from shelfrank.sources.store import StoreAddress, open_source


def resolve_product_requests(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return each page request's status: 'ok', or the lookup failure 'not_found', 'no_id' or 'no_neighbours'."""
    store = open_source(spark, source)
    neighbour_lists = get_page_recommendations(
        store.read("products"), store.read("served_neighbours")
    )
    status = (
        F.when(F.isnull("num"), "no_id")
        .when(F.isnull("recommendations"), "no_neighbours")
        .otherwise("ok")
    )
    pages = distinct_keys(store.read("meta"), "parent_asin").join(
        neighbour_lists, "parent_asin", "left"
    )
    pages = pages.select(
        "parent_asin",
        status.alias("status"),
        "num",
        F.array_size("recommendations").alias("neighbour_count"),
    )
    requests = get_route_requests(store.read("site_requests"), "product", "parent_asin")
    resolved = skew_join_nullable(requests, pages, "parent_asin", "request_id")
    return resolved.select("request_id", *pages.columns).fillna("not_found", ["status"])


def lookup_requested_products(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return catalog metadata for each requested product, with counts of requests and distinct signed-in viewers."""
    store = open_source(spark, source)
    requests = get_route_requests(
        store.read("site_requests"), "product", "parent_asin", "user_num"
    )
    request_stats = requests.groupBy("parent_asin").agg(
        F.count("*").alias("request_count"),
        F.count_distinct("user_num").alias("viewer_count"),
    )
    catalog = deduplicate_catalog(store.read("meta")).select(
        "parent_asin", "meta_id", "title", "average_rating", "price"
    )
    return catalog.join(request_stats, "parent_asin")


def personalise_similar_products(
    spark: SparkSession, source: StoreAddress
) -> DataFrame:
    """Rerank each viewed page's carousel by the viewer's predicted ratings."""
    store = open_source(spark, source)
    requests = store.read("site_requests").filter(
        (F.col("route") == "product") & has_key("parent_asin")
    )
    views = requests.selectExpr("user_num AS num_id", "parent_asin").dropna().distinct()
    carousels = skew_join(
        views,
        get_page_recommendations(
            store.read("products"), store.read("served_neighbours")
        ),
        "parent_asin",
    )
    scored = (
        read_model(store)
        .with_vectors(distinct_neighbour_entries(carousels))
        .dropna(subset="user_vector")
    )
    scored = scored.withColumn("score", rounded_score(F.col("prediction")))
    rank = F.row_number().over(
        Window.partitionBy("num_id", "parent_asin").orderBy(F.desc("score"), "slot")
    )
    return scored.select(
        F.col("num_id").alias("user_num"),
        "parent_asin",
        rank.alias("rank"),
        "num_product",
        "slot",
        "score",
    )
