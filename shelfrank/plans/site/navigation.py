"""Click depth and PageRank over the link graph of the similar-product carousels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.catalog import (
    get_top_rated,
    key_by_product_num,
    get_page_recommendations,
)
from shelfrank.operators.graphs import page_rank, shortest_depths
from shelfrank.operators.joins import skew_join, semi_join
from shelfrank.operators.lists import distinct_neighbour_entries
from shelfrank.sources.store import StoreAddress, open_source
from shelfrank.staging import stage


def carousel_click_depth(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return the minimum clicks from the home page's top-rated list to each product page, or null if unreachable."""
    store = open_source(spark, source)
    meta = store.read("meta")
    products = store.read("products")
    pages = stage(
        semi_join(
            get_page_recommendations(products, store.read("served_neighbours")),
            meta,
            "parent_asin",
        )
    )
    targets = key_by_product_num(
        pages.selectExpr("parent_asin", "num AS target"), products
    )
    entries = distinct_neighbour_entries(
        pages.selectExpr("num AS source", "recommendations")
    )
    edges = skew_join(entries, targets, "num_product")
    nodes = pages.selectExpr("parent_asin", "num AS node")
    depths = shortest_depths(
        edges, nodes.join(get_top_rated(meta), "parent_asin", "left_semi")
    )
    return nodes.join(depths, "node", "left").select("parent_asin", "depth")


def carousel_page_rank(
    spark: SparkSession,
    source: StoreAddress,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each product's PageRank, in-degree and out-degree in the graph of served neighbour lists."""
    store = open_source(spark, source)
    nodes = store.read("products").selectExpr("num AS node")
    neighbours = (
        store.read("served_neighbours")
        .withColumnRenamed("product1", "node")
        .join(nodes, "node", "left_semi")
    )
    edges = (
        distinct_neighbour_entries(neighbours)
        .filter("node != num_product")
        .drop("slot")
    )
    edges = stage(
        skew_join(edges, nodes.toDF("num_product"), "num_product", "left_semi")
    )

    # A node's edges come from a single stored list, so collect_list is bounded by that list's size.
    outgoing = edges.groupBy("node").agg(F.collect_list("num_product").alias("links"))
    adjacency = nodes.join(outgoing, "node", "left").withColumn(
        "links", F.coalesce("links", F.array())
    )
    in_degrees = edges.groupBy(F.col("num_product").alias("node")).count()
    ranked = page_rank(adjacency, iterations, damping).join(in_degrees, "node", "left")
    return ranked.selectExpr(
        "node AS num_product",
        "coalesce(count, 0) AS in_links",
        "bigint(size(links)) AS out_links",
        "score",
    )
