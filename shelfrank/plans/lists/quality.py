"""Integrity checks, ranking metrics and exposure metrics for the served recommendation lists."""

import math
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.times import timestamp_literal
from shelfrank.functions.validity import has_key
from shelfrank.operators.dictionaries import select_product_keys
from shelfrank.operators.joins import flag_known_key, skew_join
from shelfrank.operators.lists import entries_of_both_kinds
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.ratings import get_positive_pairs
from shelfrank.plans.inputs import read_served_recommendations, read_rating_triples
from shelfrank.sources.store import StoreAddress, open_source
from shelfrank.staging import stage

LISTS_PUBLISHED_AT = datetime(2024, 10, 1)


def served_list_integrity(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return the user and product list entries that the site would skip or show twice, with the reason."""
    source_store = open_source(spark, source)
    entries = entries_of_both_kinds(
        read_served_recommendations(source_store),
        source_store.read("served_neighbours"),
    )
    key_columns = ["list_kind", "owner_id", "num_product"]
    slot_ranges = entries.groupBy(key_columns).agg(
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    )
    with_duplicate_slots = skew_join(
        entries, slot_ranges.filter("first_slot < last_slot"), key_columns, "left"
    )

    products = flag_known_key(
        select_product_keys(source_store.read("products")),
        source_store.read("meta"),
        "parent_asin",
        "has_document",
    )
    problem = (
        F.when(F.isnull("num_product"), "null_id")
        .when(F.isnull("has_document"), "unknown_id")
        .when(~has_key("parent_asin"), "missing_key")
        .when(~F.col("has_document"), "no_document")
        .when(
            (F.col("list_kind") == "product")
            & (F.col("owner_id") == F.col("num_product")),
            "self",
        )
        .when(F.col("first_slot") < F.col("slot"), "repeat")
    )
    joined = skew_join(with_duplicate_slots, products, "num_product", "left")
    return joined.select(*entries.columns, problem.alias("problem")).dropna(
        subset="problem"
    )


def served_ranking_metrics(
    spark: SparkSession,
    source: StoreAddress,
    published_at: datetime = LISTS_PUBLISHED_AT,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Compute per-user precision, recall, reciprocal rank and NDCG against positive ratings since ``published_at``."""
    source_store = open_source(spark, source)
    served = source_store.read("served_recommendations")
    relevant = get_positive_pairs(
        read_rating_triples(source_store, "reviewed_at").filter(
            F.col("reviewed_at") >= timestamp_literal(published_at)
        )
    )
    top_k = served.filter(F.col("slot").between(1, length))
    top_k = top_k.groupBy("num_id", "num_product").agg(F.min("slot").alias("slot"))

    ideal_dcg_values = F.lit(
        list(accumulate(1 / math.log2(slot + 1) for slot in range(1, length + 1)))
    )
    ideal_dcg = ideal_dcg_values[F.least(F.count("*"), F.lit(length)).cast("int") - 1]
    metrics = relevant.join(top_k, ["num_id", "num_product"], "left").groupBy("num_id")
    metrics = metrics.agg(
        F.count("*").alias("relevant_count"),
        F.count("slot").alias("hit_count"),
        (F.count("slot") / length).alias("precision"),
        (F.count("slot") / F.count("*")).alias("recall"),
        (1 / F.min("slot")).alias("reciprocal_rank"),
        (F.sum(1 / F.log2(F.col("slot") + 1)) / ideal_dcg).alias("ndcg"),
    )
    served_user_metrics = metrics.join(
        served.select("num_id").distinct(), "num_id", "left_semi"
    )
    return served_user_metrics.fillna(0.0, ["reciprocal_rank", "ndcg"])


def recommendation_exposure(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Count the users shown each product and measure how concentrated exposure is across products."""
    source_store = open_source(spark, source)
    reach = (
        source_store.read("served_recommendations")
        .groupBy("num_product", "num_id")
        .agg(F.bool_or(F.col("slot") == 1).alias("is_first"))
        .groupBy("num_product")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("is_first").alias("first_slot_count"),
        )
    )
    exposure = stage(
        select_product_keys(source_store.read("products"))
        .join(reach, "num_product", "left")
        .fillna(0)
    )

    # Compute the running total over distinct counts, so the window has at most about sqrt(2n) rows for n entries.
    counts = exposure.groupBy("user_count").agg(F.sum("user_count").alias("entries"))
    window = Window.orderBy(F.desc("user_count"))
    total = F.sum("entries").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    shares = counts.select(
        "user_count",
        F.try_divide("user_count", total).alias("exposure_share"),
        F.try_divide(F.sum("entries").over(window), total).alias("cumulative_share"),
    )
    return skew_join(exposure, shares, "user_count").select(
        *exposure.columns, "exposure_share", "cumulative_share"
    )
