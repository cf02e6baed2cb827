"""Refresh the served recommendation lists from a newer model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import DAY, interval_seconds
from shelfrank.operators.joins import flag_known_key, semi_join
from shelfrank.operators.lists import (
    as_served,
    entries_of_both_kinds,
    product_lists,
    user_lists,
)
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.vector_search import EXACT, ranked_rows, top_matches
from shelfrank.plans.inputs import read_model, read_served_recommendations
from shelfrank.sources.store import StoreAddress, open_source, open_target


def refresh_served_lists(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    recall: float = EXACT,
) -> DataFrame:
    """Publish new lists to the site by overwriting ``served_recommendations`` and ``served_neighbours``.

    Both tables always come from the same model. A ``release:`` source guarantees this, so its stored lists are
    reused. For any other source, both are computed from its saved model. Returns the user and product list entries.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    if source_store.is_release:
        user_recs = source_store.read("user_recommendations")
        product_recs = source_store.read("product_recommendations")
    else:
        model = read_model(source_store)
        user_recs = user_lists(model, source_store.read("users"), LIST_LENGTH, recall)
        product_recs = product_lists(model.products, LIST_LENGTH, recall)
    return entries_of_both_kinds(
        target_store.replace("served_recommendations", as_served(user_recs)),
        target_store.replace("served_neighbours", product_recs.drop("similarities")),
    )


def refresh_active_user_lists(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    days: int = 7,
    length: int = LIST_LENGTH,
    recall: float = EXACT,
) -> DataFrame:
    """Rescore users who visited their home page in the last ``days`` days of the log, and upsert their lists.

    Each refreshed list in ``served_recommendations`` is replaced in full; other users' lists are not rewritten.
    Returns the table with the refreshed entries flagged.
    """
    source_store = open_source(spark, source)
    model = read_model(source_store)
    requests = source_store.read("site_requests")
    cutoff = requests.agg(F.max("requested_at") - interval_seconds(days * DAY)).scalar()
    recent_visits = requests.filter(
        (F.col("route") == "index") & (F.col("requested_at") > cutoff)
    )
    user_vectors = semi_join(
        model.users, recent_visits.selectExpr("user_num AS id"), "id"
    )
    new_recs = ranked_rows(
        top_matches(user_vectors, model.products, length, recall=recall),
        "num_id",
        "num_product",
        "rating",
    )

    target_table = open_target(spark, target).versioned("served_recommendations")
    if not target_table.was_written():
        target_table.replace(read_served_recommendations(source_store))
    upserted = target_table.upsert(new_recs.withColumnRenamed("rank", "slot"))
    return flag_known_key(target_table.read(), upserted, "num_id", "refreshed")


def recommendation_churn(
    spark: SparkSession, source: StoreAddress, length: int = LIST_LENGTH
) -> DataFrame:
    """Count the products kept, added and dropped per user if the saved model's list replaced the served one."""
    source_store = open_source(spark, source)
    model = read_model(source_store)
    served = source_store.read("served_recommendations")
    user_vectors = semi_join(model.users, served.selectExpr("num_id AS id"), "id")
    new_recs = ranked_rows(
        top_matches(user_vectors, model.products, length), "num_id", "num_product"
    )
    memberships = (
        served.selectExpr("num_id", "num_product", "true AS is_old", "false AS is_new")
        .union(new_recs.selectExpr("num_id", "num_product", "false", "true"))
        .groupBy("num_id", "num_product")
        .agg(F.bool_or("is_old").alias("is_old"), F.bool_or("is_new").alias("is_new"))
    )
    kept_count = F.count_if(F.col("is_old") & F.col("is_new"))
    churn = memberships.groupBy("num_id").agg(
        kept_count.cast("int").alias("kept_count"),
        F.count_if(~F.col("is_old")).cast("int").alias("added_count"),
        F.count_if(~F.col("is_new") & F.isnotnull("num_product"))
        .cast("int")
        .alias("dropped_count"),
        F.try_divide(kept_count, F.count("num_product")).alias("overlap"),
    )
    return churn.join(model.users.selectExpr("id AS num_id"), "num_id", "left_semi")
