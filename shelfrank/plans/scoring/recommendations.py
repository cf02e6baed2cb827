"""Top-k product recommendations per user, and top-k users per product."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.validity import has_key
from shelfrank.operators.dictionaries import (
    attach_ids,
    attach_user_keys,
    select_product_keys,
)
from shelfrank.operators.joins import skew_join, semi_join
from shelfrank.operators.lists import user_list_entries, user_lists
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.vector_search import (
    DEFAULT_RECALL,
    EXACT,
    ranked_rows,
    top_matches,
)
from shelfrank.plans.inputs import read_model
from shelfrank.sources.store import StoreAddress, open_source
from shelfrank.staging import stage


def recommend_from_saved_model(
    spark: SparkSession,
    source: StoreAddress,
    length: int = LIST_LENGTH,
    recall: float = EXACT,
) -> DataFrame:
    """Return the highest-scoring products for each known user, including products they have rated."""
    store = open_source(spark, source)
    return user_list_entries(
        user_lists(read_model(store), store.read("users"), length, recall)
    )


def recommend_unrated_products(
    spark: SparkSession,
    source: StoreAddress,
    length: int = LIST_LENGTH,
    recall: float = EXACT,
) -> DataFrame:
    """Return each known user's top products among those the site can display and the user has not reviewed.

    Reviewed products are excluded during the search, so even the most active user gets a full list.
    """
    store = open_source(spark, source)
    model = read_model(store)
    users = store.read("users")
    eligible = semi_join(
        store.read("products").filter(has_key("parent_asin")),
        store.read("meta"),
        "parent_asin",
    )
    candidates = stage(
        eligible.withColumnRenamed("num", "id").join(model.products, "id")
    )
    # Stage the keys separately: the vectors inflate the size estimate and would prevent a broadcast join.
    eligible = stage(candidates.selectExpr("id AS num", "parent_asin"))

    reviewed = store.read("reviews").select("user_id", "parent_asin")
    reviewed = attach_ids(reviewed, "parent_asin", eligible, "parent_asin", "match")
    reviewed = attach_ids(reviewed, "user_id", users, "user_id", "id").select(
        "id", "match"
    )

    matches = top_matches(
        _filter_known_users(model.users, users), candidates, length, reviewed, recall
    )
    with_keys = skew_join(
        ranked_rows(matches, "num_id", "num_product"),
        select_product_keys(eligible),
        "num_product",
    )
    return with_keys.select("num_id", "rank", "num_product", "parent_asin", "score")


def top_users_per_product(
    spark: SparkSession,
    source: StoreAddress,
    length: int = LIST_LENGTH,
    recall: float = EXACT,
) -> DataFrame:
    """Return the highest-scoring known users for each product, using the saved model."""
    store = open_source(spark, source)
    model = read_model(store)
    users = store.read("users")
    matches = top_matches(
        model.products, _filter_known_users(model.users, users), length, recall=recall
    )
    entries = ranked_rows(matches, "num_product", "num_id")
    return attach_user_keys(entries, users).select(
        "num_product", "rank", "num_id", "user_id", "score"
    )


def approx_user_recommendations(
    spark: SparkSession,
    source: StoreAddress,
    length: int = LIST_LENGTH,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return approximate top products at the target ``recall``, probing a few index cells per user."""
    model = read_model(open_source(spark, source))
    return ranked_rows(
        top_matches(model.users, model.products, length, recall=recall),
        "num_id",
        "num_product",
    )


def _filter_known_users(vectors: DataFrame, users: DataFrame) -> DataFrame:
    return vectors.join(users.withColumnRenamed("num", "id"), "id", "left_semi")
