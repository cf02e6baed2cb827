"""Id dictionaries: tables that map each string key to the integer id (``num``) used by models and lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.validity import has_key
from shelfrank.operators.joins import skew_join, anti_join
from shelfrank.operators.numbering import number_rows
from shelfrank.staging import stage


def attach_ids(
    df: DataFrame, on: str, dictionary: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the id of each row's key as column ``name``. A key with several ids produces one row per id."""
    id_mapping = (
        dictionary.filter(has_key(key))
        .select(key, "num")
        .withColumnsRenamed({key: on, "num": name})
    )
    return skew_join(df.filter(has_key(on)), id_mapping, on)


def attach_user_keys(df: DataFrame, users: DataFrame, on: str = "num_id") -> DataFrame:
    """Add ``user_id`` by joining on the user's integer id. Rows with unknown users are dropped."""
    return skew_join(df, users.select(F.col("num").alias(on), "user_id"), on)


def select_product_keys(products: DataFrame) -> DataFrame:
    """Return the product dictionary as ``num_product`` and ``parent_asin``."""
    return products.select(F.col("num").alias("num_product"), "parent_asin")


def min_num_per_key(products: DataFrame) -> DataFrame:
    """Return the lowest ``num`` for each product key, which is the id that the site uses."""
    return (
        products.filter(has_key("parent_asin"))
        .groupBy("parent_asin")
        .agg(F.min("num").alias("num"))
    )


def get_max_value(df: DataFrame, column: str = "num") -> int | None:
    return df.agg(F.max(column)).first()[0]


def get_next_id(df: DataFrame, column: str = "num") -> int:
    """Return the highest id plus one, or 0 if there are none. Gaps are never reused, as old models may reference them."""
    max_id = get_max_value(df, column)
    return 0 if max_id is None else max_id + 1


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.filter(has_key(key)).select(key).distinct()


def assign_new_ids(candidates: DataFrame, dictionary: DataFrame, key: str) -> DataFrame:
    """Assign ids in key order to candidates missing from the dictionary. Expects one candidate row per key."""
    new_keys = anti_join(stage(candidates), dictionary, key)
    return number_rows(new_keys, [key], "num", get_next_id(dictionary))


def union_dictionaries(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union the user and product dictionaries into one table of ``entity``, ``id_key`` and ``num``."""
    return union_by_entity(
        users.select(F.col("user_id").alias("id_key"), "num"),
        products.select(F.col("parent_asin").alias("id_key"), "num"),
    )


def union_by_entity(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union user and product rows, with a leading ``entity`` column to distinguish them."""
    return users.select(F.lit("user").alias("entity"), "*").unionByName(
        products.select(F.lit("product").alias("entity"), "*")
    )
