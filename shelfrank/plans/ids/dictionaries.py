"""Build, extend and audit the user and product dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.validity import has_key
from shelfrank.operators.als import INT_RANGE
from shelfrank.operators.dictionaries import (
    union_dictionaries,
    union_by_entity,
    distinct_keys,
    assign_new_ids,
    get_next_id,
)
from shelfrank.operators.joins import skew_join
from shelfrank.operators.lines import parse_exported_entries
from shelfrank.operators.numbering import number_rows
from shelfrank.schemas import DICTIONARIES
from shelfrank.sources.store import StoreAddress, Store, open_source, open_target
from shelfrank.staging import stage


def build_id_dictionaries(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Assign ids from 0 to all users and products in the reviews, and export ``users`` and ``products``.

    The export is CSV unless the target sets another format. Ids change when keys are added, so use
    ``extend_product_dictionary`` and ``register_signups`` once a model relies on them.
    """
    reviews = open_source(spark, source).read("reviews")
    target_store = open_target(spark, target, default_format="csv")
    users, products = (
        target_store.replace(
            table, number_rows(distinct_keys(reviews, key), [key], "num")
        )
        for table, key in DICTIONARIES.values()
    )
    return union_dictionaries(users, products)


def extend_product_dictionary(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Append ids for new products in the reviews or the catalog. Existing ids never change."""
    source_store = open_source(spark, source)
    products = source_store.read("products")
    products_table = open_target(spark, target).versioned("products")
    products_table.start_from(products)
    product_keys = (
        source_store.read("reviews")
        .select("parent_asin")
        .union(source_store.read("meta").select("parent_asin"))
    )
    products_table.append(
        assign_new_ids(
            distinct_keys(product_keys, "parent_asin"),
            products_table.read(),
            "parent_asin",
        )
    )
    return products_table.read().select(
        "num", "parent_asin", (F.col("num") >= get_next_id(products)).alias("is_new")
    )


def refresh_id_stats(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Write the maximum user id to ``stats`` and return integrity metrics for both dictionaries."""
    source_store = open_source(spark, source)
    write_max_user_id(open_target(spark, target), source_store.read("users"))
    return union_by_entity(
        *[
            _compute_integrity_metrics(source_store.read(table), key)
            for table, key in DICTIONARIES.values()
        ]
    )


def dictionary_drift_audit(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return the keys whose ids differ between the CSV export used for scoring and the live dictionaries."""
    source_store = open_source(spark, source)
    live_df = union_dictionaries(
        source_store.read("users"), source_store.read("products")
    ).filter(has_key("id_key"))
    exported_df = parse_exported_entries(source_store.read("id_lines")).withColumn(
        "exported", F.col("num")
    )
    join_keys = ["entity", "id_key"]
    entries = stage(
        exported_df.join(
            live_df.withColumn("live", F.col("num")), [*join_keys, "num"], "full"
        )
    )
    drifted_keys = (
        entries.filter("exported IS NULL OR live IS NULL").select(join_keys).distinct()
    )
    id_list_aggs = [
        F.sort_array(F.collect_list(side)).alias(f"{side}_nums")
        for side in ("exported", "live")
    ]
    ids_per_key = (
        skew_join(entries, drifted_keys, join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(*id_list_aggs)
    )
    change_type = (
        F.when(F.size("exported_nums") == 0, "added")
        .when(F.size("live_nums") == 0, "removed")
        .otherwise("renumbered")
    )
    return ids_per_key.select(
        *join_keys, change_type.alias("change"), "exported_nums", "live_nums"
    )


def write_max_user_id(target_store: Store, users: DataFrame) -> None:
    target_store.replace("stats", users.agg(F.max("num").alias("user_max")))


def _compute_integrity_metrics(dictionary: DataFrame, key: str) -> DataFrame:
    key_stats = dictionary.groupBy(key).agg(
        F.count("*").alias("nums"),
        F.min("num").alias("lowest"),
        F.max("num").alias("highest"),
    )
    id_count = F.col("nums")
    overflows_int32 = (F.col("lowest") < INT_RANGE[0]) | (
        F.col("highest") > INT_RANGE[1]
    )
    return key_stats.agg(
        F.max("highest").alias("max_num"),
        F.coalesce(F.sum(id_count), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(~has_key(key), id_count)), F.lit(0)).alias(
            "missing_keys"
        ),
        F.count_if(has_key(key)).alias("distinct_keys"),
        F.count_if(has_key(key) & (id_count > 1)).alias("repeated_keys"),
        (F.count_if(overflows_int32) == 0).alias("fits_32_bits"),
    )
