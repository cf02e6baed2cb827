"""Recommendations enriched with catalog metadata, nested by product or by user."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.conversions import converted_columns, nan_to_null
from shelfrank.operators.catalog import key_by_product_num, deduplicate_catalog
from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import number_within_groups
from shelfrank.operators.ranking import ordered_list

PAGE_SIZE = 1000

NESTING_KEYS = {"product": "num_product", "user": "num_id"}


def metadata_struct(catalog: DataFrame) -> Column:
    """Build a struct of all non-key catalog fields, with a numeric ``price`` and the raw string as ``price_text``."""
    fields = converted_columns(
        [name for name in catalog.columns if name != "parent_asin"], numeric=["price"]
    )
    return F.struct(*fields, F.col("price").alias("price_text"))


def nest_recommendations(
    entries: DataFrame,
    products: DataFrame,
    catalog: DataFrame,
    nest_by: str = "product",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Nest entries (``num_id``, ``slot``, ``num_product``, ``rating``) as ``recommendations``, by descending rating.

    A popular product has an entry for most users, which is too many for a single row. Lists are therefore
    paginated across rows numbered by ``page``, and each row stores the product's metadata once.
    """
    if nest_by not in NESTING_KEYS:
        raise ValueError(f"nest_by must be one of {', '.join(NESTING_KEYS)}")
    key = NESTING_KEYS[nest_by]
    metadata = deduplicate_catalog(catalog).select(
        "parent_asin", metadata_struct(catalog).alias("metadata")
    )
    metadata = key_by_product_num(metadata, products, "left")

    sort_order = [nan_to_null(F.col("rating")).desc(), "num_id", "slot"]
    if nest_by == "user":
        position = (
            F.row_number()
            .over(Window.partitionBy(key).orderBy(sort_order))
            .cast("bigint")
        )
        ranked = skew_join(entries, metadata, "num_product", "left").withColumn(
            "position", position
        )
    else:
        ranked = number_within_groups(entries, [key], sort_order, "position")
    fields = [name for name in ranked.columns if name != key]
    paged = ranked.withColumn("page", F.ceil(F.col("position") / page_size))
    recommendations = ordered_list("position", *fields).alias("recommendations")
    if nest_by == "user":
        return paged.groupBy(key, "page").agg(recommendations)
    # Shuffle entries before nesting, since flat rows are smaller, and join the metadata on the same partitioning.
    page_metadata = skew_join(paged.select(key, "page").distinct(), metadata, key)
    return (
        paged.repartition(key, "page")
        .groupBy(key, "page")
        .agg(recommendations)
        .join(page_metadata, [key, "page"], "left")
    )
