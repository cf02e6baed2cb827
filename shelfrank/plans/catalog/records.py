"""Flatten and export the nested catalog for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.catalog import (
    category_path,
    detail_value,
    image_url,
    display_price,
    sorted_details,
)
from shelfrank.functions.conversions import converted_columns, empty_to_null
from shelfrank.operators.catalog import deduplicate_catalog
from shelfrank.sources.store import StoreAddress, open_source, open_target

# Details shown on every product page, mapped from output column to catalog key.
PAGE_DETAIL_KEYS = {
    "item_weight": "Item Weight",
    "dimensions": "Product Dimensions",
    "first_available": "Date First Available",
}


def product_pages(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Return one flat, display-ready record per product. Empty colours and empty or zero prices become null."""
    catalog = open_source(spark, source).read("meta")
    pages = catalog.select(
        "meta_id",
        "parent_asin",
        "title",
        "average_rating",
        "rating_number",
        image_url().alias("image_url"),
        category_path().alias("category_path"),
        *[detail_value(key).alias(name) for name, key in PAGE_DETAIL_KEYS.items()],
        empty_to_null(detail_value("color")).alias("color"),
        display_price().alias("price"),
    )
    return deduplicate_catalog(pages).drop("meta_id")


def catalog_as_text(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Flatten every catalog row, converting the price to a number and other fields except ``meta_id`` to strings."""
    catalog = open_source(spark, source).read("meta")
    non_string_cols = [
        name
        for name, dtype in catalog.dtypes
        if dtype != "string" and name != "meta_id"
    ]
    other_cols = [name for name in catalog.columns if name not in non_string_cols]
    return catalog.select(
        converted_columns(
            other_cols + non_string_cols, numeric=["price"], textual=non_string_cols
        )
    )


def export_catalog_documents(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Overwrite the target's ``meta`` with the full catalog, as JSON lines unless the target sets another format."""
    catalog = open_source(spark, source).read("meta")
    exported_df = open_target(spark, target, default_format="json").replace(
        "meta", catalog
    )
    return exported_df.withColumn("details", sorted_details())
