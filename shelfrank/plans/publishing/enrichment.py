"""Enrich served recommendations with catalog metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.enrichment import PAGE_SIZE, nest_recommendations
from shelfrank.plans.inputs import read_served_recommendations
from shelfrank.sources.store import StoreAddress, open_source, open_target


def enrich_recommendations(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    nest_by: str = "product",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Overwrite ``updated_user_recommendations`` with served entries and metadata, nested by product or user.

    Entries without a catalog document are kept, and long lists are paginated rather than truncated. Returns
    the written entries, one per row.
    """
    source_store = open_source(spark, source)
    entries = read_served_recommendations(source_store).dropna(subset="num_product")
    nested = nest_recommendations(
        entries,
        source_store.read("products"),
        source_store.read("meta"),
        nest_by,
        page_size,
    )
    written = open_target(spark, target).replace("updated_user_recommendations", nested)
    return written.select(
        *written.drop("recommendations").columns, F.inline("recommendations")
    ).select(
        "num_product",
        F.col("position").cast("int"),
        "num_id",
        "slot",
        "rating",
        "parent_asin",
        *[
            f"metadata.{name}"
            for name in (
                "title",
                "average_rating",
                "rating_number",
                "price",
                "categories",
            )
        ],
    )
