"""Ingest catalog batches in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.catalog import sorted_details
from shelfrank.operators.catalog import deduplicate_catalog
from shelfrank.operators.dictionaries import get_next_id
from shelfrank.operators.joins import flag_known_key
from shelfrank.operators.lines import is_loaded, parse_catalog, select_rejected_lines
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.ranking import first_per_key
from shelfrank.sources.store import StoreAddress, Store, open_source, open_target
from shelfrank.staging import stage

DOCUMENT_FIELDS = (
    "parent_asin",
    "title",
    "average_rating",
    "rating_number",
    "price",
    "images",
    "categories",
    "details",
)


def load_catalog(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Load ``meta_lines`` into ``meta`` and write invalid lines to ``catalog_quarantine``.

    Both tables are overwritten, so retries are idempotent. Each document's id is its line number.
    """
    target_store = open_target(spark, target)
    valid_lines = _quarantine_and_get_valid_lines(
        open_source(spark, source), target_store
    )
    return target_store.replace(
        "meta", valid_lines.withColumnRenamed("line_id", "meta_id")
    ).select(
        F.col("meta_id").alias("line_id"),
        "parent_asin",
        "title",
        "average_rating",
        "rating_number",
        "price",
        F.col("images.large").alias("image_urls"),
        "categories",
        sorted_details().alias("details"),
    )


def merge_catalog_delivery(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Upsert a catalog batch into ``meta``. The latest line for each product replaces its entire document.

    Replaced documents keep their ids, so the merge is idempotent. Returns every current document with its
    merge action: 'inserted', 'replaced' or 'kept'.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    source_catalog = source_store.read("meta")
    target_table = target_store.versioned("meta")
    if not target_table.was_written():
        target_table.replace(deduplicate_catalog(source_catalog))

    latest = first_per_key(
        _quarantine_and_get_valid_lines(source_store, target_store),
        ["parent_asin"],
        [F.desc("line_id")],
    ).drop("line_id")
    incoming = stage(
        latest.join(
            deduplicate_catalog(target_table.read().select("parent_asin", "meta_id")),
            "parent_asin",
            "left",
        )
    )
    inserts = number_rows(
        incoming.filter("meta_id IS NULL"),
        ["parent_asin"],
        "meta_id",
        get_next_id(target_table.read(), "meta_id"),
    )
    target_table.upsert(
        incoming.filter("meta_id IS NOT NULL")
        .unionByName(inserts)
        .select("meta_id", *DOCUMENT_FIELDS)
    )

    merged = target_table.read().select(
        "parent_asin", "title", "average_rating", "rating_number", "categories"
    )
    flagged = flag_known_key(merged, incoming, "parent_asin", "delivered")
    flagged = flag_known_key(flagged, source_catalog, "parent_asin", "existed")
    action = (
        F.when(~F.col("delivered"), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    return flagged.select("parent_asin", action.alias("action"), *merged.columns[1:])


def _quarantine_and_get_valid_lines(
    source_store: Store, target_store: Store
) -> DataFrame:
    """Quarantine the batch's invalid lines and return the valid documents."""
    parsed = stage(parse_catalog(source_store.read("meta_lines")))
    target_store.replace("catalog_quarantine", select_rejected_lines(parsed))
    return parsed.filter(is_loaded()).select("line_id", *DOCUMENT_FIELDS)
